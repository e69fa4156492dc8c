"""Catalog of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from phreatic.plans import ingest, learning
from phreatic.plans.dossiers import lifecycle, location_ids, merging
from phreatic.plans.levels import analysis, delivery, store, withdrawal, write_back
from phreatic.plans.networks import jobs as networks
from phreatic.plans.resistance import jobs as resistance
from phreatic.plans.samples import jobs as samples
from phreatic.plans.tasks import dispatch, reports, upkeep, validation
from phreatic.plans.wells import audits, constructions, events
from phreatic.streaming import levels as level_streams
from phreatic.streaming import tasks as task_streams

_MODULES = (
    ingest,
    delivery,
    store,
    withdrawal,
    write_back,
    analysis,
    constructions,
    events,
    audits,
    networks,
    samples,
    resistance,
    lifecycle,
    merging,
    location_ids,
    upkeep,
    dispatch,
    reports,
    validation,
    learning,
    level_streams,
    task_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
