"""Jobs that write a workspace's new dossier ids and delivery marks back to the series store.

Requests are queued under ``requests/``, each with its ``method``, ``url`` and JSON ``payload``. ``confirmed`` is a
Parquet table with the ``task_id`` of each request the store has accepted; these ids are persisted in the workspace.
Unconfirmed requests are written to an export with the same name as the request log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import store_requests
from phreatic.operators.readings import is_marked_delivered
from phreatic.operators.relational import join_lookup, with_size_hint
from phreatic.operators.store_requests import PATCH_SCHEMA, POST_SCHEMA, POST_BATCH_SIZE
from phreatic.plans.levels.queue import LevelQueue
from phreatic.sources.files import create_reader
from phreatic.sources.outbox import Outbox
from phreatic.workspace import Workspace

__all__ = ["export_location_patches", "export_mark_posts"]


class RequestLog:
    """Tracks all series store requests of one type and which of them have been confirmed."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        columns: str,
        confirmed: str | None = None,
    ):
        self.workspace = workspace
        self.name = name
        self.outbox = Outbox(
            workspace.spark, workspace.path(f"requests/{name}"), columns
        )
        self.confirmed = workspace.growing(
            f"confirmed_{name}", "task_id", "task_id string"
        )
        if confirmed is not None:
            self.confirmed.add(
                create_reader(workspace.spark, self.confirmed.schema)
                .load(confirmed)
                .dropna()
                .distinct()
            )

    def export_unsent(self, *order: str) -> None:
        unsent = self.outbox.live().join(self.confirmed.read(), "task_id", "left_anti")
        self.workspace.export(
            self.name,
            unsent.select("task_id", "method", "url", *order, "payload"),
            "json",
        )


def export_location_patches(
    spark: SparkSession, data_dir: str, out_dir: str, *, confirmed: str | None = None
) -> DataFrame:
    """Write and return a PATCH request for each location whose dossier ids were changed by any job in the workspace."""
    workspace = Workspace(spark, data_dir, out_dir)
    locations_table = workspace.working_copy("locations")
    return queue_location_patches(
        workspace, locations_table.exported(), locations_table.edited(), confirmed
    )


def queue_location_patches(
    workspace: Workspace,
    exported: DataFrame,
    updated: DataFrame,
    confirmed: str | None = None,
) -> DataFrame:
    """Queue patches that sync the store's locations with ``updated``, and return the unsent patches from the outbox.

    A location's state in the store is assumed to be its latest confirmed patch, falling back to ``exported``.
    A newer patch supersedes an unsent one, and obsolete patches are retracted.
    """
    request_log = RequestLog(workspace, "location_patches", PATCH_SCHEMA, confirmed)
    confirmed_patches = request_log.outbox.read().join(
        request_log.confirmed.read(), "task_id", "left_semi"
    )
    latest_patches = confirmed_patches.groupBy("uuid").agg(
        F.max_by("extra_metadata", "revision").alias("patched")
    )
    current_metadata = F.coalesce("patched", "extra_metadata").alias("extra_metadata")
    patches = store_requests.location_patches(
        exported.join(latest_patches, "uuid", "left").select("uuid", current_metadata),
        updated,
    )
    request_log.outbox.queue(patches, "patch location", complete=True)
    request_log.export_unsent()
    return store_requests.extract_patched_ids(request_log.outbox.live())


def export_mark_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    confirmed: str | None = None,
    post_size: int = POST_BATCH_SIZE,
) -> DataFrame:
    """Write POST requests for readings marked by any job or stream in the workspace, and return their events.

    Marks cleared by a withdrawal are posted too, so each series' requests must be sent in ``post_no`` order.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    queue = LevelQueue(workspace)
    readings_table = workspace.working_copy("readings")
    changed = readings_table.edited()
    if queue.streamed_marks.exists():
        marks = with_size_hint(
            queue.streamed_marks.read().select("reading_id", "validation_code")
        )
        candidates = (
            readings_table.read()
            .filter(~is_marked_delivered())
            .unionByName(queue.landed.read())
            .drop("validation_code")
        )
        changed = changed.join(marks, "reading_id", "left_anti").unionByName(
            join_lookup(candidates, marks, "reading_id")
        )
    return queue_mark_posts(workspace, changed, confirmed, post_size)


def queue_mark_posts(
    workspace: Workspace,
    changed: DataFrame,
    confirmed: str | None = None,
    post_size: int = POST_BATCH_SIZE,
) -> DataFrame:
    """Queue POST requests for the ``changed`` readings that lack one, and return the events of all stored requests.

    A request and its list of readings are stored in the same row, so they are written atomically.
    """
    request_log = RequestLog(workspace, "mark_posts", POST_SCHEMA, confirmed)
    series = workspace.table("level_series")
    request_log.outbox.add(
        store_requests.mark_posts(changed, series, request_log.outbox.read(), post_size)
    )
    request_log.export_unsent("post_no")
    return store_requests.explode_post_events(request_log.outbox.read())
