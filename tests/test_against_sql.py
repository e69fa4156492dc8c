"""Check that every batch job with a reference SQL query matches its output and uses a scalable physical plan."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import phreatic.plans
from phreatic.catalog import JOBS
from phreatic.plans.statements import load_query
from tests.odd_tables import write_fuzzed_tables
from tests.support import assert_matches_sql, data_dir, get_physical_plan

JOBS_WITH_SQL = sorted(
    JOBS.keys()
    & {path.stem for path in Path(phreatic.plans.__file__).parent.rglob("*.sql")}
)

IGNORED_COLUMNS = {
    "deliver_level_additions": ["task_id"],
    "bundle_level_upload": ["bundle_id"],
    "bundle_sample_upload": ["bundle_id"],
    "conform_addition_documents": [
        "observation_id",
        "observation_process_id",
        "measurement_timeseries_id",
    ],
    "backfill_ids_by_regime": ["extra_metadata"],
}
JSON_COLUMNS = {
    "backfill_ids_by_code": ["extra_metadata"],
    "repoint_merged_locations": ["extra_metadata"],
    "reassign_additions": ["metadata"],
    "repair_failed_tasks": ["metadata", "sourcedocument_data"],
    "export_task_outbox": ["payload"],
}

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|ExistingRDD|CollectLimit"
)

# These jobs shuffle partial aggregates or count-distinct values to a single partition. No job does so with raw rows.
GLOBAL_AGGREGATE_JOBS = {
    "delivered_totals",
    "merge_dossier_chains",
    "merge_duplicate_dossiers",
    "task_failure_causes",
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_fuzzed_tables(data_dir("sf0.01"), tmp_path_factory.mktemp("odd"))


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_save = DataFrameWriter.save

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    return plans


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_fuzzed_tables(
    spark, odd_dir, written_plans, name
):
    result_df = JOBS[name](spark, odd_dir)

    assert_matches_sql(
        result_df,
        odd_dir,
        load_query(name),
        IGNORED_COLUMNS.get(name, ()),
        JSON_COLUMNS.get(name, ()),
    )
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
        assert name in GLOBAL_AGGREGATE_JOBS or "SinglePartition" not in plan
