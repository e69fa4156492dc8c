"""Tests that each streaming job matches its reference SQL despite late rows, duplicates and a mid-run restart."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from phreatic.plans.statements import load_query
from phreatic.streaming import tasks
from tests.odd_tables import write_fuzzed_tables
from tests.support import assert_matches_sql, data_dir, records


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_fuzzed_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("odd"))


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path):
    """Stream a table in three micro-batches, simulating a crash after the second is written but before it commits.

    Rows arrive in random order, with duplicates spread across micro-batches.
    """
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()

    def run_with_restart(
        job: Callable[..., DataFrame], table_name: str, *static_dirs: str
    ) -> DataFrame:
        source_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")

        def write_parts_and_run(*parts: int) -> DataFrame:
            for part in parts:
                pq.write_table(
                    source_table.take(list(range(part, len(source_table), 3))),
                    landing_dir / f"{part}.parquet",
                )
            return job(
                spark,
                str(landing_dir),
                *static_dirs,
                str(output_dir),
                files_per_batch=1,
            )

        write_parts_and_run(0, 1)
        last_commit_files = [
            *output_dir.glob("checkpoints/*/commits/1"),
            *output_dir.glob("checkpoints/*/commits/.1.crc"),
        ]
        assert last_commit_files
        for commit_file in last_commit_files:
            commit_file.unlink()
        return write_parts_and_run(2)

    return run_with_restart


def test_task_status(interrupted, odd_dir):
    status_df = interrupted(tasks.stream_task_status, "task_polls")
    assert_matches_sql(status_df, odd_dir, load_query("stream_task_status"))


def test_delivered_totals(interrupted, odd_dir):
    totals_df = interrupted(tasks.stream_delivered_totals, "task_polls", odd_dir)
    assert_matches_sql(totals_df, odd_dir, load_query("stream_delivered_totals"))


def test_task_triage(spark, interrupted, odd_dir, tmp_path):
    queues_df = interrupted(tasks.stream_task_triage, "upload_tasks")

    assert_matches_sql(queues_df, odd_dir, load_query("stream_task_triage"))
    repaired_df = spark.read.parquet(str(tmp_path / "out/queues/queue=repaired"))
    assert (
        repaired_df.columns == pq.read_schema(f"{odd_dir}/upload_tasks.parquet").names
    )
