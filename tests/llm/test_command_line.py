import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import phreatic
from phreatic.llm.__main__ import main
from tests.llm.support import load_sample_table
from tests.support import data_dir


def test_job_writes_one_row_per_document(spark, tmp_path):
    main(["benchmark_overlap", data_dir("sf0.001"), str(tmp_path / "result")])
    assert len(pq.read_table(tmp_path / "result")) == len(
        load_sample_table("documents", "sf0.001")
    )


def test_jobs_that_ship_objects_or_files_run_without_package_installed_on_workers(
    tmp_path,
):
    script = f"""
import sys
sys.path.append({str(Path(phreatic.__file__).parent.parent)!r})
from phreatic.llm.__main__ import main
for job in ("benchmark_overlap", "packed_sequences", "nearest_vectors"):
    main(["--master", "local[2]", job, {data_dir("sf0.001")!r}, job])
"""
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=clean_env,
        check=True,
        timeout=600,
    )
    assert len(pq.read_table(tmp_path / "packed_sequences")) > 0
