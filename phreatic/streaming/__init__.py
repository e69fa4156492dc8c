"""Streaming jobs. Each watches a landing directory of Parquet files and updates its output incrementally.

Logger data can arrive months late and status responses weeks late, so no stream uses a watermark and
late data is never dropped. Checkpoints and state are stored in the workspace, so rerunning a job with
the same ``out_dir`` resumes it.
"""
