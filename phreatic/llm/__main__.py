"""Command-line interface: ``python -m phreatic.llm <job> <corpus directory> <new result directory>``."""

import argparse
from collections.abc import Sequence

from phreatic.llm import jobs
from phreatic.session import build_session
from phreatic.sources.files import write_folder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="phreatic.llm", description="Apply a corpus operator and store its result."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name in jobs.__all__:
        job_parser = subparsers.add_parser(
            job_name, help=getattr(jobs, job_name).__doc__.replace("``", "")
        )
        job_parser.add_argument("data_dir", help="the folder with the corpus tables")
        job_parser.add_argument(
            "result_dir", help="a new folder for the result, as Parquet"
        )
    options = parser.parse_args(argv)
    write_folder(
        getattr(jobs, options.job)(build_session(options.master), options.data_dir),
        options.result_dir,
    )


if __name__ == "__main__":
    main()
