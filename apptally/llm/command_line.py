"""CLI runner for jobs that take a SparkSession and a dataset directory."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from apptally.session import build_session
from apptally.sources.outputs import write_result

Job = Callable[[SparkSession, str], DataFrame]


def run_command(jobs: Sequence[Job], arguments: Sequence[str] | None = None) -> None:
    """Run the job named in `arguments`, write its result and print the row count as a JSON line."""
    jobs_by_name = {job.__name__: job for job in jobs}
    parser = argparse.ArgumentParser()
    parser.add_argument(
        "name", choices=jobs_by_name, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    parser.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    args = parser.parse_args(arguments)
    spark = build_session(
        dict(setting.partition("=")[::2] for setting in args.conf or ())
    )
    print(
        json.dumps(
            {
                "rows": write_result(
                    jobs_by_name[args.name](spark, args.data), args.output
                )
            }
        )
    )
