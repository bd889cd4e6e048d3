"""Run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketloom.llm import jobs
from marketloom.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser("marketloom.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument(
            "--save-as", required=True, help="a new folder for the job's result"
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output-dir", help="a new folder for the files that it writes"
            )
    job_kwargs = vars(parser.parse_args(argv))
    master, job, result_path = (
        job_kwargs.pop(name) for name in ("master", "job", "save_as")
    )
    spark = SparkSession.getActiveSession() or build_session(master)
    JOBS[job](spark, **job_kwargs).write.parquet(result_path)


if __name__ == "__main__":
    main()
