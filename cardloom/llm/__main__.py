"""Run a corpus job on a data directory and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cardloom.llm.jobs import JOBS
from cardloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="cardloom.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir")
    parser.add_argument("result", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs[args.job](spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
