"""Command line: run the daily outreach job.

    spark-submit outreach/__main__.py --data /data/outreach/2025-04-01 --as-of 2025-04-01 \\
        --out /shared/outreach/outputs

or ``python -m outreach ...`` with a local session. Prints the run date and target count.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from outreach.jobs import run
from outreach.rules import DEFAULT


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="outreach", description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=DEFAULT.as_of,
                        help="run date, YYYY-MM-DD (default %(default)s)")
    parser.add_argument("--out", default=None,
                        help="output folder (default <spark.checkpoint.dir>/outreach/outputs)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("outreach").getOrCreate()
    report = run.outreach_run(spark, args.data, args.out, DEFAULT.with_as_of(args.as_of))
    print(json.dumps({"as_of": args.as_of.isoformat(), "targets": report.count()}))


if __name__ == "__main__":
    main()
