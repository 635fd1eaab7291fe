"""The nightly warehouse run as a command: ``python -m tunestack LANDING WAREHOUSE``.

Exits with a failure when a landed table is missing or a key check fails; what
earlier runs committed stays as it was, so the command can simply be run again.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tunestack.plans.pipelines import nightly_refresh
from tunestack.session import RECOMMENDED_CONF


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tunestack", description="Load landed responses into the warehouse and publish the report.")
    parser.add_argument("landing", help="folder with the landed tables")
    parser.add_argument("warehouse", help="folder of the warehouse tables")
    parser.add_argument("--checkpoints", help="shared folder for checkpoints, if the cluster names none")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("tunestack-nightly").config(map=RECOMMENDED_CONF).getOrCreate()
    if args.checkpoints:
        spark.sparkContext.setCheckpointDir(args.checkpoints)
    rows = nightly_refresh(spark, args.landing, args.warehouse).count()
    print(f"top_50: {rows} rows")


if __name__ == "__main__":
    main()
