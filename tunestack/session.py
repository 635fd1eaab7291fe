"""Session settings for running the warehouse jobs, and where they may write.

Jobs write scratch data (checkpoints, versioned tables of a run) only under
the folder the cluster names in ``spark.checkpoint.dir``, which must be on a
shared file system so that a lost executor's work can be recomputed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time; the session zone is fixed so displays are
# stable (the jobs' results do not depend on it).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tunestack") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


FILE_PARTS = "spark.sql.files.minPartitionNum"


@contextmanager
def file_parts(spark: SparkSession, parts: str | None) -> Iterator[None]:
    """Inside, Spark aims at ``parts`` parts or more when it reads files; None leaves the number to Spark."""
    def put(value: str | None) -> None:
        if value is None:
            spark.conf.unset(FILE_PARTS)
        else:
            spark.conf.set(FILE_PARTS, value)

    before = spark.conf.get(FILE_PARTS, None)
    put(parts)
    try:
        yield
    finally:
        put(before)


def parts_to_parse(spark: SparkSession) -> str:
    """The number of parts for files whose rows take long to parse: what the session sets, or several for each core.

    Spark makes about one part for each core.  One part more than there are cores
    then doubles the time, and the slowest part holds up the rest.
    """
    return spark.conf.get(FILE_PARTS, None) or str(4 * spark.sparkContext.defaultParallelism)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's own tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
