"""Warehouse tables on plain Parquet, with all-or-nothing visibility.

Parquet folders have no transactions, and overwriting a folder that the same
plan reads empties it.  The warehouse therefore never rewrites data in place:

* an *append* table is a set of batch folders ``<table>/batch=<id>``;
* a *versioned* table is a set of full versions ``<table>/version=<id>``;
* a *sliced* table is a versioned one whose versions hold only the slices that
  changed; a small versioned table beside it names the version of every slice.

Several tables are written under one id and become visible together only when
the commit marker ``_commits/<id>`` exists, written after all their data.  A
run stopped half-way leaves an uncommitted id that readers ignore and a rerun
overwrites; a committed id is never written again.  Ids are zero-padded
nanosecond clock readings, so their text order is their time order, whoever
writes.  A commit may also name its source, such as one micro-batch of one
stream, which lets a retried source find out that it is done.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack import schemas


def new_id() -> str:
    return f"{time.time_ns():020d}"


# Which version holds the rows of each slice; none for an empty one.
SLICES = T.StructType([T.StructField("slice", T.IntegerType()), T.StructField("slices", T.IntegerType()), T.StructField("version", T.StringType())])


class Warehouse:
    """Tables under one warehouse root; single writer assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ file system
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _children(self, folder: str) -> list[str]:
        p = self._Path(folder)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p))

    def committed(self) -> set[str]:
        return {name.split(".")[0] for name in self._children(self.path("_commits"))}

    def committed_as(self, source: str) -> str | None:
        """The id under which ``source`` was committed, or None."""
        done = (name.split(".", 1) for name in self._children(self.path("_commits")) if "." in name)
        return next((commit_id for commit_id, own in done if own == source), None)

    def commit(self, commit_id: str, source: str | None = None) -> None:
        """Make every folder written under ``commit_id`` visible at once."""
        name = f"{commit_id}.{source}" if source else commit_id
        self._fs.create(self._Path(self.path("_commits", name)), True).close()

    def batch_ids(self, table: str) -> list[str]:
        """Ids of the committed batches of an append table, oldest first, without those that others have replaced."""
        done = self.committed()
        marks = (name.split(".", 1) for name in self._children(self.path(table, "_replaced")))
        gone = {old for old, new in marks if new in done}
        return [i for i in self._ids(table, "batch=") if i not in gone]

    def replace_batches(self, table: str, ids: list[str], commit_id: str) -> None:
        """Hide the batches ``ids`` as soon as ``commit_id``, which holds their rows, is committed.

        Their files stay, for readers that have already listed them.
        """
        for i in ids:
            self._fs.create(self._Path(self.path(table, "_replaced", f"{i}.{commit_id}")), True).close()

    # ------------------------------------------------------------ writing
    def write_batch(self, table: str, df: DataFrame, commit_id: str, by: str | None = None) -> None:
        """Write (or rewrite, before commit) one batch of an append table, in folders for each value of ``by``."""
        out = df.write.mode("overwrite")
        (out.partitionBy(by) if by else out).parquet(self.path(table, f"batch={commit_id}"))

    def write_version(self, table: str, df: DataFrame, commit_id: str) -> None:
        """Write (or rewrite, before commit) one full version of a versioned table."""
        df.write.mode("overwrite").parquet(self.path(table, f"version={commit_id}"))

    def write_slices(self, table: str, df: DataFrame, commit_id: str, renewed: list[int], slices: int) -> None:
        """Write the whole new content of the slices ``renewed``; ``df`` names each row's in ``slice``.

        ``slices`` is their number, at most a few thousand.
        """
        folder = self.path(table, f"version={commit_id}")
        df.hint("rebalance", "slice").write.mode("overwrite").partitionBy("slice").parquet(folder)
        filled = {int(c.removeprefix("slice=")) for c in self._children(folder) if c.startswith("slice=")}
        if not filled <= set(renewed):
            raise ValueError(f"{table}: rows outside the slices to renew")
        held = {r["slice"]: r["version"] for r in self._slices(table) if r["slice"] not in renewed and r["version"]}
        held |= dict.fromkeys(filled, commit_id)
        rows = [(s, slices, held.get(s)) for s in range(slices)]
        self.write_version(f"{table}_slices", self.spark.createDataFrame(rows, SLICES).coalesce(1), commit_id)

    # ------------------------------------------------------------ reading
    def _ids(self, table: str, prefix: str) -> list[str]:
        done = self.committed()
        ids = [c[len(prefix):] for c in self._children(self.path(table)) if c.startswith(prefix)]
        return [i for i in ids if i in done]

    def _empty(self, schema: T.StructType) -> DataFrame:
        # A constant filter tells Spark that there are no rows, so joins with them move nothing.
        return self.spark.createDataFrame([], schema).where(F.lit(False))

    def read_batches(self, table: str, schema: T.StructType | None = None, ids: list[str] | None = None) -> DataFrame:
        """All committed batches of an append table, or those of ``ids``."""
        schema = schema or schemas.WAREHOUSE[table]
        ids = self.batch_ids(table) if ids is None else ids
        if not ids:
            return self._empty(schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        rows = reader.parquet(*[self.path(table, f"batch={i}") for i in ids])
        return rows.select(*schema.fieldNames())

    def latest_version_id(self, table: str) -> str | None:
        ids = self._ids(table, "version=")
        return ids[-1] if ids else None

    def read_latest(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest committed version of a versioned table, or None."""
        schema = schema or schemas.WAREHOUSE[table]
        vid = self.latest_version_id(table)
        if vid is None:
            return None
        return self.spark.read.schema(schema).parquet(self.path(table, f"version={vid}"))

    def _slices(self, table: str) -> list[Row]:
        latest = self.read_latest(f"{table}_slices", SLICES)
        return [] if latest is None else latest.collect()

    def slice_versions(self, table: str) -> dict[int, str | None]:
        """The version that holds each slice of a sliced table; None for an empty slice."""
        return {r["slice"]: r["version"] for r in self._slices(table)}

    def slice_count(self, table: str) -> int | None:
        """The number of slices that a sliced table was made with, or None before its first write."""
        return next((r["slices"] for r in self._slices(table)), None)

    def read_slices(self, table: str, only: list[int] | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed rows of a sliced table, or of some of its slices."""
        schema = schema or schemas.WAREHOUSE[table]
        held = [r for r in self._slices(table) if r["version"] and (only is None or r["slice"] in only)]
        if not held:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(*[self.path(table, f"version={r['version']}", f"slice={r['slice']}") for r in held])
