"""The stored chart history, renewed only where new pages arrive.

The warehouse keeps every landed chart page, whether a batch job or a stream
brought it.  The charts (listener and range) that new pages belong to are rebuilt
from all their pages, so late snapshots, late pages and corrected ones take
their place in time; all other charts stay as they are.

Pages and history are cut into slices by a hash of the listener.  A load reads and
writes the slices of its own listeners; the others keep the files they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack import schemas
from tunestack.operators import flatten, history
from tunestack.operators.history import PAIR, SNAPSHOT
from tunestack.sources import landed
from tunestack.sources.warehouse import Warehouse

HISTORY, PAGES = "fact_top_50", "landed_chart_pages"
# Slices of a new warehouse; a warehouse keeps the number that it was made with.
SLICES = 32
REJECTED = T.StructType([
    T.StructField("listener_id", T.LongType()), T.StructField("time_range", T.StringType()),
    T.StructField("snapshot_at", T.TimestampNTZType()), T.StructField("items", T.IntegerType()),
    T.StructField("null_ids", T.IntegerType()),
])
SLICED_PAGES = T.StructType([*schemas.CHART_PAGES.fields, T.StructField("slice", T.IntegerType())])


class BrokenHistory(RuntimeError):
    """A slot has two current rows; nothing was committed."""


def slice_of(n: int) -> Column:
    return F.pmod(F.xxhash64("listener_id"), F.lit(n)).cast("int")


def write_history(wh: Warehouse, rows: DataFrame, commit_id: str, renewed: list[int] | None = None, slices: int = SLICES) -> None:
    """Write history rows as the new content of the slices ``renewed`` (all by default) and check them."""
    n = wh.slice_count(HISTORY) or slices
    renewed = list(range(n)) if renewed is None else renewed
    wh.write_slices(HISTORY, rows.select(*history.HISTORY_COLUMNS, slice_of(n).alias("slice")), commit_id, renewed, n)
    written = wh.spark.read.schema(schemas.FACT_CHART).parquet(wh.path(HISTORY, f"version={commit_id}"))
    if not history.current_violations(written).isEmpty():
        raise BrokenHistory(f"{HISTORY}: a slot has two current rows")


def write_pages(wh: Warehouse, pages: DataFrame, commit_id: str, slices: int = SLICES) -> DataFrame:
    """Keep landed pages; returns them as written, each with its ``slice``."""
    n = wh.slice_count(HISTORY) or slices
    own = pages.select(*schemas.CHART_PAGES.fieldNames()).withColumn("slice", slice_of(n))
    wh.write_batch(PAGES, own, commit_id, by="slice")
    return wh.spark.read.schema(SLICED_PAGES).parquet(wh.path(PAGES, f"batch={commit_id}"))


def write_rejected(wh: Warehouse, rows: DataFrame, commit_id: str) -> None:
    """Append the snapshots among chart rows that break the chart key and are not yet listed."""
    known = wh.read_batches("rejected_snapshots", REJECTED).select(*SNAPSHOT)
    rejected = history.rejected_snapshots(rows).join(known, SNAPSHOT, "left_anti")
    wh.write_batch("rejected_snapshots", rejected.select(*REJECTED.fieldNames()), commit_id)


def fold_pages(wh: Warehouse, pages: DataFrame, commit_id: str, reentry: str = "drop", slices: int = SLICES) -> DataFrame:
    """Write landed pages and the history of the charts they belong to under ``commit_id`` (not committed).

    Returns all snapshots of those charts, refused ones included.
    """
    batch = write_pages(wh, pages, commit_id, slices)
    touched = sorted(r["slice"] for r in batch.select("slice").distinct().collect())
    pairs = batch.select(*PAIR).distinct()
    before = wh.read_batches(PAGES, SLICED_PAGES).where(F.col("slice").isin(touched)).join(pairs, PAIR, "left_semi")
    parsed = landed.with_entries(before.unionByName(batch).drop("slice"), "chart_pages")
    # A snapshot stays one row until the slots are compared, so only the history itself moves chart rows.
    pages = parsed.drop("malformed", "reason", "payload").repartition(*PAIR)
    snapshots = flatten.chart_snapshots(pages).checkpoint()

    write_rejected(wh, flatten.snapshot_rows(history.refused_snapshots(snapshots)), commit_id)
    renewed = history.backfill(flatten.snapshot_rows(history.accepted_snapshots(snapshots)), reentry)
    others = wh.read_slices(HISTORY, touched).join(pairs, PAIR, "left_anti")
    write_history(wh, renewed.unionByName(others), commit_id, touched, slices)
    return snapshots


def read_history(wh: Warehouse) -> DataFrame:
    """The chart history as last committed; empty before the first load."""
    return wh.read_slices(HISTORY)
