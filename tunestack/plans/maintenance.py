"""Upkeep of a written warehouse: key audits and compaction of the play log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack import schemas
from tunestack.plans import chart_store
from tunestack.sources.warehouse import Warehouse, new_id

MONTHLY_PLAYS = T.StructType([*schemas.FACT_PLAYS.fields, T.StructField("month", T.IntegerType())])
LOG = "fact_recently_played"
# Key of each table, and whether it is primary: NULLs break a primary key and never conflict in another.
KEYS = {
    "dim_track": (["track_id"], True),
    "dim_artist": (["artist_id"], True),
    "dim_album": (["album_id"], True),
    "fact_top_50": (["listener_id", "track_id", "rank", "time_range"], True),
    LOG: (["listener_id", "track_id", "played_at"], False),
}
BROKEN = T.StructType([T.StructField("table", T.StringType()), T.StructField("key", T.StringType()), T.StructField("rows", T.LongType())])


class KeyCheckFailed(RuntimeError):
    """A table's key is broken; nothing was committed or published."""


# ---------------------------------------------------------------- keys

def _rows(wh: Warehouse, table: str) -> tuple[DataFrame, Column]:
    """The rows of a table, and whether a row's key has a NULL."""
    rows = chart_store.read_history(wh) if table == chart_store.HISTORY else wh.read_batches(table)
    return rows, reduce(Column.__or__, [F.col(c).isNull() for c in KEYS[table][0]])


def _keys(wh: Warehouse, table: str) -> DataFrame:
    """(key, rows, has_null): every key of a table with its rows, NULL keys included."""
    columns, _ = KEYS[table]
    rows, has_null = _rows(wh, table)
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).select(
        F.to_json(F.struct(*columns)).alias("key"), "rows", has_null.alias("has_null"))


def _hashes_repeat(wh: Warehouse) -> set[str]:
    """Tables in which two keys without NULLs have the same hash; in all others such keys are distinct."""
    found = []
    for table, (columns, _) in KEYS.items():
        rows, has_null = _rows(wh, table)
        hashes = rows.where(~has_null).groupBy(F.xxhash64(*columns).alias("hash")).agg(F.count(F.lit(1)).alias("rows"))
        found.append(hashes.where(F.col("rows") > 1).limit(1).select(F.lit(table).alias("table")))
    return {r["table"] for r in reduce(DataFrame.unionByName, found).collect()}


def audit_keys(wh: Warehouse) -> DataFrame:
    """(table, rows, null_keys, distinct_keys, violations) of the dimensions and both facts; one row for each, empty ones too.

    Only the keys' hashes are moved, and the keys themselves where hashes repeat.
    """
    repeat = _hashes_repeat(wh)
    audits = []
    for table, (_, primary) in KEYS.items():
        def total(value: Column | str, when: Column) -> Column:
            return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint")

        null = F.col("has_null")
        rows, has_null = _rows(wh, table)
        keys = _keys(wh, table) if table in repeat else rows.select(F.lit(1).alias("rows"), has_null.alias("has_null"))
        found = keys.agg(
            total(F.col("rows"), F.lit(True)).alias("rows"), total(F.col("rows"), null).alias("null_keys"), total(F.lit(1), ~null).alias("distinct_keys"))
        repeated = F.col("rows") - F.col("null_keys") - F.col("distinct_keys")
        audits.append(found.select(F.lit(table).alias("table"), "*", (repeated + F.col("null_keys") * int(primary)).alias("violations")))
    return reduce(DataFrame.unionByName, audits)


def require_keys(wh: Warehouse) -> None:
    """Fail when a key is broken, after keeping the broken keys as the table ``broken_keys``."""
    bad = [r["table"] for r in audit_keys(wh).where("violations > 0").collect()]
    if not bad:
        return
    found = [_keys(wh, t).where((F.col("rows") > 1) & ~F.col("has_null") | F.col("has_null") & F.lit(KEYS[t][1])).select(
        F.lit(t).alias("table"), "key", "rows") for t in bad]
    commit_id = new_id()
    wh.write_version("broken_keys", reduce(DataFrame.unionByName, found), commit_id)
    wh.commit(commit_id)
    raise KeyCheckFailed(f"broken keys in {', '.join(bad)}; see the table broken_keys")


# ---------------------------------------------------------------- compaction

def compact_play_log(wh: Warehouse) -> DataFrame:
    """Replace all batches of the play log with one; returns (month, plays, batches) as the log had them.

    ``month`` is the month's first day, NULL for plays without a time; ``batches`` counts those that added to it.
    The rows are written first and change places with the old batches in one commit, so readers
    see the same log at any time, and a stopped run leaves the old one.  Batches that arrive meanwhile
    stay beside the new one.  A log of one batch is left as it is.
    """
    ids = wh.batch_ids(LOG)
    with_batch = T.StructType([*MONTHLY_PLAYS.fields, T.StructField("batch", T.StringType())])
    month = F.make_date(F.expr("month div 100"), F.col("month") % 100, F.lit(1)).alias("month")
    # Counted by batch first, so that no month's plays meet in one task.
    counts = wh.read_batches(LOG, with_batch, ids).groupBy("month", "batch").agg(F.count(F.lit(1)).alias("plays"))
    counts = counts.groupBy("month").agg(F.sum("plays").alias("plays"), F.count("batch").cast("int").alias("batches"))
    counts = counts.select(month, "plays", "batches").checkpoint()
    if len(ids) < 2:
        return counts
    commit_id = new_id()
    log = wh.read_batches(LOG, MONTHLY_PLAYS, ids)
    wh.write_batch(LOG, log.hint("rebalance", "month").sortWithinPartitions("month", "played_at"), commit_id, by="month")
    wh.replace_batches(LOG, ids, commit_id)
    wh.commit(commit_id)
    return counts
