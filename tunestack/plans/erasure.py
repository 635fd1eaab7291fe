"""Erasing one listener from landed data and warehouse.

Parquet files are never edited in place.  The job writes a full copy of the
landing folder and of the warehouse without the listener, and leaves the old
ones untouched: whoever runs it checks the report, points readers at the new
folders and then removes the old ones.  Since the landed responses are cleaned
too, later refreshes from the new folders cannot bring the listener back.  The
table of daily listening is not copied: its stream rebuilds it from the play log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack import schemas
from tunestack.plans import chart_store, pipelines
from tunestack.session import scratch_dir
from tunestack.sources import landed
from tunestack.sources.warehouse import Warehouse, new_id

SHARED_ACCOUNT = 999_999_001

# Warehouse tables that hold rows of listeners; each is an append table or a versioned one.
LISTENER_BATCHES = {
    "quarantine": pipelines.QUARANTINE,
    "rejected_snapshots": chart_store.REJECTED,
}
LISTENER_VERSIONS = {"fact_top_50_stage": schemas.FACT_CHART}
# Catalogue tables hold no listener and are copied as they are.
CATALOGUE = {t: schemas.WAREHOUSE[t] for t in ("dim_track", "dim_artist", "dim_album", "track_features")} | {
    "artist_versions": schemas.DIM_ARTIST}


def erase_listener(spark: SparkSession, landing: str, warehouse: str | None = None, target: str | None = None,
                   listener_id: int = SHARED_ACCOUNT) -> DataFrame:
    """Write ``target``/landing and ``target``/warehouse without the listener; returns (table, removed, kept).

    ``target`` must be a new folder.  Without a ``warehouse`` one is first
    built from ``landing``; without a ``target`` a fresh folder is made under
    the session's checkpoint folder.
    """
    if warehouse is None:
        warehouse = scratch_dir(spark, "warehouse")
        pipelines.refresh_charts(spark, landing, warehouse)
        pipelines.refresh_plays(spark, landing, warehouse)
    target = (target or scratch_dir(spark, "erased")).rstrip("/")
    theirs = F.col("listener_id").eqNullSafe(F.lit(listener_id))
    old, new = Warehouse(spark, warehouse), Warehouse(spark, f"{target}/warehouse")

    for table in schemas.LANDED:
        rows = landed.read_landed(spark, landing, table)
        kept = rows.where(~theirs) if "listener_id" in rows.columns else rows
        kept.write.parquet(landed.table_path(f"{target}/landing", table))
    _copy_warehouse(old, new, landed.read_landed(spark, landing, "play_polls").where(theirs), theirs)
    pipelines.publish_report(spark, f"{target}/landing", new)

    return _counts({
        "chart_pages": landed.read_landed(spark, landing, "chart_pages"),
        "play_polls": landed.read_landed(spark, landing, "play_polls"),
        "fact_top_50": chart_store.read_history(old),
        "fact_top_50_stage": old.read_latest("fact_top_50_stage"),
        "fact_recently_played": old.read_batches("fact_recently_played"),
    }, theirs)


def _copy_warehouse(old: Warehouse, new: Warehouse, their_polls: DataFrame, theirs: Column) -> None:
    """Copy every table without the listener's rows, all under one commit."""
    cid = new_id()
    for table, schema in LISTENER_BATCHES.items():
        new.write_batch(table, old.read_batches(table, schema).where(~theirs), cid)
    pipelines.write_plays(new, old.read_batches("fact_recently_played").where(~theirs), cid)
    for table, schema in CATALOGUE.items():
        new.write_batch(table, old.read_batches(table, schema), cid)
    ingested = old.read_batches("ingested_polls", pipelines.INGESTED)
    new.write_batch("ingested_polls", ingested.join(their_polls, "response_id", "left_anti"), cid)
    chart_store.write_pages(new, old.read_batches("landed_chart_pages", schemas.CHART_PAGES).where(~theirs), cid)
    chart_store.write_history(new, chart_store.read_history(old).where(~theirs), cid)
    for table, schema in LISTENER_VERSIONS.items():
        latest = old.read_latest(table, schema)
        if latest is not None:
            new.write_version(table, latest.where(~theirs), cid)
    new.commit(cid)


def _counts(tables: dict[str, DataFrame | None], theirs: Column) -> DataFrame:
    """Rows with and without the listener per table; a table never written counts as empty."""
    out = None
    for table, rows in tables.items():
        if rows is None:
            rows = tables["fact_recently_played"].limit(0)
        part = rows.agg(
            F.count(F.when(theirs, True)).alias("removed"), F.count(F.when(~theirs, True)).alias("kept")
        ).select(F.lit(table).alias("table"), "removed", "kept")
        out = part if out is None else out.unionByName(part)
    return out
