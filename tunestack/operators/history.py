"""Type-2 history of chart slots.

A *slot* is ``(listener_id, time_range, rank)``; its history records which
track held it and over which half-open interval ``[valid_from, valid_to)``.
Two re-entry policies exist:

* ``"drop"`` follows a key of (slot, track): a track that returns to a slot it
  held before is not opened again, so the slot may be left without a current
  row.
* ``"version"`` opens a new version on every change, so every slot has exactly
  one current row and its rows tile time.

Every window here is partitioned by a slot (or a snapshot), groups whose size
is bounded by the chart length and the number of snapshots, never by a
listener's play volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.functions import open_end
from tunestack.schemas import FACT_CHART

SLOT = ["listener_id", "time_range", "rank"]
SNAPSHOT = ["listener_id", "time_range", "snapshot_at"]
PAIR = ["listener_id", "time_range"]
HISTORY_COLUMNS = FACT_CHART.fieldNames()
REENTRY = ("drop", "version")


def _check_reentry(reentry: str) -> None:
    if reentry not in REENTRY:
        raise ValueError(f"reentry must be one of {REENTRY}, got {reentry!r}")


def mark_rejected(chart_rows: DataFrame) -> DataFrame:
    """Add ``rejected``: the row's snapshot holds an item without a track id."""
    w = Window.partitionBy(*SNAPSHOT)
    return chart_rows.withColumn("rejected", F.max(F.col("track_id").isNull()).over(w))


def accepted_rows(chart_rows: DataFrame) -> DataFrame:
    """Chart rows of snapshots that satisfy the chart key (no NULL track id)."""
    return mark_rejected(chart_rows).where(~F.col("rejected")).drop("rejected")


def accepted_snapshots(snapshots: DataFrame) -> DataFrame:
    """The same choice among whole snapshots (see :func:`tunestack.operators.flatten.chart_snapshots`)."""
    return snapshots.where(~_lacks_track("track_ids"))


def refused_snapshots(snapshots: DataFrame) -> DataFrame:
    """The whole snapshots that :func:`accepted_snapshots` leaves out."""
    return snapshots.where(_lacks_track("track_ids"))


def _lacks_track(ids: str) -> Column:
    return F.exists(ids, lambda t: t.isNull())


def rejected_snapshots(chart_rows: DataFrame) -> DataFrame:
    """Snapshots with at least one NULL track id, with their item counts."""
    return (
        chart_rows.groupBy(*SNAPSHOT)
        .agg(
            F.count(F.lit(1)).cast("int").alias("items"),
            F.count(F.when(F.col("track_id").isNull(), True)).cast("int").alias("null_ids"),
        )
        .where(F.col("null_ids") > 0)
    )


def backfill(accepted: DataFrame, reentry: str = "drop") -> DataFrame:
    """The history that merging every accepted snapshot in time order leaves.

    Per slot: keep an entry when its track differs from the previous entry;
    ``valid_to`` is the next kept entry's ``valid_from``.  Only then, under
    ``"drop"``, keep the first entry of each (slot, track); filtering earlier
    would give wrong end times, because a dropped return still closes its
    predecessor.
    """
    _check_reentry(reentry)
    by_slot = Window.partitionBy(*SLOT).orderBy("snapshot_at")
    kept = (
        accepted.select(*SLOT, "snapshot_at", "track_id")
        .withColumn("_prev", F.lag("track_id").over(by_slot))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("track_id")))
        .withColumn("_next", F.lead("snapshot_at").over(by_slot))
        .select(
            *SLOT,
            "track_id",
            F.col("_next").isNull().alias("is_current"),
            F.col("snapshot_at").alias("valid_from"),
            F.coalesce(F.col("_next"), open_end()).alias("valid_to"),
        )
    )
    if reentry == "drop":
        first = Window.partitionBy(*SLOT, "track_id")
        kept = kept.withColumn("_first", F.min("valid_from").over(first)).where(
            F.col("valid_from") == F.col("_first")
        )
    return kept.select(*HISTORY_COLUMNS)


def latest_snapshots(accepted: DataFrame) -> DataFrame:
    """Rows of the newest accepted snapshot of each (listener_id, time_range)."""
    w = Window.partitionBy(*PAIR)
    latest = accepted.withColumn("_latest", F.max("snapshot_at").over(w))
    return latest.where(F.col("snapshot_at") == F.col("_latest")).drop("_latest")


def newest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The same choice among whole snapshots; only the newest of each task's are moved."""
    values = [c for c in snapshots.columns if c not in PAIR]
    newest = snapshots.groupBy(*PAIR).agg(F.max_by(F.struct(*values), "snapshot_at").alias("_newest"))
    return newest.select(*PAIR, "_newest.*")


def split_latest(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of all earlier snapshots, and rows of the newest one of every chart."""
    latest = latest_snapshots(accepted)
    return accepted.join(latest.select(*SNAPSHOT).distinct(), SNAPSHOT, "left_anti"), latest


def stage(snapshot_rows: DataFrame) -> DataFrame:
    """Chart rows stamped as open versions, ready to merge."""
    return snapshot_rows.select(
        "listener_id",
        "track_id",
        "rank",
        "time_range",
        F.lit(True).alias("is_current"),
        F.col("snapshot_at").alias("valid_from"),
        open_end().alias("valid_to"),
    )


def _tagged(prior: DataFrame, staged: DataFrame) -> DataFrame:
    """Prior rows and staged rows of each slot side by side, in one partition per slot.

    Every prior row learns the staged track of its slot; every staged row
    learns whether its slot already has it current, or has held it at all.
    One shuffle by slot serves the whole merge.
    """
    p = prior.select(*HISTORY_COLUMNS, F.lit(False).alias("_staged"))
    s = staged.select(*HISTORY_COLUMNS, F.lit(True).alias("_staged"))
    slot = Window.partitionBy(*SLOT)
    slot_track = Window.partitionBy(*SLOT, "track_id")
    prior_row = ~F.col("_staged")
    return p.unionByName(s).withColumns(
        {
            "_stage_track": F.max(F.when(F.col("_staged"), F.col("track_id"))).over(slot),
            "_stage_from": F.max(F.when(F.col("_staged"), F.col("valid_from"))).over(slot),
            "_held_current": F.max(prior_row & F.col("is_current")).over(slot_track),
            "_held_ever": F.max(prior_row).over(slot_track),
        }
    )


def changed_slots(prior: DataFrame, staged: DataFrame) -> DataFrame:
    """Current prior rows whose slot has a staged row with a different track."""
    t = _tagged(prior, staged)
    return t.where(
        ~F.col("_staged")
        & F.col("is_current")
        & F.col("_stage_track").isNotNull()
        & (F.col("_stage_track") != F.col("track_id"))
    ).select(
        *SLOT,
        F.col("track_id").alias("old_track_id"),
        F.col("valid_from").alias("old_valid_from"),
        F.col("_stage_track").alias("new_track_id"),
        F.col("_stage_from").alias("expire_at"),
    )


def new_versions(prior: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows with no identical current prior row; ``blocked`` under the slot-track key."""
    t = _tagged(prior, staged)
    return t.where(F.col("_staged") & ~F.coalesce(F.col("_held_current"), F.lit(False))).select(
        *SLOT,
        "track_id",
        F.col("valid_from").alias("snapshot_at"),
        F.coalesce(F.col("_held_ever"), F.lit(False)).alias("blocked"),
    )


def merge(prior: DataFrame, staged: DataFrame, reentry: str = "drop") -> DataFrame:
    """One incremental upsert of staged snapshots into a history.

    Both halves read only the prior state: a current prior row displaced by a
    different staged track is closed at the staged ``valid_from``; a staged
    row without an identical current prior row is opened, unless (``"drop"``)
    its slot held that track before.  All other prior rows pass unchanged.
    ``staged`` must hold at most one row per slot.
    """
    _check_reentry(reentry)
    t = _tagged(prior, staged)
    displaced = (
        ~F.col("_staged")
        & F.col("is_current")
        & F.col("_stage_track").isNotNull()
        & (F.col("_stage_track") != F.col("track_id"))
    )
    held_current = F.coalesce(F.col("_held_current"), F.lit(False))
    held_ever = F.coalesce(F.col("_held_ever"), F.lit(False))
    opened = F.col("_staged") & ~held_current
    if reentry == "drop":
        opened = opened & ~held_ever
    out = t.where(~F.col("_staged") | opened).withColumns(
        {
            "is_current": F.when(displaced, F.lit(False)).otherwise(F.col("is_current")),
            "valid_to": F.when(displaced, F.col("_stage_from")).otherwise(F.col("valid_to")),
        }
    )
    return out.select(*HISTORY_COLUMNS)


def current_violations(history: DataFrame) -> DataFrame:
    """Slots with two or more current rows; a valid history has none."""
    return (
        history.where(F.col("is_current"))
        .groupBy(*SLOT)
        .agg(F.count(F.lit(1)).alias("current_rows"))
        .where(F.col("current_rows") > 1)
    )
