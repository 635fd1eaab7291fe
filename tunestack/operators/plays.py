"""The play log and what is computed from it.

Play polls overlap: a play is repeated in every poll until 50 newer plays push
it out.  The log keeps one row per distinct (listener_id, track_id, played_at);
a play without a track id or a time can never be matched, so it is kept once
per element of every distinct response.

Windows over one listener's whole history would put a shared account (which
can hold a large share of all plays) into a single task.  Ordered work here is
therefore partitioned by (listener, local hour), and the hours are stitched
together with a small table of one row per listener and active hour.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.functions import hour_number

PLAY_KEY = ["listener_id", "track_id", "played_at"]
RANGES = ("short_term", "medium_term", "long_term")


def dedupe_plays(elements: DataFrame) -> DataFrame:
    """Play elements to the play log: matched plays once, unmatchable ones per element.

    ``elements`` may hold re-delivered copies of a response: they add nothing
    to the matched plays, and the unmatched ones are kept once per
    (response_id, position).  So the raw payloads need no deduplication pass.
    """
    return keyed_plays(elements).distinct().select(*PLAY_KEY)


def keyed_plays(elements: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The play key of every element, and for unmatchable ones their ``response_id`` and ``position``.

    One aggregation over these columns serves both kinds: matched plays group by the
    play key alone, unmatchable ones also by the element they came from.
    """
    unknown = F.col("track_id").isNull() | F.col("played_at").isNull()
    element = [F.when(unknown, F.col(c)).alias(c) for c in ("response_id", "position")]
    return elements.select(*PLAY_KEY, *element, *also)


def new_plays(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Plays of ``batch`` to append to a log holding ``existing``.

    ``batch`` is already deduplicated within itself.  Only rows with a full
    key are matched; the others are always new.
    """
    known = F.col("track_id").isNotNull() & F.col("played_at").isNotNull()
    target = existing.where(known).select(*PLAY_KEY)
    fresh = batch.where(known).join(target, PLAY_KEY, "left_anti")
    return fresh.unionByName(batch.where(~known).select(*PLAY_KEY))


# ---------------------------------------------------------------- charts from plays

def _minus_months(ts: Column, months: int) -> Column:
    # Timestamp minus a month interval keeps the time of day and clamps the
    # day to the end of a shorter month.
    return ts - F.make_ym_interval(F.lit(0), F.lit(months))


def top_tracks(plays: DataFrame, as_of: str, n: int = 50, offset: int = 0) -> DataFrame:
    """Each listener's top tracks of the three ranges, counted from the play log.

    Look-backs end just before ``as_of``: 28 days, 6 calendar months and all
    time.  Ties go to the smaller track id.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    before = plays.where(F.col("played_at") < end)
    return _rank_top(_range_counts(before, dict.fromkeys(RANGES, end)), n, offset)


def top_tracks_for_windows(plays: DataFrame, windows: DataFrame, n: int = 50) -> DataFrame:
    """Top tracks per (listener_id, time_range) for a per-pair ``as_of``.

    ``windows`` holds (listener_id, time_range, as_of), one row per pair.  The
    pairs of a listener become one row, so the join copies no play.
    """
    ends = windows.groupBy("listener_id").agg(*[
        F.max(F.when(F.col("time_range") == r, F.col("as_of").cast("timestamp_ntz"))).alias(f"_{r}") for r in RANGES
    ])
    return _rank_top(_range_counts(plays.join(ends, "listener_id"), {r: F.col(f"_{r}") for r in RANGES}), n, 0)


def _range_counts(plays: DataFrame, ends: dict[str, Column]) -> DataFrame:
    """Plays per (listener_id, time_range, track_id) before each range's end.

    One conditional aggregation counts all ranges, so the plays are scanned
    and shuffled once.  A range whose end is NULL has no plays.
    """
    at = F.col("played_at")
    inside = {r: at < end for r, end in ends.items()}
    inside["short_term"] &= at >= ends["short_term"] - F.expr("INTERVAL 28 DAYS")
    inside["medium_term"] &= at >= _minus_months(ends["medium_term"], 6)
    counts = plays.where(F.col("track_id").isNotNull() & at.isNotNull()).groupBy("listener_id", "track_id").agg(
        *[F.count(F.when(inside[r], True)).alias(r) for r in RANGES]
    )
    return _by_range(counts)


def _by_range(counts: DataFrame) -> DataFrame:
    """One row for each range in which a listener played a track, from a column for each range."""
    by_range = F.explode(F.array(*[F.struct(F.lit(r).alias("time_range"), F.col(r).alias("plays")) for r in RANGES]))
    return counts.select("listener_id", "track_id", by_range.alias("r")).select(
        "listener_id", "track_id", "r.time_range", "r.plays"
    ).where(F.col("plays") > 0)


def track_days(plays: DataFrame) -> DataFrame:
    """Plays per listener, track and local day; plays without a track or time count nowhere."""
    known = plays.where(F.col("track_id").isNotNull() & F.col("played_at").isNotNull())
    return known.groupBy("listener_id", "track_id", F.to_date("played_at").alias("play_date")).agg(F.count(F.lit(1)).alias("plays"))


def _first_days(end: Column) -> dict[str, Column | None]:
    """The first day of each range that ends before the day ``end``; all time has none."""
    return {"short_term": F.date_sub(end, 28), "medium_term": F.add_months(end, -6), "long_term": None}


def range_changes(days: DataFrame, end: dt.date, before: dt.date | None = None) -> DataFrame:
    """What daily counts add to each range's plays when its end moves from the day ``before`` to ``end``.

    Days that enter a range count up, days that leave it count down, and only those are read.
    Without ``before`` nothing was counted yet.
    """
    day, new = F.col("play_date"), F.lit(end)

    def inside(last: Column, first: Column | None) -> Column:
        return (day < last) if first is None else (day < last) & (day >= first)

    counted = {r: inside(new, first) for r, first in _first_days(new).items()}
    change = {r: now.cast("int") for r, now in counted.items()}
    moved = day < new
    if before is not None:
        old = F.lit(before)
        for r, first in _first_days(old).items():
            change[r] -= inside(old, first).cast("int")
        edges = [(old, new)] + [(a, b) for a, b in zip(_first_days(old).values(), _first_days(new).values()) if a is not None]
        moved = reduce(Column.__or__, [(day >= F.least(a, b)) & (day < F.greatest(a, b)) for a, b in edges])
    return days.where(moved).groupBy("listener_id", "track_id").agg(*[F.sum(change[r] * F.col("plays")).alias(r) for r in RANGES])


def top_from_totals(totals: DataFrame, n: int = 50) -> DataFrame:
    """Each listener's top tracks from their plays in each range; ties go to the smaller track id."""
    return _rank_top(_by_range(totals), n, 0)


def _rank_top(counts: DataFrame, n: int, offset: int) -> DataFrame:
    # row_number with a limit filter lets Spark insert a partial group limit
    # before the shuffle, so each task ships at most n + offset rows per group.
    w = Window.partitionBy("listener_id", "time_range").orderBy(
        F.col("plays").desc(), F.col("track_id").asc()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + n)).select(
        "listener_id", "time_range", F.col("rank").cast("int").alias("rank"), "track_id",
        F.col("plays").cast("long").alias("plays"),
    )


def latest_plays(plays: DataFrame, n: int = 50) -> DataFrame:
    """The n most recent plays of every listener."""
    w = Window.partitionBy("listener_id").orderBy(
        F.col("played_at").desc(), F.col("track_id").asc_nulls_last()
    )
    return (
        plays.where(F.col("played_at").isNotNull())
        .withColumn("recency", F.row_number().over(w))
        .where(F.col("recency") <= n)
        .select("listener_id", F.col("recency").cast("int").alias("recency"), "track_id", "played_at")
    )


# ---------------------------------------------------------------- sessions

def _within(later: Column, earlier: Column, gap_minutes: int) -> Column:
    return later <= earlier + F.make_dt_interval(mins=F.lit(gap_minutes))


def _hour_order(plays: DataFrame, gap_minutes: int) -> DataFrame:
    """Plays with their local hour, predecessor and session starts within it."""
    p = plays.where(F.col("played_at").isNotNull()).select(
        "listener_id", "track_id", "played_at", hour_number(F.col("played_at")).alias("hour")
    )
    w = Window.partitionBy("listener_id", "hour").orderBy(
        F.col("played_at"), F.col("track_id").asc_nulls_last()
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("played_at").over(w)
    return (
        p.withColumn("_prev_at", prev)
        .withColumn("_prev_track", F.lag("track_id").over(w))
        .withColumn(
            "_starts",
            F.col("_prev_at").isNull() | ~_within(F.col("played_at"), F.col("_prev_at"), gap_minutes),
        )
        .withColumn("_sub", F.sum(F.col("_starts").cast("int")).over(running))
        .withColumn("_sub_start", F.max(F.when(F.col("_starts"), F.col("played_at"))).over(running))
    )


def _hour_links(ordered: DataFrame, gap_minutes: int) -> DataFrame:
    """Per (listener, hour): how its first play links to the previous active hour."""
    hours = ordered.groupBy("listener_id", "hour").agg(
        F.min("played_at").alias("first_at"),
        F.max("_sub").alias("subs"),
        F.max(F.when(F.col("_starts"), F.col("played_at"))).alias("last_sub_start"),
        F.max(
            F.struct(F.col("played_at"), F.col("track_id").isNull(), F.col("track_id"))
        ).alias("_last"),
    )
    by_hour = Window.partitionBy("listener_id").orderBy("hour")
    before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    prev_last_at = F.lag(F.col("_last.played_at")).over(by_hour)
    cont = prev_last_at.isNotNull() & _within(F.col("first_at"), prev_last_at, gap_minutes)
    hours = hours.withColumn("_cont", cont).withColumn(
        "_prev_last_track", F.lag(F.col("_last.track_id")).over(by_hour)
    )
    # Start of the session still open at the end of each hour.
    tail = F.when((F.col("subs") > 1) | ~F.col("_cont"), F.col("last_sub_start"))
    hours = hours.withColumn("_tail", tail)
    head = F.when(F.col("_cont"), F.last("_tail", ignorenulls=True).over(before)).otherwise(
        F.col("first_at")
    )
    hours = hours.withColumn("head_start", head)
    return hours.select(
        "listener_id", "hour", "head_start", "_cont",
        F.when(F.col("_cont"), F.col("_prev_last_track")).alias("carry_track"),
    )


def session_rows(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Plays with non-null played_at and the start of the session each belongs to."""
    # The ordered plays feed both the per-hour links and the rows themselves;
    # a reliable checkpoint computes them once (the two branches prune
    # different columns, so Spark could not share the work by itself).
    ordered = _hour_order(plays, gap_minutes).checkpoint()
    links = _hour_links(ordered, gap_minutes)
    joined = ordered.join(links, ["listener_id", "hour"])
    start = F.when(F.col("_sub") == 1, F.col("head_start")).otherwise(F.col("_sub_start"))
    prev_track = F.when(F.col("_prev_at").isNull(), F.col("carry_track")).when(
        ~F.col("_starts"), F.col("_prev_track")
    )
    return joined.select(
        "listener_id", "track_id", "played_at",
        start.alias("session_start"),
        prev_track.alias("prev_track_id"),
        (F.col("_prev_at").isNull() & F.col("_cont") | ~F.col("_starts")).alias("continues"),
    )


def listening_sessions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per listening session: plays separated by at most ``gap_minutes``."""
    return session_rows(plays, gap_minutes).groupBy("listener_id", "session_start").agg(
        F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("track_id").alias("distinct_tracks"),
    ).select("listener_id", "session_start", "session_end", "plays", "distinct_tracks")


def next_track_transitions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Counts of consecutive (from, to) track pairs within sessions."""
    rows = session_rows(plays, gap_minutes).where(
        F.col("continues") & F.col("prev_track_id").isNotNull() & F.col("track_id").isNotNull()
    )
    return rows.groupBy(F.col("prev_track_id").alias("from_track_id"), F.col("track_id").alias("to_track_id")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("listener_id").alias("listeners"),
    )
