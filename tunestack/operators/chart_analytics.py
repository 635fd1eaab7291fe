"""Questions asked of the accepted chart snapshots and the slot history.

Inputs are accepted chart rows (listener_id, time_range, snapshot_at, rank,
track_id), the same rows with each snapshot as one row, and history rows as built by :mod:`tunestack.operators.history`.
Groups are (listener, range) pairs or slots, whose size the chart length and
the number of snapshots bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.operators.history import PAIR, SLOT, latest_snapshots
from tunestack.operators.plays import top_tracks_for_windows

def range_order():
    """short_term, medium_term, long_term as 0, 1, 2."""
    r = F.col("time_range")
    return F.when(r == "short_term", 0).when(r == "medium_term", 1).when(r == "long_term", 2).otherwise(3)


def chart_tenure(snapshots: DataFrame) -> DataFrame:
    """Per (listener, range, track): snapshots held, best rank, first/last charted, current rank."""
    latest = F.max("snapshot_at").over(Window.partitionBy(*PAIR))
    rows = snapshots.withColumn("_latest", latest).select("*", F.posexplode("track_ids").alias("_pos", "track_id"))
    rank = F.get("ranks", F.col("_pos"))
    # A track that stands twice in a snapshot counts at its first place only.
    counts = F.array_position("track_ids", F.col("track_id")) == F.col("_pos") + 1
    return rows.groupBy(*PAIR, "track_id").agg(
        F.count_if(counts).cast("int").alias("snapshots"),
        F.min(rank).alias("best_rank"),
        F.min("snapshot_at").alias("first_charted"),
        F.max("snapshot_at").alias("last_charted"),
        F.min(F.when(F.col("snapshot_at") == F.col("_latest"), rank)).alias("current_rank"),
    )


def _snapshot_index(accepted: DataFrame, descending: bool = False) -> DataFrame:
    order = F.col("snapshot_at").desc() if descending else F.col("snapshot_at")
    return accepted.withColumn("_k", F.dense_rank().over(Window.partitionBy(*PAIR).orderBy(order)))


def chart_movers(accepted: DataFrame) -> DataFrame:
    """Tracks of the last two snapshots per pair: new, dropped, up, down or same."""
    rows = _snapshot_index(accepted, descending=True).where(F.col("_k") <= 2)
    moved = rows.groupBy(*PAIR, "track_id").agg(
        F.min(F.when(F.col("_k") == 2, F.col("rank"))).cast("int").alias("prev_rank"),
        F.min(F.when(F.col("_k") == 1, F.col("rank"))).cast("int").alias("curr_rank"),
    ).withColumn("move", (F.col("prev_rank") - F.col("curr_rank")).cast("int"))
    status = (
        F.when(F.col("prev_rank").isNull(), "new")
        .when(F.col("curr_rank").isNull(), "dropped")
        .when(F.col("move") > 0, "up")
        .when(F.col("move") < 0, "down")
        .otherwise("same")
    )
    return moved.withColumn("status", status).select(
        *PAIR, "track_id", "prev_rank", "curr_rank", "move", "status"
    )


def chart_churn(snapshots: DataFrame) -> DataFrame:
    """Per snapshot after the first: size, tracks entered and left, churn share."""
    charts = snapshots.select(*PAIR, "snapshot_at", F.array_distinct("track_ids").alias("_now"))
    before = F.lag("_now").over(Window.partitionBy(*PAIR).orderBy("snapshot_at"))
    pairs = charts.withColumn("_before", before).where(F.col("_before").isNotNull())
    return pairs.select(
        *PAIR,
        "snapshot_at",
        F.size("_now").alias("size"),
        F.size(F.array_except("_now", "_before")).alias("entered"),
        F.size(F.array_except("_before", "_now")).alias("left"),
    ).withColumn("churn", F.col("entered") / F.col("size"))


def chart_vs_plays_agreement(accepted: DataFrame, plays: DataFrame) -> DataFrame:
    """Jaccard agreement of each latest chart with the top tracks computed from plays."""
    a = latest_snapshots(accepted)
    windows = a.groupBy(*PAIR).agg(F.max("snapshot_at").alias("as_of"))
    b = top_tracks_for_windows(plays, windows)
    sa = a.select(*PAIR, "track_id").distinct().withColumn("_a", F.lit(True))
    sb = b.select(*PAIR, "track_id").distinct().withColumn("_b", F.lit(True))
    both = sa.join(sb, [*PAIR, "track_id"], "full")
    agg = both.groupBy(*PAIR).agg(
        F.count(F.when(F.col("_a"), True)).cast("int").alias("chart_size"),
        F.count(F.when(F.col("_b"), True)).cast("int").alias("computed_size"),
        F.count(F.when(F.col("_a") & F.col("_b"), True)).cast("int").alias("overlap"),
    ).join(windows.select(*PAIR), PAIR, "left_semi")
    denom = F.col("chart_size") + F.col("computed_size") - F.col("overlap")
    return agg.withColumn(
        "jaccard", F.when(denom > 0, F.col("overlap") / denom).cast("double")
    ).select(*PAIR, "chart_size", "computed_size", "overlap", "jaccard")


def new_tracks_in_charts(accepted: DataFrame, plays: DataFrame) -> DataFrame:
    """First charting of each (listener, track) and whether it was played before."""
    first = accepted.groupBy("listener_id", "track_id").agg(
        F.min("snapshot_at").alias("first_charted"),
        F.min_by(F.col("time_range"), F.struct(F.col("snapshot_at"), range_order())).alias("first_range"),
    )
    earliest = (
        plays.where(F.col("track_id").isNotNull() & F.col("played_at").isNotNull())
        .groupBy("listener_id", "track_id")
        .agg(F.min("played_at").alias("_first_play"))
    )
    return first.join(earliest, ["listener_id", "track_id"], "left").select(
        "listener_id",
        "track_id",
        "first_charted",
        "first_range",
        F.coalesce(F.col("_first_play") < F.col("first_charted"), F.lit(False)).alias("played_before"),
    )


def _current(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def chart_audio_profile(history: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Average audio features of each current chart; a track at two ranks counts twice."""
    t = dim_track.select("track_id", "danceability", "energy", "valence", "tempo", "acousticness", "explicit")
    rows = _current(history).join(t, "track_id", "left")
    return rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("int").alias("tracks"),
        F.count("danceability").cast("int").alias("with_features"),
        F.avg("danceability").alias("avg_danceability"),
        F.avg("energy").alias("avg_energy"),
        F.avg("valence").alias("avg_valence"),
        F.avg("tempo").alias("avg_tempo"),
        F.avg("acousticness").alias("avg_acousticness"),
        F.avg(F.col("explicit").cast("double")).alias("explicit_share"),
    )


def genre_chart_share(report: DataFrame) -> DataFrame:
    """Share of report rows per (listener, range) whose primary artist lists each genre."""
    rows = report.select(*PAIR, "artist_genres").withColumn(
        "_total", F.count(F.lit(1)).over(Window.partitionBy(*PAIR))
    )
    per = rows.select(*PAIR, "_total", F.explode(F.array_distinct("artist_genres")).alias("genre"))
    return per.groupBy(*PAIR, "genre").agg(
        F.count(F.lit(1)).cast("int").alias("rows_with_genre"),
        F.first("_total").alias("_total"),
    ).select(
        *PAIR, "genre", "rows_with_genre",
        (F.col("rows_with_genre") / F.col("_total")).cast("double").alias("share"),
    )


def artist_chart_share(history: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Primary artists of each current chart with their track counts and share."""
    cur = _current(history).join(dim_track.select("track_id", "artist_id"), "track_id", "left")
    totals = cur.groupBy(*PAIR).agg(F.countDistinct("track_id").alias("_total"))
    per = cur.where(F.col("artist_id").isNotNull()).groupBy(*PAIR, "artist_id").agg(
        F.countDistinct("track_id").cast("int").alias("tracks"),
        F.min("rank").cast("int").alias("best_rank"),
    )
    return per.join(totals, PAIR).select(
        *PAIR, "artist_id", "tracks", "best_rank",
        (F.col("tracks") / F.col("_total")).cast("double").alias("share"),
    )


def listener_taste_drift(history: DataFrame, dim_track: DataFrame) -> DataFrame:
    """How far each listener's short-term chart sits from the long-term one."""
    cur = _current(history).where(F.col("time_range").isin("short_term", "long_term"))
    short = F.col("time_range") == "short_term"
    per_track = cur.groupBy("listener_id", "track_id").agg(
        F.max(short).alias("_s"), F.max(~short).alias("_l")
    )
    sets = per_track.groupBy("listener_id").agg(
        F.count(F.when(F.col("_s"), True)).cast("int").alias("short_tracks"),
        F.count(F.when(F.col("_l"), True)).cast("int").alias("long_tracks"),
        F.count(F.when(F.col("_s") & F.col("_l"), True)).cast("int").alias("shared"),
    ).where((F.col("short_tracks") > 0) & (F.col("long_tracks") > 0))
    energy = cur.join(dim_track.select("track_id", "energy"), "track_id", "left").groupBy("listener_id").agg(
        F.avg(F.when(short, F.col("energy"))).alias("_es"),
        F.avg(F.when(~short, F.col("energy"))).alias("_el"),
    )
    return sets.join(energy, "listener_id", "left").select(
        "listener_id", "short_tracks", "long_tracks", "shared",
        (F.col("shared") / F.col("short_tracks")).cast("double").alias("overlap"),
        (F.col("_es") - F.col("_el")).alias("energy_gap"),
    )


def history_summary(history: DataFrame) -> DataFrame:
    """Per (listener, range): slots, rows, current rows, orphaned slots, max current, overlaps."""
    # Overlapping pairs of one slot, by a sweep over interval ends and starts:
    # every start meets as many open intervals as there are overlaps it adds.
    events = history.select(
        *SLOT,
        F.explode(
            F.array(
                F.struct(F.col("valid_from").alias("t"), F.lit(1).alias("d")),
                F.struct(F.col("valid_to").alias("t"), F.lit(-1).alias("d")),
            )
        ).alias("ev"),
    ).select(*SLOT, "ev.t", "ev.d")
    sweep = Window.partitionBy(*SLOT).orderBy("t", "d").rowsBetween(Window.unboundedPreceding, -1)
    opened = events.withColumn("_open", F.coalesce(F.sum("d").over(sweep), F.lit(0)))
    overlaps = opened.where(F.col("d") == 1).groupBy(*SLOT).agg(F.sum("_open").alias("overlaps"))
    per_slot = history.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_current"), True)).alias("current"),
    ).join(overlaps, SLOT, "left")
    return per_slot.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("int").alias("slots"),
        F.sum("rows").cast("long").alias("history_rows"),
        F.sum("current").cast("long").alias("current_rows"),
        F.count(F.when(F.col("current") == 0, True)).cast("int").alias("slots_without_current"),
        F.max("current").cast("int").alias("max_current_per_slot"),
        F.coalesce(F.sum("overlaps"), F.lit(0)).cast("long").alias("overlaps"),
    )


def orphaned_slots(history: DataFrame, accepted: DataFrame) -> DataFrame:
    """Slots with history but no current row, and the track that was blocked."""
    orphan = history.groupBy(*SLOT).agg(
        F.max("valid_to").alias("last_valid_to"),
        F.max("is_current").alias("_any_current"),
    ).where(~F.col("_any_current"))
    blocked = accepted.groupBy(*SLOT).agg(
        F.max_by("track_id", "snapshot_at").alias("blocked_track_id")
    )
    return orphan.join(blocked, SLOT, "left").select(*SLOT, "last_valid_to", "blocked_track_id")


def double_current_tracks(history: DataFrame) -> DataFrame:
    """Tracks current at two or more ranks of one chart."""
    return (
        _current(history)
        .groupBy(*PAIR, "track_id")
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
        .withColumn("n", F.size("ranks").cast("int"))
        .where(F.col("n") >= 2)
    )


def chart_reentries(versioned: DataFrame) -> DataFrame:
    """(slot, track) pairs the versioned history opened two or more times."""
    return (
        versioned.groupBy(*SLOT, "track_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("versions"),
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_from").alias("last_valid_from"),
        )
        .where(F.col("versions") >= 2)
    )


def chart_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """The chart as the history says it stood at ``as_of``."""
    t = F.lit(as_of).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select(
        *PAIR, "rank", "track_id", "valid_from"
    )


def late_snapshots(snapshot_landings: DataFrame) -> DataFrame:
    """Snapshots that landed after a newer snapshot of the same pair.

    ``snapshot_landings`` has one row per snapshot: (listener_id, time_range,
    snapshot_at, landed_at).  A running maximum of snapshot_at over strictly
    earlier landings finds the newest snapshot that overtook each one.
    """
    key = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', landed_at)")
    w = Window.partitionBy(*PAIR).orderBy("_landed_us").rangeBetween(Window.unboundedPreceding, -1)
    rows = snapshot_landings.withColumn("_landed_us", key).withColumn(
        "overtaken_by", F.max("snapshot_at").over(w)
    )
    return rows.where(F.col("overtaken_by") > F.col("snapshot_at")).select(
        *PAIR, "snapshot_at", "landed_at", "overtaken_by"
    )


def listener_chart_diversity(history: DataFrame, dim_track: DataFrame, dim_artist: DataFrame) -> DataFrame:
    """Breadth of each current chart: rows, distinct primary artists and distinct genres."""
    cur = _current(history).join(dim_track.select("track_id", "artist_id"), "track_id", "left")
    cur = cur.join(dim_artist.select("artist_id", "genres"), "artist_id", "left")
    return cur.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("int").alias("tracks"),
        F.countDistinct("artist_id").cast("int").alias("distinct_artists"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.coalesce("genres", F.array().cast("array<string>"))))))
        .cast("int").alias("distinct_genres"),
    )


def chart_stability(versions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per time range, the number of stays of tracks in chart slots and their mean length in days.

    ``versions`` is the history in which a returning track starts a new stay.  A
    stay that is still open counts up to the newest accepted snapshot of its chart.
    """
    newest = accepted.groupBy("listener_id", "time_range").agg(F.max("snapshot_at").alias("_newest"))
    end = F.when(F.col("is_current"), F.col("_newest")).otherwise(F.col("valid_to"))
    stays = versions.join(newest, ["listener_id", "time_range"]).withColumn("_end", end)
    days = F.expr("timestampdiff(MICROSECOND, valid_from, _end)") / F.lit(86_400_000_000)
    return stays.groupBy("time_range").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count(F.when(F.col("is_current"), True)).alias("open_stays"),
        F.avg(days).alias("mean_days"),
    )
