"""How listeners engage with music: yearly reviews, retention, skips, favourites.

All functions take the deduplicated play log (listener_id, track_id,
played_at).  A shared account can hold a large share of all plays, so plays
are counted per listener and track, or split by hour, before anything orders
or joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.functions import hour_number, utc_wall_clock

YEAR = ["listener_id", "year"]
PLAY_KEY = ["listener_id", "track_id", "played_at"]


def _known(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("track_id").isNotNull() & F.col("played_at").isNotNull())


def _most_played(name: str, plays: str = "plays") -> Column:
    """The ``name`` with the most plays, the smallest on a tie; NULL names never win."""
    return F.min(F.when(F.col(name).isNotNull(), F.struct(-F.col(plays), F.col(name))))[name]


def year_review(plays: DataFrame, dim_track: DataFrame, dim_artist: DataFrame) -> DataFrame:
    """Per listener and calendar year: how much they played, what was new, and their favourites."""
    # Totals, genres and streaks all start from these counts, so the play log is built once.
    daily = _known(plays).groupBy("listener_id", "track_id", F.to_date("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("plays")).checkpoint()
    first_year = F.min("year").over(Window.partitionBy("listener_id", "track_id"))
    tracks = daily.groupBy("listener_id", "track_id", F.year("day").alias("year")).agg(
        F.sum("plays").alias("plays")
    ).withColumn("new", (F.col("year") == first_year).cast("long"))
    artists = tracks.join(dim_track.select("track_id", "artist_id", "duration_ms"), "track_id", "left").groupBy(
        *YEAR, "artist_id"
    ).agg(
        F.sum("plays").alias("plays"),
        F.count(F.lit(1)).alias("tracks"),
        F.sum("new").alias("new_tracks"),
        F.coalesce(F.sum(F.col("plays") * F.col("duration_ms")), F.lit(0)).alias("listened_ms"),
        F.min(F.struct((-F.col("plays")).alias("n"), "track_id")).alias("top_track"),
    )
    totals = artists.groupBy(*YEAR).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("plays", "tracks", "new_tracks", "listened_ms")],
        F.count("artist_id").alias("artists"),
        F.min("top_track")["track_id"].alias("top_track_id"),
        _most_played("artist_id").alias("top_artist_id"),
    )
    genres = dim_artist.select("artist_id", F.explode(F.array_distinct("genres")).alias("genre")).where(
        F.col("genre").isNotNull())
    top_genre = artists.join(genres, "artist_id").groupBy(*YEAR, "genre").agg(F.sum("plays").alias("plays")).groupBy(
        *YEAR).agg(_most_played("genre").alias("top_genre"))
    return totals.join(top_genre, YEAR, "left").join(_longest_streaks(daily), YEAR).select(
        *YEAR, "plays", "tracks", "new_tracks", "artists", "listened_ms",
        "top_track_id", "top_artist_id", "top_genre", "longest_streak",
    )


def _longest_streaks(daily: DataFrame) -> DataFrame:
    """Per listener and year, the most consecutive dates that all have a play."""
    days = daily.select("listener_id", "day").distinct().withColumn("year", F.year("day"))
    # Consecutive dates share their distance to their own position among the year's dates.
    position = F.row_number().over(Window.partitionBy(*YEAR).orderBy("day"))
    streaks = days.withColumn("start", F.date_sub("day", position)).groupBy(*YEAR, "start").agg(
        F.count(F.lit(1)).alias("days"))
    return streaks.groupBy(*YEAR).agg(F.max("days").cast("int").alias("longest_streak"))


def retention(plays: DataFrame) -> DataFrame:
    """Per month of first play, the share of its listeners active in each later month."""
    month = F.year("played_at") * 12 + F.month("played_at") - 1
    active = plays.where(F.col("played_at").isNotNull()).select("listener_id", month.alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("listener_id"))
    counts = active.withColumn("cohort", cohort).groupBy(
        "cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active"))
    # Everyone is active in the month of their first play.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    first_day = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return counts.select(
        first_day.alias("cohort_month"), "months_since", size.alias("cohort_size"), "active",
        (F.col("active") / size).cast("double").alias("share"),
    )


def skipped_tracks(plays: DataFrame, within: int = 30) -> DataFrame:
    """Plays that the same listener followed with another play at most ``within`` seconds later.

    Plays are ordered within (listener, hour).  Those in the first seconds of an
    hour are also shown to the hour before, so that no follower is missed.
    ``within`` is at most an hour.
    """
    second = F.minute("played_at") * 60 + F.second("played_at")
    hour = hour_number(F.col("played_at"))
    timed = plays.where(F.col("played_at").isNotNull()).select(
        *PLAY_KEY, (hour.cast("long") * 3600 + second).alias("at"), hour.alias("own"), second.alias("second"))
    seen = F.when(F.col("second") < within, F.array(F.col("own"), F.col("own") - 1)).otherwise(F.array("own"))
    followers = Window.partitionBy("listener_id", "hour").orderBy("at").rangeBetween(1, within)
    return timed.withColumn("hour", F.explode(seen)).withColumn("next", F.min("at").over(followers)).where(
        (F.col("hour") == F.col("own")) & F.col("track_id").isNotNull() & F.col("next").isNotNull()
    ).select(*PLAY_KEY, (F.col("next") - F.col("at")).cast("int").alias("seconds_to_next"))


def plays_with_chart_rank(elements: DataFrame, history: DataFrame) -> DataFrame:
    """Every play with its track's rank in the listener's own three charts at that moment.

    ``elements`` are play elements with their instant, ``history`` the chart
    history in which a returning track opens a new version.  Chart times are
    UTC, so the play's instant is compared, not its local time.  The stays of a
    track in one listener's charts travel as one array, so no play is copied.
    """
    moments = _known(elements).groupBy(*PLAY_KEY).agg(utc_wall_clock(F.min("played_sec")).alias("at"))
    stays = history.groupBy("listener_id", "track_id").agg(
        F.collect_list(F.struct("time_range", "rank", "valid_from", "valid_to")).alias("stays"))

    def rank_in(time_range: str) -> Column:
        then = F.filter("stays", lambda s: (s["time_range"] == time_range) & (s["valid_from"] <= F.col("at"))
                        & (F.col("at") < s["valid_to"]))
        return F.array_min(F.transform(then, lambda s: s["rank"]))

    return moments.join(stays, ["listener_id", "track_id"], "left").select(
        *PLAY_KEY, *[rank_in(f"{r}_term").alias(f"{r}_rank") for r in ("short", "medium", "long")])


def weekly_chart(plays: DataFrame, n: int = 50) -> DataFrame:
    """The n most played tracks of every week (Monday to Sunday) over all listeners.

    Each row tells where the track stood a week earlier, its best position so
    far and how many weeks it has been on the chart.
    """
    day = F.to_date("played_at")
    week = F.date_sub(day, F.weekday(day))
    per_listener = _known(plays).groupBy(week.alias("week_start"), "track_id", "listener_id").agg(
        F.count(F.lit(1)).alias("plays"))
    tracks = per_listener.groupBy("week_start", "track_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"))
    order = Window.partitionBy("week_start").orderBy(F.col("plays").desc(), F.col("track_id"))
    chart = tracks.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    so_far = Window.partitionBy("track_id").orderBy("week_start")
    week_before = F.lag("week_start").over(so_far) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "position", "track_id", "plays", "listeners",
        F.when(week_before, F.lag("position").over(so_far)).alias("previous_position"),
        F.min("position").over(so_far).alias("peak_position"),
        F.row_number().over(so_far).alias("weeks_on_chart"),
    )
