"""The warehouse's named queries over one landing root.

Every function takes a SparkSession and the landing root (the folder holding
``<table>.parquet`` for each landed table) and returns a lazy DataFrame with
the documented columns.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.operators import (
    catalogue,
    chart_analytics,
    clustering,
    engagement,
    flatten,
    graph,
    history,
    plays,
    report,
    similarity,
)
from tunestack.plans.landing import Landing
from tunestack.sources import landed

CHART_AS_OF = "2025-01-15 00:00:00"
PLAYS_AS_OF = "2025-04-01 00:00:00"


# ---------------------------------------------------------------- validation

def validate_landed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Rows, responses, copies, malformed responses and entries per landed table."""
    return landed.validate(spark, root)


# ---------------------------------------------------------------- flattening

def flatten_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).chart_rows


def flatten_plays(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_plays(Landing(spark, root).parsed("play_polls"))


def flatten_tracks(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).tracks


def flatten_audio_features(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).features


def flatten_artists(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).artists


def flatten_albums(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).albums


def parse_release_dates(spark: SparkSession, root: str) -> DataFrame:
    return flatten.release_date_texts(Landing(spark, root).parsed("album_lookups"))


# ---------------------------------------------------------------- dimensions

def build_dim_track(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).dim_track


def build_dim_artist(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).dim_artist


def build_dim_album(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).dim_album


def _missing(lnd: Landing) -> DataFrame:
    refs = catalogue.distinct_referenced_ids(lnd.chart_rows, lnd.play_elements)
    return catalogue.missing_ids(refs, lnd.dim_track, lnd.features, lnd.dim_artist, lnd.dim_album)


def lookup_batches(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.lookup_batches(_missing(Landing(spark, root)))


def missing_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return catalogue.missing_dimension_keys(_missing(lnd), lnd.chart_rows, lnd.play_elements, lnd.dim_track)


def distinct_referenced_ids(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return catalogue.distinct_referenced_ids(lnd.chart_rows, lnd.play_elements)


def track_popularity_changes(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.track_popularity_changes(Landing(spark, root).tracks)


def album_completeness(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return catalogue.album_completeness(lnd.dim_album, lnd.dim_track)


def album_artists(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return catalogue.album_artists(lnd.dim_album, lnd.dim_track)


def album_artist_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether the first artist of an album's tracks is the album's own first artist."""
    lnd = Landing(spark, root)
    return catalogue.album_artist_agreement(lnd.dim_album, lnd.album_credits, lnd.dim_track)


def stale_dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dimension column that no longer match the catalogue."""
    lnd = Landing(spark, root)
    return catalogue.stale_dimension_values(lnd.tracks, lnd.features, lnd.artists, lnd.albums)


def artist_track_bridge(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.artist_track_bridge(Landing(spark, root).dim_track)


def artist_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.artist_collaboration_components(Landing(spark, root).dim_track)


def song_key_distribution(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return catalogue.song_key_distribution(lnd.dim_track, lnd.song_keys)


def track_mood_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clustering.track_mood_clusters(Landing(spark, root).dim_track)


# ---------------------------------------------------------------- chart history

def chart_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).history_drop


def chart_history_versioned(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).history("version")


def _prior_and_stage(lnd: Landing) -> tuple[DataFrame, DataFrame]:
    earlier, latest = history.split_latest(lnd.accepted)
    return history.backfill(earlier, "drop"), history.stage(latest)


def changed_slots(spark: SparkSession, root: str) -> DataFrame:
    prior, staged = _prior_and_stage(Landing(spark, root))
    return history.changed_slots(prior, staged)


def new_versions(spark: SparkSession, root: str) -> DataFrame:
    prior, staged = _prior_and_stage(Landing(spark, root))
    return history.new_versions(prior, staged)


def replay_snapshots_in_order(spark: SparkSession, root: str) -> DataFrame:
    from tunestack.operators.replay import replay_in_order

    return replay_in_order(Landing(spark, root).accepted)


def chart_as_of(spark: SparkSession, root: str, as_of: str = CHART_AS_OF) -> DataFrame:
    return chart_analytics.chart_as_of(Landing(spark, root).history_drop, as_of)


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    return chart_analytics.history_summary(Landing(spark, root).history_drop)


def orphaned_slots(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return chart_analytics.orphaned_slots(lnd.history_drop, lnd.accepted)


def double_current_tracks(spark: SparkSession, root: str) -> DataFrame:
    return chart_analytics.double_current_tracks(Landing(spark, root).history_drop)


def chart_reentries(spark: SparkSession, root: str) -> DataFrame:
    return chart_analytics.chart_reentries(Landing(spark, root).history("version"))


def late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    pages = lnd.well_formed("chart_pages")
    landings = pages.groupBy("listener_id", "time_range", F.col("fetched_at").alias("snapshot_at")).agg(
        F.min("landed_at").alias("landed_at")
    )
    snaps = lnd.chart_rows.select(*history.SNAPSHOT).distinct()
    return chart_analytics.late_snapshots(landings.join(snaps, history.SNAPSHOT, "left_semi"))


# ---------------------------------------------------------------- chart analytics

def chart_tenure(spark: SparkSession, root: str) -> DataFrame:
    return chart_analytics.chart_tenure(Landing(spark, root).accepted_snapshots)


def chart_movers(spark: SparkSession, root: str) -> DataFrame:
    return chart_analytics.chart_movers(Landing(spark, root).accepted)


def chart_churn(spark: SparkSession, root: str) -> DataFrame:
    return chart_analytics.chart_churn(Landing(spark, root).accepted_snapshots)


def chart_vs_plays_agreement(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return chart_analytics.chart_vs_plays_agreement(lnd.accepted, lnd.plays)


def new_tracks_in_charts(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return chart_analytics.new_tracks_in_charts(lnd.accepted, lnd.plays)


def chart_audio_profile(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return chart_analytics.chart_audio_profile(lnd.history_drop, lnd.dim_track)


def _report(lnd: Landing) -> DataFrame:
    return report.top_50_report(lnd.history_drop, lnd.dim_track, lnd.dim_artist, lnd.dim_album, lnd.song_keys)


def top_50_report(spark: SparkSession, root: str) -> DataFrame:
    """Current charts with track, artist, album and audio attributes."""
    return _report(Landing(spark, root))


def report_gap_counts(spark: SparkSession, root: str) -> DataFrame:
    r = _report(Landing(spark, root))
    return r.groupBy("time_range").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), True)).alias(f"null_{c}")
          for c in ("track_name", "artist_name", "album_name", "song_key")],
    )


def genre_chart_share(spark: SparkSession, root: str) -> DataFrame:
    return chart_analytics.genre_chart_share(_report(Landing(spark, root)))


def artist_chart_share(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return chart_analytics.artist_chart_share(lnd.history_drop, lnd.dim_track)


def listener_taste_drift(spark: SparkSession, root: str) -> DataFrame:
    lnd = Landing(spark, root)
    return chart_analytics.listener_taste_drift(lnd.history_drop, lnd.dim_track)


def listener_chart_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct primary artists and genres in every current chart."""
    lnd = Landing(spark, root)
    return chart_analytics.listener_chart_diversity(lnd.history_drop, lnd.dim_track, lnd.dim_artist)


def similar_listeners(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similar_listeners(Landing(spark, root).all_time_tracks)


def recommend_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Up to 50 tracks per listener that similar listeners chart and they never played."""
    lnd = Landing(spark, root).pin("all_time_tracks")
    sets = lnd.all_time_tracks
    return similarity.recommend_tracks(sets, similarity.similar_listeners(sets), lnd.plays)


def chart_stability_by_range(spark: SparkSession, root: str) -> DataFrame:
    """How long tracks stay in a chart slot, per time range."""
    lnd = Landing(spark, root)
    return chart_analytics.chart_stability(lnd.history("version"), lnd.accepted)


# ---------------------------------------------------------------- plays

def latest_plays(spark: SparkSession, root: str) -> DataFrame:
    return plays.latest_plays(Landing(spark, root).plays)


def top_tracks_from_plays(spark: SparkSession, root: str, as_of: str = PLAYS_AS_OF) -> DataFrame:
    return plays.top_tracks(Landing(spark, root).plays, as_of).select(
        "listener_id", "time_range", "rank", "track_id", "plays"
    )


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    return plays.listening_sessions(Landing(spark, root).plays)


def next_track_transitions(spark: SparkSession, root: str) -> DataFrame:
    return plays.next_track_transitions(Landing(spark, root).plays)


# ---------------------------------------------------------------- engagement

def listener_year_review(spark: SparkSession, root: str) -> DataFrame:
    """Every listener's year: plays, discoveries, favourites and longest streak of days."""
    lnd = Landing(spark, root)
    return engagement.year_review(lnd.plays, lnd.dim_track, lnd.dim_artist)


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new listeners who still listen in later months."""
    return engagement.retention(Landing(spark, root).plays)


def skipped_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Plays followed by another play of the listener within 30 seconds."""
    return engagement.skipped_tracks(Landing(spark, root).plays)


def plays_with_chart_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every play with the rank its track then had in the listener's own charts."""
    lnd = Landing(spark, root)
    return engagement.plays_with_chart_rank(lnd.play_copies, lnd.history("version"))


def weekly_top_50(spark: SparkSession, root: str) -> DataFrame:
    """The weekly top 50 over all listeners, with each track's past on the chart."""
    return engagement.weekly_chart(Landing(spark, root).plays)


# ---------------------------------------------------------------- approximate
