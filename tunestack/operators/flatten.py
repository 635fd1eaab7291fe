"""Flatten parsed landed responses into relational rows.

Each function takes well-formed, distinct responses with their parsed
``entries`` array (see :func:`tunestack.sources.landed.well_formed`) and
explodes it with a positional generator, so ranks and positions come from the
order of the response and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.functions import instant_seconds, parse_release_date, wall_clock
from tunestack.functions.time import DEFAULT_ZONE
from tunestack.schemas import FEATURE_NAMES

PAGE_KEY = ["listener_id", "time_range", "fetched_at", "page_offset"]


def _explode(df: DataFrame, keep: list[str]) -> DataFrame:
    # The outer generator keeps Spark from inferring a size filter that would
    # repeat the JSON parse; responses without entries give one empty row,
    # dropped here.
    rows = df.select(*keep, F.posexplode_outer("entries").alias("_pos", "e"))
    return rows.where(F.col("_pos").isNotNull()).withColumn("position", (F.col("_pos") + 1).cast("int"))


def flatten_top_tracks(pages: DataFrame) -> DataFrame:
    """Chart pages to (listener_id, time_range, snapshot_at, rank, track_id).

    Rank is absolute: ``page_offset`` plus the 1-based position in the page.
    When two distinct well-formed responses claim the same page of one
    snapshot, the one with the smaller response_id wins; malformed responses
    (NULL ``entries``) lose to any well-formed one.
    """
    return _explode(_one_per_page(pages, F.col("entries")), PAGE_KEY).select(
        "listener_id",
        "time_range",
        F.col("fetched_at").alias("snapshot_at"),
        (F.col("page_offset") + F.col("position")).cast("int").alias("rank"),
        F.col("e.id").alias("track_id"),
    )


def _one_per_page(pages: DataFrame, entries: Column) -> DataFrame:
    pick = F.struct(F.col("entries").isNull(), F.col("response_id"))
    return pages.groupBy(*PAGE_KEY).agg(F.min_by(entries, pick).alias("entries"))


def chart_snapshots(pages: DataFrame) -> DataFrame:
    """The rows of :func:`flatten_top_tracks` as one row per snapshot, with the arrays ``track_ids`` and ``ranks``.

    A chart stays one short row this way, so ordering snapshots takes little memory.  Empty charts have no row.
    """
    page = _one_per_page(pages, F.col("entries.id")).where(F.size("entries") > 0)
    ranks = F.transform("entries", lambda _, i: (F.col("page_offset") + i + 1).cast("int"))
    snapshot = page.groupBy("listener_id", "time_range", F.col("fetched_at").alias("snapshot_at")).agg(
        F.collect_list(F.struct(F.col("entries").alias("track_ids"), ranks.alias("ranks"))).alias("pages"))
    return snapshot.select(
        "listener_id", "time_range", "snapshot_at",
        F.flatten("pages.track_ids").alias("track_ids"), F.flatten("pages.ranks").alias("ranks"))


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshots of :func:`chart_snapshots` back to one row per rank, as :func:`flatten_top_tracks` has them."""
    slots = F.explode(F.arrays_zip("ranks", "track_ids")).alias("_slot")
    return snapshots.select("listener_id", "time_range", "snapshot_at", slots).select(
        "listener_id", "time_range", "snapshot_at", F.col("_slot.ranks").alias("rank"), F.col("_slot.track_ids").alias("track_id"))


def play_elements(polls: DataFrame, zone: str = DEFAULT_ZONE, also: tuple[str, ...] = ()) -> DataFrame:
    """Every element of every poll, with its instant in whole epoch seconds and its poll's columns ``also``.

    ``played_sec`` is NULL when ``played_at`` is absent or names no instant;
    ``played_at`` is that second as wall-clock time in ``zone``.
    """
    rows = _explode(polls, ["response_id", "listener_id", "fetched_at", *also])
    sec = instant_seconds(F.col("e.played_at"))
    return rows.select(
        "response_id",
        "listener_id",
        "fetched_at",
        *also,
        "position",
        F.col("e.track.id").alias("track_id"),
        sec.alias("played_sec"),
    ).withColumn("played_at", wall_clock(F.col("played_sec"), zone))


def flatten_plays(polls: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Play polls to one row per element with a whole-second local ``played_at``."""
    return play_elements(polls, zone).select(
        "response_id", "listener_id", "fetched_at", "position", "track_id", "played_at"
    )


def flatten_tracks(responses: DataFrame) -> DataFrame:
    """Track lookups to one row per returned track version."""
    rows = _explode(responses, ["response_id", "fetched_at"]).where(F.col("e").isNotNull())
    artist_ids = F.coalesce(F.col("e.artists.id"), F.array().cast("array<string>"))
    return rows.select(
        "response_id",
        "position",
        "fetched_at",
        F.col("e.id").alias("track_id"),
        F.get(artist_ids, 0).alias("artist_id"),
        artist_ids.alias("artist_ids"),
        F.col("e.name").alias("name"),
        F.col("e.duration_ms").alias("duration_ms"),
        F.col("e.explicit").alias("explicit"),
        F.col("e.popularity").alias("popularity"),
        F.col("e.album.id").alias("album_id"),
    )


def flatten_audio_features(responses: DataFrame) -> DataFrame:
    """Audio feature lookups to one row per returned feature record."""
    rows = _explode(responses, ["response_id", "fetched_at"]).where(F.col("e").isNotNull())
    return rows.select(
        "response_id",
        "position",
        "fetched_at",
        F.col("e.id").alias("track_id"),
        *[F.col(f"e.{n}").alias(n) for n in FEATURE_NAMES],
    )


def flatten_artists(responses: DataFrame) -> DataFrame:
    """Artist lookups to one row per returned artist version."""
    rows = _explode(responses, ["response_id", "fetched_at"]).where(F.col("e").isNotNull())
    return rows.select(
        "response_id",
        "position",
        "fetched_at",
        F.col("e.id").alias("artist_id"),
        F.col("e.name").alias("name"),
        F.coalesce(F.col("e.genres"), F.array().cast("array<string>")).alias("genres"),
        F.col("e.popularity").alias("popularity"),
    )


def flatten_albums(responses: DataFrame) -> DataFrame:
    """Album lookups to one row per returned album version, release date parsed."""
    rows = _explode(responses, ["response_id", "fetched_at"]).where(F.col("e").isNotNull())
    return rows.select(
        "response_id",
        "position",
        "fetched_at",
        F.col("e.id").alias("album_id"),
        F.col("e.name").alias("name"),
        F.col("e.popularity").alias("popularity"),
        parse_release_date(F.col("e.release_date")).alias("release_date"),
        F.col("e.total_tracks").alias("total_tracks"),
        F.coalesce(F.col("e.tracks.items.id"), F.array().cast("array<string>")).alias("track_ids"),
    )


def album_credits(responses: DataFrame) -> DataFrame:
    """Album lookups to the first credited artist of each returned album version."""
    rows = _explode(responses, ["response_id", "fetched_at"]).where(F.col("e").isNotNull())
    return rows.select(
        "response_id",
        "position",
        "fetched_at",
        F.col("e.id").alias("album_id"),
        F.get(F.col("e.artists.id"), 0).alias("album_artist_id"),
    )


def release_date_texts(responses: DataFrame) -> DataFrame:
    """Every distinct release-date text of the album lookups, with its parsed date."""
    rows = _explode(responses, ["response_id"]).where(F.col("e").isNotNull())
    texts = rows.select(F.col("e.release_date").alias("release_text")).where(
        F.col("release_text").isNotNull()
    ).distinct()
    return texts.select("release_text", parse_release_date(F.col("release_text")).alias("release_date"))
