"""Insert-only dimensions: first fetched version wins.

A catalogue entity may be fetched many times, and popularity drifts between
fetches.  The dimension keeps the first version (earliest ``fetched_at``, then
smallest ``response_id``, then smallest ``position``) and never updates it.
``first_per_key`` is a plain hash aggregation with map-side partial
aggregation, so a key fetched very often costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.schemas import DIM_ALBUM, DIM_ARTIST, DIM_TRACK, FEATURE_NAMES

VERSION_ORDER = ["fetched_at", "response_id", "position"]


def first_per_key(df: DataFrame, key: str | list[str], values: list[str],
                  order: list[str] = VERSION_ORDER) -> DataFrame:
    """Of rows sharing ``key``, the values of the first row in ``order``.

    ``order`` must be a total order within a key; rows with a NULL key are dropped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    first = df.where(cond).groupBy(*keys).agg(
        F.min_by(F.struct(*values), F.struct(*order)).alias("_first")
    )
    return first.select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def first_and_latest(df: DataFrame, key: str, values: list[str], order: list[str] = VERSION_ORDER) -> DataFrame:
    """Per ``key``, its first and its latest version as the structs ``first`` and ``latest``, in one pass."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min_by(F.struct(*values), F.struct(*order)).alias("first"),
        F.max_by(F.struct(*values), F.struct(*order)).alias("latest"),
    )


def build_dim_track(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """One row per track from its first version, with its first feature record."""
    base = [c for c in DIM_TRACK.fieldNames()[1:] if c not in FEATURE_NAMES]
    t = first_per_key(tracks, "track_id", base)
    f = first_per_key(features, "track_id", FEATURE_NAMES)
    return t.join(f, "track_id", "left").select(*DIM_TRACK.fieldNames())


def fill_features(dim_track: DataFrame, features: DataFrame) -> DataFrame:
    """Tracks without any feature take their record of ``features``, which has one row per track."""
    late = features.select("track_id", F.struct(*FEATURE_NAMES).alias("_late"))
    empty = F.coalesce(*[F.col(c).cast("string") for c in FEATURE_NAMES]).isNull()
    filled = [F.when(empty, F.col("_late")[c]).otherwise(F.col(c)).alias(c) if c in FEATURE_NAMES else c for c in DIM_TRACK.fieldNames()]
    return dim_track.join(late, "track_id", "left").select(*filled)


def primary_artist_ids(dim_track: DataFrame) -> DataFrame:
    return dim_track.select("artist_id").where(F.col("artist_id").isNotNull()).distinct()


def artist_versions(artists: DataFrame) -> DataFrame:
    """The first fetched version of every looked-up artist, primary or not."""
    return first_per_key(artists, "artist_id", DIM_ARTIST.fieldNames()[1:])


def build_dim_artist(dim_track: DataFrame, artists: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Primary artists only, each from its first fetched version.

    ``first`` may pass :func:`artist_versions` already computed.
    """
    first = artist_versions(artists) if first is None else first
    return first.join(primary_artist_ids(dim_track), "artist_id", "left_semi").select(
        *DIM_ARTIST.fieldNames()
    )


def build_dim_album(albums: DataFrame) -> DataFrame:
    """One row per album from its first fetched version."""
    return first_per_key(albums, "album_id", DIM_ALBUM.fieldNames()[1:]).select(
        *DIM_ALBUM.fieldNames()
    )


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target``: what an insert-only load adds.

    Only the key columns of the target are read.  NULL keys never match, so
    rows with a NULL key always pass through.
    """
    return batch.join(target.select(*keys), keys, "left_anti")


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once or are NULL: rows that break a primary key."""
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | null_key)
