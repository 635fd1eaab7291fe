"""Catalogue coverage: what the dimensions resolve, what is missing, what to fetch next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.operators.dimensions import VERSION_ORDER, first_and_latest, first_per_key, primary_artist_ids
from tunestack.operators.ordinal import global_ordinal
from tunestack.schemas import DIM_ALBUM, DIM_ARTIST, DIM_TRACK, FEATURE_NAMES

# Request sizes of the catalogue endpoints: ids per lookup request.
BATCH_SIZES = {"track": 50, "features": 100, "artist": 50, "album": 20}


def distinct_referenced_ids(chart_rows: DataFrame, play_elements: DataFrame) -> DataFrame:
    """Every track id that charts or plays mention, first mention and where."""
    c = chart_rows.select("track_id", F.col("snapshot_at").alias("t"), F.lit(True).alias("c"), F.lit(False).alias("p"))
    p = play_elements.select("track_id", F.col("fetched_at").alias("t"), F.lit(False).alias("c"), F.lit(True).alias("p"))
    return c.unionByName(p).where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.min("t").alias("first_seen"),
        F.max("c").alias("in_charts"),
        F.max("p").alias("in_plays"),
    )


def missing_ids(referenced: DataFrame, dim_track: DataFrame, features: DataFrame,
                dim_artist: DataFrame, dim_album: DataFrame) -> DataFrame:
    """(kind, id, first_seen) of ids no dimension row resolves.

    first_seen orders track ids for batching; other kinds order by id alone.
    """
    no_ts = F.lit(None).cast("timestamp_ntz")
    track = referenced.join(dim_track.select("track_id"), "track_id", "left_anti").select(
        F.lit("track").alias("kind"), F.col("track_id").alias("id"), F.col("first_seen")
    )
    feats = dim_track.select("track_id").join(
        features.select("track_id").where(F.col("track_id").isNotNull()), "track_id", "left_anti"
    ).select(F.lit("features").alias("kind"), F.col("track_id").alias("id"), no_ts.alias("first_seen"))
    artist = dim_track.select(F.col("artist_id").alias("id")).where(F.col("id").isNotNull()).distinct().join(
        dim_artist.select(F.col("artist_id").alias("id")), "id", "left_anti"
    ).select(F.lit("artist").alias("kind"), "id", no_ts.alias("first_seen"))
    album = dim_track.select(F.col("album_id").alias("id")).where(F.col("id").isNotNull()).distinct().join(
        dim_album.select(F.col("album_id").alias("id")), "id", "left_anti"
    ).select(F.lit("album").alias("kind"), "id", no_ts.alias("first_seen"))
    return track.unionByName(feats).unionByName(artist).unionByName(album)


def lookup_batches(missing: DataFrame, sizes: dict[str, int] = BATCH_SIZES) -> DataFrame:
    """Split each kind's missing ids into request batches, in the kind's order."""
    numbered = global_ordinal(
        missing, [F.col("kind"), F.col("first_seen").asc_nulls_first(), F.col("id")], "_n"
    )
    firsts = numbered.groupBy("kind").agg(F.min("_n").alias("_first"))
    size = F.create_map(*[x for k, v in sizes.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")]
    n = numbered.join(F.broadcast(firsts), "kind").withColumn("_k", F.col("_n") - F.col("_first"))
    return n.select(
        "kind",
        (F.floor(F.col("_k") / size) + 1).cast("int").alias("batch_no"),
        (F.pmod(F.col("_k"), size) + 1).cast("int").alias("position"),
        "id",
    )


def missing_dimension_keys(missing: DataFrame, chart_rows: DataFrame, play_elements: DataFrame,
                           dim_track: DataFrame) -> DataFrame:
    """Missing ids with how many rows refer to them."""
    track_refs = chart_rows.select("track_id").unionByName(play_elements.select("track_id")).groupBy(
        F.col("track_id").alias("id")
    ).agg(F.count(F.lit(1)).alias("r")).select(F.lit("track").alias("kind"), "id", "r")
    artist_refs = dim_track.groupBy(F.col("artist_id").alias("id")).agg(F.count(F.lit(1)).alias("r")).select(
        F.lit("artist").alias("kind"), "id", "r"
    )
    album_refs = dim_track.groupBy(F.col("album_id").alias("id")).agg(F.count(F.lit(1)).alias("r")).select(
        F.lit("album").alias("kind"), "id", "r"
    )
    refs = track_refs.unionByName(artist_refs).unionByName(album_refs)
    out = missing.select("kind", "id").join(refs, ["kind", "id"], "left")
    return out.select(
        "kind", "id",
        F.when(F.col("kind") == "features", F.lit(1)).otherwise(F.coalesce(F.col("r"), F.lit(0)))
        .cast("long").alias("references"),
    )


def track_popularity_changes(tracks: DataFrame) -> DataFrame:
    """Popularity over a track's fetched versions against its first-seen value."""
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return tracks.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("popularity", order).alias("first_popularity"),
        F.max_by("popularity", order).alias("last_popularity"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
        (F.countDistinct("popularity") > 1).alias("changed"),
    )


def _album_members(dim_album: DataFrame) -> DataFrame:
    return dim_album.select("album_id", F.explode("track_ids").alias("track_id")).where(
        F.col("track_id").isNotNull()
    ).distinct()


def album_completeness(dim_album: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Listed track ids against the stated count and the track dimension."""
    known = _album_members(dim_album).join(dim_track.select("track_id"), "track_id", "left_semi").groupBy(
        "album_id"
    ).agg(F.count(F.lit(1)).alias("known"))
    back = dim_track.where(F.col("album_id").isNotNull()).groupBy("album_id").agg(
        F.count(F.lit(1)).alias("pointing_back")
    )
    listed = F.size("track_ids")
    return dim_album.join(known, "album_id", "left").join(back, "album_id", "left").select(
        "album_id",
        listed.cast("int").alias("listed"),
        "total_tracks",
        (F.col("total_tracks") - listed).cast("int").alias("unlisted"),
        F.coalesce(F.col("known"), F.lit(0)).cast("int").alias("known"),
        F.coalesce(F.col("pointing_back"), F.lit(0)).cast("long").alias("pointing_back"),
    )


def album_artists(dim_album: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Each album's artists: the primary artists of its listed, known tracks."""
    per = _album_members(dim_album).join(dim_track.select("track_id", "artist_id"), "track_id").groupBy(
        "album_id"
    ).agg(
        F.sort_array(F.collect_set("artist_id")).alias("_artists"),
        F.countDistinct("track_id").alias("_known"),
    )
    artists = F.coalesce(F.col("_artists"), F.array().cast("array<string>"))
    return dim_album.select("album_id").join(per, "album_id", "left").select(
        "album_id",
        artists.alias("artist_ids"),
        F.size(artists).cast("int").alias("n_artists"),
        F.coalesce(F.col("_known"), F.lit(0)).cast("int").alias("tracks_known"),
    )


def artist_track_bridge(dim_track: DataFrame) -> DataFrame:
    """Track-to-artist bridge from the ordered artist lists, featured artists included."""
    rows = dim_track.select("track_id", F.posexplode("artist_ids").alias("_pos", "artist_id"))
    return rows.where(F.col("artist_id").isNotNull()).select(
        "track_id",
        (F.col("_pos") + 1).cast("int").alias("artist_position"),
        "artist_id",
        (F.col("_pos") == 0).alias("is_primary"),
    )


def song_key_distribution(dim_track: DataFrame, song_keys: DataFrame) -> DataFrame:
    """Tracks per decoded key name and mode."""
    sk = song_keys.select("key", F.col("key_alpha").alias("song_key"))
    rows = dim_track.select("key", "mode", "explicit").join(sk, "key", "left")
    return rows.groupBy("song_key", "mode").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count(F.when(F.col("explicit"), True)).alias("explicit_tracks"),
    )


def album_artist_agreement(dim_album: DataFrame, album_credits: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Per album, how many of its known tracks share its first credited artist."""
    credited = first_per_key(album_credits, "album_id", ["album_artist_id"])
    tracks = dim_track.groupBy("album_id", "artist_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = dim_album.select("album_id").join(credited, "album_id", "left").join(tracks, "album_id", "left")
    same = F.col("artist_id") == F.col("album_artist_id")

    def total(n):
        return F.coalesce(F.sum(n), F.lit(0)).cast("long")

    return rows.groupBy("album_id", "album_artist_id").agg(
        total(F.col("_n")).alias("tracks"),
        total(F.when(same, F.col("_n"))).alias("same_artist"),
        total(F.when(~same, F.col("_n"))).alias("other_artist"),
    )


def _stale(versions: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """One row per column with the rows whose first value is not the latest one.

    ``columns`` maps each column to the prefix of its two version structs.
    """
    counts = versions.agg(F.count(F.lit(1)).alias("rows"), *[
        F.count(F.when(~F.col(f"{p}first.{c}").eqNullSafe(F.col(f"{p}latest.{c}")), True)).alias(f"_{c}")
        for c, p in columns.items()
    ])
    per_column = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_{c}").alias("stale")) for c in columns]))
    return counts.select(F.lit(table).alias("table"), "rows", per_column.alias("c")).select(
        "table", "c.column", "rows", "c.stale")


def stale_dimension_values(tracks: DataFrame, features: DataFrame, artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Per column of the insert-only dimensions, rows that differ from what the catalogue last returned.

    A track without a feature record is not stale in its feature columns.
    """
    base = [c for c in DIM_TRACK.fieldNames()[1:] if c not in FEATURE_NAMES]
    track_versions = first_and_latest(tracks, "track_id", base)
    feature_versions = first_and_latest(features, "track_id", FEATURE_NAMES).select(
        "track_id", F.col("first").alias("feature_first"), F.col("latest").alias("feature_latest"))
    primary = primary_artist_ids(track_versions.select("first.artist_id"))
    artist_columns, album_columns = DIM_ARTIST.fieldNames()[1:], DIM_ALBUM.fieldNames()[1:]
    artist_versions = first_and_latest(artists, "artist_id", artist_columns).join(primary, "artist_id", "left_semi")
    return _stale(
        track_versions.join(feature_versions, "track_id", "left"), "dim_track",
        dict.fromkeys(base, "") | dict.fromkeys(FEATURE_NAMES, "feature_"),
    ).unionByName(
        _stale(artist_versions, "dim_artist", dict.fromkeys(artist_columns, ""))
    ).unionByName(
        _stale(first_and_latest(albums, "album_id", album_columns), "dim_album", dict.fromkeys(album_columns, ""))
    )
