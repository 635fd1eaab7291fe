"""The reporting view over the current charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = [
    "listener_id", "track_name", "artist_name", "album_name", "rank", "time_range", "duration_s",
    "track_popularity", "artist_popularity", "album_popularity", "danceability", "energy",
    "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "tempo",
    "time_signature", "valence", "song_key", "release_date", "artist_genres",
]


def duration_seconds(ms):
    """Whole seconds, rounded toward zero: 215999 ms gives 215."""
    return F.expr(f"{ms} div 1000").cast("int")


def top_50_report(history: DataFrame, dim_track: DataFrame, dim_artist: DataFrame,
                  dim_album: DataFrame, song_keys: DataFrame) -> DataFrame:
    """Current chart rows with their track, primary artist, album and key name.

    A snowflake of left joins: the chart reaches the track, and the track
    supplies the artist, album and key.  No chart row is lost to a missing link.
    """
    cur = history.where(F.col("is_current")).select("listener_id", "track_id", "rank", "time_range")
    t = dim_track.select(
        "track_id", "artist_id", "album_id", "key",
        F.col("name").alias("track_name"),
        F.col("popularity").alias("track_popularity"),
        duration_seconds("duration_ms").alias("duration_s"),
        "danceability", "energy", "loudness", "mode", "speechiness", "acousticness",
        "instrumentalness", "liveness", "tempo", "time_signature", "valence",
    )
    ar = dim_artist.select(
        "artist_id",
        F.col("name").alias("artist_name"),
        F.col("popularity").alias("artist_popularity"),
        F.col("genres").alias("artist_genres"),
    )
    al = dim_album.select(
        "album_id",
        F.col("name").alias("album_name"),
        F.col("popularity").alias("album_popularity"),
        "release_date",
    )
    sk = song_keys.select("key", F.col("key_alpha").alias("song_key"))
    joined = (
        cur.join(t, "track_id", "left")
        .join(ar, "artist_id", "left")
        .join(al, "album_id", "left")
        .join(sk, "key", "left")
    )
    return joined.select(*REPORT_COLUMNS)
