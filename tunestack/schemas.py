"""Explicit schemas: landed tables, JSON payloads and warehouse tables.

Nothing is inferred.  Landed tables are read with these schemas and payloads
are parsed with them, so a changed upstream shape shows up as malformed
responses instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- landed tables
CHART_PAGES = _struct(
    ("response_id", L), ("listener_id", L), ("fetched_at", NTZ), ("landed_at", NTZ),
    ("time_range", S), ("page_offset", I), ("payload", S),
)
PLAY_POLLS = _struct(
    ("response_id", L), ("listener_id", L), ("fetched_at", NTZ), ("landed_at", NTZ), ("payload", S),
)
LOOKUP = _struct(("response_id", L), ("fetched_at", NTZ), ("payload", S))
SONG_KEYS = _struct(("key", I), ("key_alpha", S))

LANDED = {
    "chart_pages": CHART_PAGES,
    "play_polls": PLAY_POLLS,
    "track_lookups": LOOKUP,
    "feature_lookups": LOOKUP,
    "artist_lookups": LOOKUP,
    "album_lookups": LOOKUP,
    "song_keys": SONG_KEYS,
}

# Name of the top-level array of each landed payload; None means the payload
# itself is the array (audio feature responses).
TOP_ARRAY = {
    "chart_pages": "items",
    "play_polls": "items",
    "track_lookups": "tracks",
    "feature_lookups": None,
    "artist_lookups": "artists",
    "album_lookups": "albums",
}


# ---------------------------------------------------------------- payloads
ID_ONLY = _struct(("id", S))

CHART_ITEM = ID_ONLY
PLAY_ITEM = _struct(("track", ID_ONLY), ("played_at", S))
TRACK = _struct(
    ("id", S), ("name", S), ("duration_ms", I), ("explicit", B), ("popularity", I),
    ("album", ID_ONLY), ("artists", T.ArrayType(ID_ONLY)),
)
FEATURE_NAMES = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]
FEATURE_TYPES = {"key": I, "mode": I, "time_signature": I}
FEATURE = _struct(("id", S), *[(n, FEATURE_TYPES.get(n, D)) for n in FEATURE_NAMES])
ARTIST = _struct(("id", S), ("name", S), ("genres", T.ArrayType(S)), ("popularity", I))
ALBUM = _struct(
    ("id", S), ("name", S), ("popularity", I), ("release_date", S), ("total_tracks", I),
    ("tracks", _struct(("items", T.ArrayType(ID_ONLY)))), ("artists", T.ArrayType(ID_ONLY)),
)

ELEMENT = {
    "chart_pages": CHART_ITEM,
    "play_polls": PLAY_ITEM,
    "track_lookups": TRACK,
    "feature_lookups": FEATURE,
    "artist_lookups": ARTIST,
    "album_lookups": ALBUM,
}


# ---------------------------------------------------------------- warehouse tables
DIM_TRACK = _struct(
    ("track_id", S), ("artist_id", S), ("artist_ids", T.ArrayType(S)), ("name", S),
    ("duration_ms", I), ("explicit", B), ("popularity", I), ("album_id", S),
    *[(n, FEATURE_TYPES.get(n, D)) for n in FEATURE_NAMES],
)
DIM_ARTIST = _struct(("artist_id", S), ("name", S), ("genres", T.ArrayType(S)), ("popularity", I))
DIM_ALBUM = _struct(
    ("album_id", S), ("name", S), ("popularity", I), ("release_date", T.DateType()),
    ("total_tracks", I), ("track_ids", T.ArrayType(S)),
)
FACT_PLAYS = _struct(("listener_id", L), ("track_id", S), ("played_at", NTZ))
PLAY_DAYS = _struct(("listener_id", L), ("track_id", S), ("play_date", T.DateType()), ("plays", L))
FACT_CHART = _struct(
    ("listener_id", L), ("track_id", S), ("rank", I), ("time_range", S),
    ("is_current", B), ("valid_from", NTZ), ("valid_to", NTZ),
)

# The first feature record of each track, kept for tracks that were written before it came.
TRACK_FEATURES = T.StructType([f for f in DIM_TRACK.fields if f.name == "track_id" or f.name in FEATURE_NAMES])

WAREHOUSE = {
    "dim_track": DIM_TRACK,
    "track_features": TRACK_FEATURES,
    "dim_artist": DIM_ARTIST,
    "dim_album": DIM_ALBUM,
    "fact_recently_played": FACT_PLAYS,
    "play_days": PLAY_DAYS,
    "fact_top_50": FACT_CHART,
    "fact_top_50_stage": FACT_CHART,
}

TIME_RANGES = ["short_term", "medium_term", "long_term"]
