"""The published report, renewed only where its sources changed.

The report is cut into the same slices as the chart history.  Every publication notes
the history slices and dimension batches that it was made from.  The next one renews the
slices whose charts changed since, and those whose charts show a track that has got new
dimension rows; all other slices keep the files they have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack.operators import report
from tunestack.plans.chart_store import HISTORY, SLICES, slice_of
from tunestack.sources.warehouse import Warehouse, new_id

# One row for each history slice, dimension batch and key table that a report was made from.
SEEN = T.StructType([T.StructField("source", T.StringType()), T.StructField("part", T.StringType())])
DIMENSION_TABLES = ("dim_track", "dim_artist", "dim_album", "track_features")


def sources(wh: Warehouse, song_keys: DataFrame) -> set[tuple[str, str]]:
    """What a report made now is made from, as (source, part) pairs."""
    names = song_keys.agg(F.sum(F.xxhash64("key", "key_alpha").cast("decimal(38,0)"))).first()[0]
    parts = {("song_keys", str(names))}
    parts |= {(HISTORY, f"{s}:{version}") for s, version in wh.slice_versions(HISTORY).items()}
    return parts | {(t, batch) for t in DIMENSION_TABLES for batch in wh.batch_ids(t)}


def tracks_with_news(wh: Warehouse, dim_track: DataFrame, new: set[tuple[str, str]]) -> DataFrame:
    """Ids of the tracks that a new batch describes, or whose artist or album it describes."""
    def keys(table: str, key: str) -> DataFrame:
        return wh.read_batches(table, ids=sorted(part for source, part in new if source == table)).select(key)

    by_artist = dim_track.join(keys("dim_artist", "artist_id"), "artist_id", "left_semi").select("track_id")
    by_album = dim_track.join(keys("dim_album", "album_id"), "album_id", "left_semi").select("track_id")
    own = keys("dim_track", "track_id").unionByName(keys("track_features", "track_id"))
    return own.unionByName(by_artist).unionByName(by_album)


def slices_to_renew(wh: Warehouse, view: str, dim_track: DataFrame, new: set[tuple[str, str]], slices: int) -> list[int]:
    """Slices of the report ``view`` that ``new`` sources change; all of them before its first publication."""
    if wh.slice_count(view) != slices or any(source == "song_keys" for source, _ in new):
        return list(range(slices))
    renewed = {int(part.split(":")[0]) for source, part in new if source == HISTORY}
    if any(source in DIMENSION_TABLES for source, _ in new):
        shown = wh.read_slices(HISTORY, [s for s in range(slices) if s not in renewed]).where("is_current")
        shown = shown.join(tracks_with_news(wh, dim_track, new), "track_id", "left_semi")
        renewed |= {r["slice"] for r in shown.select(slice_of(slices).alias("slice")).distinct().collect()}
    return sorted(renewed)


def publish(wh: Warehouse, view: str, dim_track: DataFrame, song_keys: DataFrame) -> DataFrame:
    """Bring the report ``view`` up to date and return it; without news nothing is written."""
    slices = wh.slice_count(HISTORY) or SLICES
    # Noted before the tables are read: what arrives in between is taken in again next time.
    now = sources(wh, song_keys)
    seen = wh.read_latest(f"{view}_sources", SEEN)
    new = now - (set() if seen is None else {(r["source"], r["part"]) for r in seen.collect()})
    renewed = slices_to_renew(wh, view, dim_track, new, slices) if new else []
    rows = report.top_50_report(
        wh.read_slices(HISTORY, renewed), dim_track, wh.read_batches("dim_artist"), wh.read_batches("dim_album"), song_keys)
    if new:
        commit_id = new_id()
        if renewed:
            wh.write_slices(view, rows.withColumn("slice", slice_of(slices)), commit_id, renewed, slices)
        wh.write_version(f"{view}_sources", wh.spark.createDataFrame(sorted(now), SEEN).coalesce(1), commit_id)
        wh.commit(commit_id)
    return wh.read_slices(view, schema=rows.schema)
