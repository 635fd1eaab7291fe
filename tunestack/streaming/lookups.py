"""Streaming dimension loads from the four catalogue lookup streams.

The four lookup tables arrive as one stream (a union tagged by table), so a
single writer folds every micro-batch.  Insert-only tables hold the first
version of each entity in arrival order, which within each lookup stream is
fetch order:

* ``dim_track`` - every track once, with its features if they are known by then;
* ``track_features`` - the first feature record of each track; readers of
  ``dim_track`` fill features that were empty when the track was written;
* ``artist_versions`` - the first version of every looked-up artist;
* ``dim_album`` - the first version of every album.

``dim_artist`` holds the artist versions of primary artists and gains them as
tracks name them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack import schemas
from tunestack.operators import dimensions, flatten
from tunestack.plans.pipelines import QUARANTINE, _conform, read_dim_track
from tunestack.sources import landed
from tunestack.sources.warehouse import Warehouse, new_id
from tunestack.streaming import batch_source, run_available, stream_identity

LOOKUP_TABLES = ["track_lookups", "feature_lookups", "artist_lookups", "album_lookups"]
BASE = [c for c in schemas.DIM_TRACK.fieldNames() if c not in schemas.FEATURE_NAMES]


def _parsed(batch: DataFrame, table: str) -> DataFrame:
    return landed.with_entries(batch.where(F.col("_table") == table).drop("_table"), table)


def fold_lookup_batch(wh: Warehouse, batch: DataFrame, source: str) -> None:
    if wh.committed_as(source):
        return
    commit_id = new_id()
    parsed = {t: _parsed(batch, t) for t in LOOKUP_TABLES}
    bad = reduce(DataFrame.unionByName, [
        p.where(F.col("malformed")).select(
            F.lit(t).alias("table"), "response_id", F.lit(None).cast("long").alias("listener_id"),
            "fetched_at", "reason", "payload").distinct()
        for t, p in parsed.items()
    ])
    have_bad = wh.read_batches("quarantine", QUARANTINE).select("table", "response_id")
    wh.write_batch("quarantine", _conform(bad.join(have_bad, ["table", "response_id"], "left_anti"), QUARANTINE), commit_id)
    ok = {t: p.where(~F.col("malformed")).drop("malformed", "reason", "payload") for t, p in parsed.items()}

    feat_new = dimensions.first_per_key(
        flatten.flatten_audio_features(ok["feature_lookups"]), "track_id", schemas.FEATURE_NAMES
    )
    feat_have = wh.read_batches("track_features")
    feat_add = dimensions.insert_if_absent(feat_have, feat_new, ["track_id"]).cache()

    new = dimensions.first_per_key(flatten.flatten_tracks(ok["track_lookups"]), "track_id", BASE[1:])
    track_have = wh.read_batches("dim_track")
    track_add = dimensions.insert_if_absent(track_have, new, ["track_id"]).join(
        feat_have.unionByName(feat_add), "track_id", "left").cache()

    art_new = dimensions.first_per_key(
        flatten.flatten_artists(ok["artist_lookups"]), "artist_id", schemas.DIM_ARTIST.fieldNames()[1:]
    )
    art_have = wh.read_batches("artist_versions", schemas.DIM_ARTIST)
    art_add = dimensions.insert_if_absent(art_have, art_new, ["artist_id"]).cache()

    alb_new = dimensions.build_dim_album(flatten.flatten_albums(ok["album_lookups"]))
    alb_add = dimensions.insert_if_absent(wh.read_batches("dim_album"), alb_new, ["album_id"])

    primaries = track_have.select("artist_id").unionByName(track_add.select("artist_id")).where(
        F.col("artist_id").isNotNull()
    ).distinct()
    versions = art_have.unionByName(art_add)
    dim_artist_add = dimensions.insert_if_absent(
        wh.read_batches("dim_artist"), versions.join(primaries, "artist_id", "left_semi"), ["artist_id"]
    )
    wh.write_batch("dim_track", _conform(track_add, schemas.DIM_TRACK), commit_id)
    wh.write_batch("track_features", _conform(feat_add, schemas.TRACK_FEATURES), commit_id)
    wh.write_batch("artist_versions", _conform(art_add, schemas.DIM_ARTIST), commit_id)
    wh.write_batch("dim_album", _conform(alb_add, schemas.DIM_ALBUM), commit_id)
    wh.write_batch("dim_artist", _conform(dim_artist_add, schemas.DIM_ARTIST), commit_id)
    wh.commit(commit_id, source)
    track_add.unpersist()
    feat_add.unpersist()
    art_add.unpersist()


def lookup_stream(spark: SparkSession, sources: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    streams = []
    for t in LOOKUP_TABLES:
        reader = spark.readStream.schema(schemas.LOOKUP)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        streams.append(reader.parquet(sources[t]).withColumn("_table", F.lit(t)))
    return reduce(DataFrame.unionByName, streams)


def stream_lookups_into_dimensions(spark: SparkSession, sources: dict[str, str], warehouse: str,
                                   checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Fold the lookup streams into the dimensions; returns dim_track afterwards.

    ``sources`` maps each lookup table name to the folder receiving its files.
    """
    wh = Warehouse(spark, warehouse)

    identity = stream_identity(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_lookup_batch(wh, batch, batch_source("lookups", identity, batch_id))

    run_available(lookup_stream(spark, sources, files_per_batch), handle, checkpoint, "stream_lookups")
    return read_dim_track(wh)
