"""Streaming play ingest: each micro-batch of polls appends its unseen plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestack.plans.landing import Landing
from tunestack.plans.pipelines import stage_played_tracks, stage_plays
from tunestack.sources.warehouse import Warehouse, new_id
from tunestack.streaming import batch_source, landed_stream, run_available, stream_identity


def ingest_poll_batch(wh: Warehouse, lookups: Landing, raw: DataFrame, source: str) -> None:
    """Fold one batch of landed poll rows into fact_recently_played, once for each ``source``."""
    if wh.committed_as(source):
        return
    commit_id = new_id()
    stage_played_tracks(wh, lookups, stage_plays(wh, raw, lookups.zone, commit_id), commit_id)
    wh.commit(commit_id, source)


def stream_plays(spark: SparkSession, source_dir: str, lookup_root: str, warehouse: str,
                 checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the play stream over every file now in ``source_dir``; returns the play log.

    ``lookup_root`` holds the catalogue lookups the dimensions load from.
    """
    wh = Warehouse(spark, warehouse)
    lookups = Landing(spark, lookup_root).pin("dim_track", "dim_album", "artist_versions")

    identity = stream_identity(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_poll_batch(wh, lookups, batch, batch_source("plays", identity, batch_id))

    run_available(landed_stream(spark, source_dir, "play_polls", files_per_batch), handle, checkpoint, "stream_plays")
    return wh.read_batches("fact_recently_played")
