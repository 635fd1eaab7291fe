"""Daily listening kept current while play polls stream in.

Each micro-batch appends its unseen plays to the play log (as the play
stream does) and recomputes only the (listener, day) rows touched by log
batches that the daily table has not taken in yet, whoever wrote them,
from the play log itself, so a late play updates the day it belongs to and a
repeated play changes nothing.  Recomputed rows are appended with the id of
their commit, and :func:`read_daily` takes the newest row of each day, so a
micro-batch writes only what it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack.operators import play_analytics
from tunestack.plans.landing import Landing
from tunestack.plans.pipelines import plays_in_months_of
from tunestack.sources.warehouse import Warehouse, new_id
from tunestack.streaming import batch_source, landed_stream, run_available, stream_identity
from tunestack.streaming.plays import ingest_poll_batch

DAILY = T.StructType([
    T.StructField("listener_id", T.LongType()), T.StructField("play_date", T.DateType()),
    T.StructField("plays", T.LongType()), T.StructField("distinct_tracks", T.LongType()),
    T.StructField("listened_ms", T.LongType()), T.StructField("unknown_tracks", T.LongType()),
])
UPDATES = T.StructType([*DAILY.fields, T.StructField("commit_id", T.StringType())])
TAKEN = T.StructType([T.StructField("log_batch", T.StringType())])
DAY = ["listener_id", "play_date"]


def read_daily(wh: Warehouse) -> DataFrame:
    """Daily listening as the newest update of each listener and day has it."""
    values = [c for c in DAILY.fieldNames() if c not in DAY]
    newest = wh.read_batches("daily_updates", UPDATES).groupBy(*DAY).agg(F.max_by(F.struct(*values), "commit_id").alias("_row"))
    return newest.select(*DAY, "_row.*")


def stream_daily_listening(spark: SparkSession, source_dir: str, lookup_root: str, warehouse: str,
                           checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the daily-listening stream over every file now in ``source_dir``."""
    wh = Warehouse(spark, warehouse)
    lookups = Landing(spark, lookup_root).pin("dim_track", "dim_album", "artist_versions")
    dim_track = lookups.dim_track

    identity = stream_identity(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        source = batch_source("daily", identity, batch_id)
        if wh.committed_as(source):
            return
        cid = new_id()
        ingest_poll_batch(wh, lookups, batch, batch_source("daily-log", identity, batch_id))
        # One row for each log batch ever written, so both lists stay short.
        taken = {r["log_batch"] for r in wh.read_batches("daily_updates_taken", TAKEN).collect()}
        fresh_ids = [i for i in wh.batch_ids("fact_recently_played") if i not in taken]
        added = wh.read_batches("fact_recently_played", ids=fresh_ids)
        touched = added.where(F.col("played_at").isNotNull()).select(
            "listener_id", F.to_date("played_at").alias("play_date")
        ).distinct().cache()
        log = plays_in_months_of(wh, touched, "play_date")
        log = log.withColumn("play_date", F.to_date("played_at")).join(touched, DAY, "left_semi")
        fresh = play_analytics.daily_listening(log.drop("play_date"), dim_track)
        wh.write_batch("daily_updates", fresh.withColumn("commit_id", F.lit(cid)).select(*UPDATES.fieldNames()), cid)
        wh.write_batch("daily_updates_taken", spark.createDataFrame([(i,) for i in fresh_ids], TAKEN), cid)
        wh.commit(cid, source)
        touched.unpersist()

    run_available(landed_stream(spark, source_dir, "play_polls", files_per_batch), handle, checkpoint, "stream_daily")
    return read_daily(wh)
