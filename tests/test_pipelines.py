"""Laws of the warehouse jobs: idempotence, prefix-then-rest, resume after a stop."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import T0, at, poll, write_landing
from compare import normalise
from tunestack import schemas
from tunestack.plans import pipelines, queries
from tunestack.plans.landing import Landing
from tunestack.sources import landed
from tunestack.sources.warehouse import Warehouse


def _prefix_landing(spark, root, folder, cutoff):
    """A copy of the landing folder holding only chart pages fetched before ``cutoff``."""
    for t in landed.PAYLOAD_TABLES + ["song_keys"]:
        df = landed.read_landed(spark, root, t)
        if t == "chart_pages":
            df = df.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz"))
        df.write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
    return str(folder)


def test_charts_prefix_then_rest_equals_one_run(spark, sf0001, tmp_path):
    want = normalise(queries.chart_history_backfill(spark, sf0001).collect())
    prefix = _prefix_landing(spark, sf0001, tmp_path / "prefix", "2025-01-20 00:00:00")
    wh = str(tmp_path / "wh")
    pipelines.refresh_charts(spark, prefix, wh)
    assert normalise(pipelines.refresh_charts(spark, sf0001, wh).collect()) == want
    again = pipelines.refresh_charts(spark, sf0001, wh)
    assert normalise(again.collect()) == want


def test_known_polls_read_few_columns_of_staged_plays(spark, tmp_path):
    polls = spark.createDataFrame([poll(1, 7, T0, [("A", "2025-01-01T05:00:00Z"), (None, "2025-01-01T06:00:00Z")])], schemas.PLAY_POLLS)
    batch = pipelines.stage_plays(Warehouse(spark, str(tmp_path)), polls, "UTC", "1")
    plan = batch.select("track_id")._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "payload" not in plan
    assert {r.track_id for r in batch.collect()} == {"A", None}


def test_plays_rerun_adds_nothing(spark, sf0001, tmp_path):
    wh = str(tmp_path)
    first = pipelines.refresh_plays(spark, sf0001, wh).count()
    assert pipelines.refresh_plays(spark, sf0001, wh).count() == first


def test_stopped_run_is_invisible_and_redone(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    # a batch written but never committed, as a stop before the commit leaves it
    junk = spark.createDataFrame([(1, "zzz", None)], "listener_id long, track_id string, played_at timestamp_ntz")
    wh.write_batch("fact_recently_played", junk, "00000000000000000001")
    assert wh.read_batches("fact_recently_played").count() == 0
    report = pipelines.nightly_refresh(spark, sf0001, str(tmp_path))
    want = normalise(queries.top_50_report(spark, sf0001).collect())
    assert normalise(report.collect()) == want
    assert normalise(pipelines.nightly_refresh(spark, sf0001, str(tmp_path)).collect()) == want
    plays = wh.read_batches("fact_recently_played")
    assert plays.where(F.col("track_id") == "zzz").count() == 0
    assert normalise(plays.collect()) == normalise(Landing(spark, sf0001).plays.collect())


def test_first_load_moves_no_payloads(spark, sf0001, tmp_path):
    """Nothing is known before the first load, so polls are not shuffled to be compared with it."""
    wh = Warehouse(spark, str(tmp_path))
    fresh = pipelines.unseen_polls(wh, landed.read_landed(spark, sf0001, "play_polls"))
    assert "Exchange" not in fresh._jdf.queryExecution().executedPlan().toString()


def test_play_step_quarantines_malformed_polls_once(spark, tmp_path):
    # Made-up polls: one is cut off, and one holds a play without a track.
    whole = '{"items": [{"track": {"id": null}, "played_at": "2025-01-01T05:00:00Z"}]}'
    polls = spark.createDataFrame([(1, 7, T0, T0, whole[:30]), (2, 7, T0, T0, whole), (2, 7, T0, T0, whole)], schemas.PLAY_POLLS)
    wh = Warehouse(spark, str(tmp_path))
    for commit_id in ("1", "2"):
        pipelines.stage_plays(wh, polls, "UTC", commit_id)
        wh.commit(commit_id)
    assert [(r.response_id, r.reason, r.payload) for r in wh.read_batches("quarantine", pipelines.QUARANTINE).collect()] == [(1, "invalid", whole[:30])]
    assert [r.response_id for r in wh.read_batches("ingested_polls", pipelines.INGESTED).collect()] == [2]
    assert wh.read_batches("fact_recently_played").count() == 1


def test_one_check_serves_validation_and_quarantine(spark, tmp_path):
    """Neither reads the landed tables again once their responses were checked."""
    cut_off = (2, 7, T0, T0, '{"items": [')  # made up for the test
    root = write_landing(spark, tmp_path, play_polls=[poll(1, 7, T0, [("A", None)]), cut_off, cut_off])
    checked = landed.responses(spark, root).checkpoint()
    counts = landed.validate(spark, root, checked=checked)
    bad = landed.quarantine(spark, root, with_payload=True, checked=checked)
    assert "FileScan" not in "".join(df._jdf.queryExecution().executedPlan().toString() for df in (counts, bad))
    assert sum(r.malformed for r in counts.collect()) == bad.count() == 1
