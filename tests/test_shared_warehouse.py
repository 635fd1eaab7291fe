"""Jobs and streams that share a warehouse: nothing is skipped, hidden or written twice.

The responses are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from compare import normalise
from tunestack import schemas
from tunestack.functions.dates import parse_release_date
from tunestack.plans import chart_store, pipelines, queries
from tunestack.plans.landing import Landing
from tunestack.sources import landed
from tunestack.sources.warehouse import Warehouse
from tunestack.streaming import charts, daily, lookups, plays

DAY = dt.datetime(2025, 1, 6, 12)


def land(spark, root, **tables):
    """A landing folder with the given payload rows; all other tables are empty."""
    for name, schema in schemas.LANDED.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)


def poll(response, track, minute):
    played = f"2025-01-06T10:{minute:02d}:00Z"
    return response, 1, DAY, DAY, json.dumps({"items": [{"track": {"id": track}, "played_at": played}]})


def page(response, track):
    return response, 1, DAY, DAY, "short_term", 0, json.dumps({"items": [{"id": track}]})


def lookup(track, **more):
    return 50, DAY, json.dumps({"tracks": [{"id": track, "name": track, "album": {"id": "al"}, "artists": [{"id": "ar"}], **more}]})


def test_corrected_page_of_equal_size_replaces_the_track(spark, tmp_path):
    wh = str(tmp_path / "wh")
    first = pipelines.refresh_charts(spark, land(spark, tmp_path / "a", chart_pages=[page(9, "X")]), wh)
    assert [r.track_id for r in first.collect()] == ["X"]
    both = land(spark, tmp_path / "b", chart_pages=[page(9, "X"), page(3, "A")])
    assert [r.track_id for r in pipelines.refresh_charts(spark, both, wh).collect()] == ["A"]


def test_lookup_that_lands_after_its_play_is_loaded(spark, tmp_path):
    wh = str(tmp_path / "wh")
    pipelines.refresh_plays(spark, land(spark, tmp_path / "a", play_polls=[poll(1, "T", 1)]), wh)
    later = land(spark, tmp_path / "b", play_polls=[poll(1, "T", 1)], track_lookups=[lookup("T")])
    pipelines.refresh_plays(spark, later, wh)
    assert [r.track_id for r in Warehouse(spark, wh).read_batches("dim_track").collect()] == ["T"]


def test_new_checkpoint_on_a_used_warehouse_loses_nothing(spark, tmp_path):
    a = land(spark, tmp_path / "a", play_polls=[poll(1, "T", 1)])
    b = land(spark, tmp_path / "b", play_polls=[poll(2, "U", 2)])
    wh = str(tmp_path / "wh")
    plays.stream_plays(spark, f"{a}/play_polls.parquet", a, wh, str(tmp_path / "c1"))
    out = plays.stream_plays(spark, f"{b}/play_polls.parquet", b, wh, str(tmp_path / "c2"))
    assert sorted(r.track_id for r in out.collect()) == ["T", "U"]
    # The daily table also takes in what another stream has written.
    days = daily.stream_daily_listening(spark, f"{b}/play_polls.parquet", b, wh, str(tmp_path / "c3"))
    assert [r.plays for r in days.collect()] == [2]


def test_retried_batch_is_written_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batch = spark.createDataFrame([page(1, "X")], schemas.CHART_PAGES)
    for _ in range(2):
        charts.fold_page_batch(wh, batch, "charts-one-0")
    assert len(wh.committed()) == 1


def test_batch_run_after_a_stream_is_what_readers_see(spark, tmp_path):
    a = land(spark, tmp_path / "a", chart_pages=[page(9, "X")])
    wh = str(tmp_path / "wh")
    charts.stream_charts(spark, f"{a}/chart_pages.parquet", wh, str(tmp_path / "c"))
    both = land(spark, tmp_path / "b", chart_pages=[page(9, "X"), page(3, "A")])
    assert [r.track_id for r in pipelines.refresh_charts(spark, both, wh).collect()] == ["A"]
    assert Warehouse(spark, wh).read_latest("fact_top_50_stage").count() == 1


@pytest.mark.parametrize("payload, entries", [
    ('{"tracks": [{"id": "a", "popularity": 55.5}, {"id": "b", "popularity": 3}]}', 2),
    ('{"tracks": []}', 0), ("{'tracks': []}", None), ('{"tracks": []} junk', None), ('{"tracks": [', None), ('{"other": []}', None),
    ("", None), (None, None),
])
def test_only_syntax_and_the_array_make_a_response_malformed(spark, payload, entries):
    df = spark.createDataFrame([(1, DAY, payload)], schemas.LOOKUP)
    row = landed.with_entries(df, "track_lookups").first()
    assert row.malformed == (entries is None)
    assert (row.entries is None) if entries is None else len(row.entries) == entries


def test_release_date_with_a_trailing_newline_is_no_date(spark):
    df = spark.createDataFrame([("1981\n",), ("1981",)], "d string")
    assert [r[0] for r in df.select(parse_release_date(F.col("d"))).collect()] == [None, dt.date(1981, 1, 1)]


def test_report_outlives_its_session(spark, tmp_path):
    root = land(spark, tmp_path / "a", chart_pages=[page(9, "T")], track_lookups=[lookup("T")])
    report = pipelines.nightly_refresh(spark, root, str(tmp_path / "wh"))
    kept = Warehouse(spark.newSession(), str(tmp_path / "wh")).read_slices("top_50", schema=report.schema)
    assert kept.count() == report.count() == 1


def test_late_features_fill_a_streamed_track_once(spark, tmp_path):
    def features(response, tempo):
        return response, DAY, json.dumps([{"id": "T", "tempo": tempo}])

    arrivals = [{"track_lookups": [lookup("T", popularity=5)]}, {"feature_lookups": [features(60, 90.0)]},
                {"feature_lookups": [features(61, 120.0)], "track_lookups": [lookup("T", popularity=9)]}]
    seen, wh = [], str(tmp_path / "wh")
    for tables in arrivals:
        for name in lookups.LOOKUP_TABLES:
            spark.createDataFrame(tables.get(name, []), schemas.LOOKUP).write.mode("append").parquet(f"{tmp_path}/in/{name}")
        out = lookups.stream_lookups_into_dimensions(
            spark, {name: f"{tmp_path}/in/{name}" for name in lookups.LOOKUP_TABLES}, wh, str(tmp_path / "chk"))
        seen.append([(r.track_id, r.popularity, r.tempo) for r in out.collect()])
    assert seen == [[("T", 5, None)], [("T", 5, 90.0)], [("T", 5, 90.0)]]
    assert Warehouse(spark, wh).read_batches("dim_track").count() == 1


def pages_of(root, spark, condition):
    rows = landed.read_landed(spark, root, "chart_pages").where(condition)
    return {"chart_pages": [tuple(r) for r in rows.collect()]}


def test_stream_continues_a_batch_load(spark, sf0001, tmp_path):
    handover = "landed_at < timestamp_ntz'2025-01-01'"
    old = land(spark, tmp_path / "old", **pages_of(sf0001, spark, handover))
    new = land(spark, tmp_path / "new", **pages_of(sf0001, spark, f"not {handover}"))
    pipelines.refresh_charts(spark, old, str(tmp_path / "wh"))
    out = charts.stream_charts(spark, f"{new}/chart_pages.parquet", str(tmp_path / "wh"), str(tmp_path / "c"))
    want = queries.chart_history_backfill(spark, sf0001)
    assert normalise(out.collect()) == normalise(want.collect())


def test_batch_for_one_listener_writes_one_slice(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    everyone = [(i, i, DAY, DAY, "short_term", 0, json.dumps({"items": [{"id": "X"}]})) for i in range(1, 60)]
    charts.fold_page_batch(wh, spark.createDataFrame(everyone, schemas.CHART_PAGES), "charts-one-0")
    later = DAY + dt.timedelta(days=7)
    charts.fold_page_batch(wh, spark.createDataFrame([(99, 7, later, later, "short_term", 0, json.dumps({"items": [{"id": "Y"}]}))], schemas.CHART_PAGES), "charts-one-1")
    last = tmp_path / "wh" / "fact_top_50" / f"version={max(wh.committed())}"
    assert len(list(last.glob("slice=*"))) == 1
    history = chart_store.read_history(wh)
    assert history.count() == 60
    assert [r.track_id for r in history.where("listener_id = 7 and is_current").collect()] == ["Y"]


def test_charts_whose_pages_are_all_rejected_leave_no_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    charts.fold_page_batch(wh, spark.createDataFrame([page(9, "X")], schemas.CHART_PAGES), "charts-one-0")
    charts.fold_page_batch(wh, spark.createDataFrame([page(3, None)], schemas.CHART_PAGES), "charts-one-1")
    assert chart_store.read_history(wh).count() == 0


def test_late_play_reads_only_its_month(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    times = [dt.datetime(2023, 2, 3), dt.datetime(2024, 5, 1), dt.datetime(2025, 1, 6), None]
    log = spark.createDataFrame([(1, "T", t) for t in times], schemas.FACT_PLAYS)
    pipelines.write_plays(wh, log, "1")
    wh.commit("1")
    late = pipelines.plays_in_months_of(wh, log.where("played_at < timestamp_ntz'2024-01-01'"))
    assert [r.played_at for r in late.collect()] == times[:1]
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ = 202302\)\]", late._jdf.queryExecution().executedPlan().toString())
    assert wh.read_batches("fact_recently_played").count() == 4


def test_only_unanswered_tracks_are_awaited(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    a = land(spark, tmp_path / "a", play_polls=[poll(1, "T", 1), poll(2, "U", 2)], track_lookups=[lookup("U")])
    pipelines.refresh_plays(spark, a, wh.root)
    assert [r.track_id for r in wh.read_latest("awaited_tracks", pipelines.AWAITED).collect()] == ["T"]
    # Without the log, a late lookup can only be loaded from the awaited tracks.
    pipelines.stage_played_tracks(wh, Landing(spark, land(spark, tmp_path / "b", track_lookups=[lookup("T")])), a_play(spark), "9" * 20)
    wh.commit("9" * 20)
    assert sorted(r.track_id for r in wh.read_batches("dim_track").collect()) == ["T", "U"]
    assert wh.read_latest("awaited_tracks", pipelines.AWAITED).count() == 0


def a_play(spark):
    return spark.createDataFrame([(1, None, DAY)], schemas.FACT_PLAYS)
