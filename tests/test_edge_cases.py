"""Edge cases of the chart history, the play log, scalars and loads, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import at, chart_page, lookup, poll, track, write_landing
from tunestack.functions import instant_seconds, parse_release_date, wall_clock
from tunestack.operators import history
from tunestack.operators.report import duration_seconds
from tunestack.plans import pipelines, queries

OPEN = dt.datetime(2099, 12, 31)


def history_rows(df):
    return sorted((r.rank, r.track_id, r.valid_from, r.valid_to, r.is_current) for r in df.collect())


@pytest.fixture(scope="module")
def slot_landing(spark, tmp_path_factory):
    """One listener and range, snapshots at days 1-5: ABC, ABC, BAC, ABC, CD."""
    charts = ["ABC", "ABC", "BAC", "ABC", "CD"]
    rows = [chart_page(i, 7, at(i), "short_term", list(c)) for i, c in enumerate(charts, start=1)]
    return write_landing(spark, tmp_path_factory.mktemp("slots"), chart_pages=rows)


def test_history_drop(spark, slot_landing):
    got = history_rows(queries.chart_history_backfill(spark, slot_landing))
    assert got == sorted([
        (1, "A", at(1), at(3), False), (1, "B", at(3), at(4), False), (1, "C", at(5), OPEN, True),
        (2, "B", at(1), at(3), False), (2, "A", at(3), at(4), False), (2, "D", at(5), OPEN, True),
        (3, "C", at(1), OPEN, True),
    ])


def test_history_version(spark, slot_landing):
    got = history_rows(queries.chart_history_versioned(spark, slot_landing))
    assert got == sorted([
        (1, "A", at(1), at(3), False), (1, "B", at(3), at(4), False), (1, "A", at(4), at(5), False),
        (1, "C", at(5), OPEN, True), (2, "B", at(1), at(3), False), (2, "A", at(3), at(4), False),
        (2, "B", at(4), at(5), False), (2, "D", at(5), OPEN, True), (3, "C", at(1), OPEN, True),
    ])


def test_track_current_at_two_ranks(spark, slot_landing):
    rows = queries.double_current_tracks(spark, slot_landing).collect()
    assert [(r.track_id, list(r.ranks), r.n) for r in rows] == [("C", [1, 3], 2)]


def test_merging_the_latest_snapshot_again_changes_nothing(spark, slot_landing):
    acc = history.accepted_rows(queries.flatten_top_tracks(spark, slot_landing))
    hist = history.backfill(acc)
    again = history.merge(hist, history.stage(history.latest_snapshots(acc)))
    assert history_rows(again) == history_rows(hist)


def test_offset_gives_absolute_ranks_and_empty_page_no_rows(spark, tmp_path):
    rows = [
        chart_page(1, 1, at(1), "long_term", ["A", "B"], offset=50),
        chart_page(2, 1, at(2), "long_term", []),
    ]
    root = write_landing(spark, tmp_path, chart_pages=rows)
    got = sorted((r.rank, r.track_id) for r in queries.flatten_top_tracks(spark, root).collect())
    assert got == [(51, "A"), (52, "B")]


def test_smaller_response_wins_a_page(spark, tmp_path):
    rows = [
        chart_page(9, 1, at(1), "long_term", ["X"]),
        chart_page(3, 1, at(1), "long_term", ["A"]),
        chart_page(3, 1, at(1), "long_term", ["A"]),
    ]
    root = write_landing(spark, tmp_path, chart_pages=rows)
    assert [r.track_id for r in queries.flatten_top_tracks(spark, root).collect()] == ["A"]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kolkata"])
def test_play_times_ignore_session_zone(spark, zone):
    cases = [
        ("2024-01-01T03:00:00.999Z", dt.datetime(2023, 12, 31, 21)),
        ("2024-01-01T03:00:00+02:00", dt.datetime(2023, 12, 31, 19)),
        ("2024-03-10T07:59:59.999Z", dt.datetime(2024, 3, 10, 1, 59, 59)),
        ("2024-03-10T08:00:00Z", dt.datetime(2024, 3, 10, 3)),
        ("2023-11-05T06:30:00.1Z", dt.datetime(2023, 11, 5, 1, 30)),
        ("2023-11-05T07:30:00.9Z", dt.datetime(2023, 11, 5, 1, 30)),
        ("2024-03-31T07:30:00.5Z", dt.datetime(2024, 3, 31, 2, 30)),
        ("2024-01-01T03:00:00", None),
        ("not a time", None),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
        got = [r[0] for r in df.select(wall_clock(instant_seconds(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [w for _, w in cases]


def test_local_times_do_not_look_up_the_zone_for_every_row(spark):
    # Both clock changes of 2024 in Chicago, a second before and after, and a time before 1900.
    seconds = [1710057599, 1710057600, 1730617199, 1730617200, 1730620799, 1730620800, -2_500_000_000]
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("s").cast("decimal(18,6)"))
    local = df.select(wall_clock(F.col("s")).alias("t"))
    assert "convert_timezone" not in local._jdf.queryExecution().optimizedPlan().toString().lower()
    want = df.select(F.convert_timezone(F.lit("UTC"), F.lit("America/Chicago"), utc).alias("t"))
    assert local.collect() == want.collect()


def test_release_dates(spark):
    texts = ["1981", "1981-12", "1981-12-15", "1981-13", "0000", "1981-02-30", "2000-02-29", "81", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_release_date(F.col("t"))).collect()]
    assert got == [dt.date(1981, 1, 1), dt.date(1981, 12, 1), dt.date(1981, 12, 15), None, None, None,
                   dt.date(2000, 2, 29), None, None]


def test_duration_rounds_toward_zero(spark):
    df = spark.createDataFrame([(215999,), (999,), (None,)], "ms int")
    assert [r[0] for r in df.select(duration_seconds("ms")).collect()] == [215, 0, None]


@pytest.fixture(scope="module")
def play_landing(spark, tmp_path_factory):
    polls = [
        # one play at the autumn change an hour apart merges; the null id repeats in both polls
        poll(1, 5, at(0), [("t1", "2023-11-05T06:30:00.1Z"), (None, "2023-11-05T06:00:00Z"),
                           ("t2", "2023-11-05T05:00:00Z")]),
        poll(2, 5, at(1), [("t1", "2023-11-05T07:30:00.9Z"), (None, "2023-11-05T06:00:00Z"),
                           ("t2", "2023-11-05T05:00:00Z"), ("t2", "2023-11-05T05:00:00Z")]),
        poll(2, 5, at(1), [("t1", "2023-11-05T07:30:00.9Z"), (None, "2023-11-05T06:00:00Z"),
                           ("t2", "2023-11-05T05:00:00Z"), ("t2", "2023-11-05T05:00:00Z")]),
        # a late play months older than the rest
        poll(3, 5, at(2), [("t3", "2023-06-01T12:00:00Z")]),
        (4, 5, at(3), at(3), None),
        (5, 5, at(3), at(3), '{"items":[{"track":'),
    ]
    return write_landing(spark, tmp_path_factory.mktemp("plays"), play_polls=polls)


def test_play_log(spark, play_landing, tmp_path):
    got = sorted(
        ((r.track_id or ""), r.played_at) for r in pipelines.refresh_plays(spark, play_landing, str(tmp_path)).collect()
    )
    assert got == sorted([
        ("t1", dt.datetime(2023, 11, 5, 1, 30)), ("", dt.datetime(2023, 11, 5, 1, 0)),
        ("", dt.datetime(2023, 11, 5, 1, 0)), ("t2", dt.datetime(2023, 11, 5, 0, 0)),
        ("t3", dt.datetime(2023, 6, 1, 7, 0)),
    ])
    again = pipelines.refresh_plays(spark, play_landing, str(tmp_path))
    assert again.count() == 5


@pytest.fixture(scope="module")
def catalogue_landing(spark, tmp_path_factory):
    tracks = [
        lookup(1, at(1), "tracks", [track("t1", popularity=10, artists=("a1", "a2")), None,
                                     track("t2", artists=())]),
        lookup(2, at(2), "tracks", [track("t1", popularity=90)]),
    ]
    features = [lookup(3, at(1), None, [{"id": "t1", "danceability": 0.5, "energy": 1.23e-06, "key": -1,
                                         "mode": 1, "tempo": 0.0}, None])]
    albums = [lookup(4, at(1), "albums", [{"id": f"b{i}", "name": "x", "release_date": "0000",
                                           "tracks": {"items": []}} for i in range(41)])]
    return write_landing(spark, tmp_path_factory.mktemp("catalogue"), track_lookups=tracks,
                         feature_lookups=features, album_lookups=albums)


def test_first_version_wins(spark, catalogue_landing):
    rows = {r.track_id: r for r in queries.build_dim_track(spark, catalogue_landing).collect()}
    assert rows["t1"].popularity == 10
    assert rows["t1"].energy == 1.23e-06 and rows["t1"].key == -1
    assert rows["t2"].artist_id is None and list(rows["t2"].artist_ids) == []
    assert rows["t2"].danceability is None


def test_release_date_zero_is_null(spark, catalogue_landing):
    assert {r.release_date for r in queries.build_dim_album(spark, catalogue_landing).collect()} == {None}


def test_album_batches(spark, catalogue_landing):
    from tunestack.operators.catalogue import lookup_batches

    ids = spark.createDataFrame([("album", f"b{i:02d}", None) for i in range(41)],
                                "kind string, id string, first_seen timestamp_ntz")
    got = sorted((r.batch_no, r.position, r.id) for r in lookup_batches(ids).collect())
    assert [b for b, _, _ in got].count(1) == 20 and [b for b, _, _ in got].count(3) == 1
    assert got[0] == (1, 1, "b00") and got[-1] == (3, 1, "b40")


def test_load_is_insert_only(spark, catalogue_landing, tmp_path):
    wh = str(tmp_path)
    first = {r.table: r.rows for r in pipelines.load_dimensions(spark, catalogue_landing, wh).collect()}
    second = {r.table: r.rows for r in pipelines.load_dimensions(spark, catalogue_landing, wh).collect()}
    assert first == second == {"dim_track": 2, "dim_artist": 0, "dim_album": 41}
