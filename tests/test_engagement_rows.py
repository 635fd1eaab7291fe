"""Hand-written rows for engagement queries; all ids and times are made up for the tests."""

from __future__ import annotations

import datetime as dt

from builders import at, chart_page, poll, write_landing
from tunestack.operators import engagement
from tunestack.plans import erasure, pipelines, queries

PLAYS = "listener_id long, track_id string, played_at timestamp_ntz"


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_skips_cross_the_hour_and_ignore_other_listeners(spark):
    plays = spark.createDataFrame([
        (1, "a", t("2025-01-01 10:59:45")),
        (1, "b", t("2025-01-01 11:00:15")),   # 30 seconds after a, 31 before the next
        (1, None, t("2025-01-01 11:00:46")),  # a local file still follows b too late
        (1, "c", t("2025-01-01 11:00:46")),   # same second: neither follows the other
        (1, None, t("2025-01-01 11:00:50")),
        (2, "a", t("2025-01-01 10:59:45")),
        (2, "z", None),
    ], PLAYS)
    got = {(r.listener_id, r.track_id, r.seconds_to_next) for r in engagement.skipped_tracks(plays).collect()}
    assert got == {(1, "a", 30), (1, "c", 4)}


def test_retention_counts_each_listener_once_a_month(spark):
    plays = spark.createDataFrame([
        (1, "a", t("2024-12-31 23:59:59")), (1, "a", t("2025-02-01 00:00:00")), (1, "b", t("2025-02-02 00:00:00")),
        (2, None, t("2024-12-01 00:00:00")),
        (3, "a", t("2025-02-01 00:00:00")), (3, "a", None),
    ], PLAYS)
    got = sorted(tuple(r) for r in engagement.retention(plays).collect())
    dec, feb = dt.date(2024, 12, 1), dt.date(2025, 2, 1)
    assert got == [(dec, 0, 2, 2, 1.0), (dec, 2, 2, 1, 0.5), (feb, 0, 1, 1, 1.0)]


def test_weekly_chart_remembers_the_week_before_only(spark):
    monday = [t("2025-01-06 12:00:00"), t("2025-01-13 12:00:00"), t("2025-01-27 12:00:00")]
    plays = spark.createDataFrame(
        [(1, "a", monday[0]), (2, "a", monday[0]), (1, "b", monday[0])]
        + [(1, "a", monday[1]), (1, "b", monday[1]), (2, "b", monday[1]), (1, "a", monday[2])], PLAYS)
    got = {(r.week_start.day, r.track_id): (r.position, r.previous_position, r.peak_position, r.weeks_on_chart)
           for r in engagement.weekly_chart(plays).collect()}
    assert got == {
        (6, "a"): (1, None, 1, 1), (6, "b"): (2, None, 2, 1),
        (13, "b"): (1, 2, 1, 2), (13, "a"): (2, 1, 1, 2),
        (27, "a"): (1, None, 1, 3),
    }


def test_erased_listener_stays_away_after_a_refresh(spark, tmp_path):
    pages = [chart_page(i, listener, at(0), "short_term", ["a", "b"]) for i, listener in enumerate((7, 8))]
    pages += [chart_page(5, 7, at(1), "short_term", ["a", None])]  # rejected: an item without an id
    polls = [poll(10 + i, listener, at(1), [("a", "2025-01-01T10:00:00Z")]) for i, listener in enumerate((7, 8))]
    polls += [(20, 7, at(2), at(2), "{")]  # malformed, so it is quarantined
    landing = write_landing(spark, tmp_path / "landing", chart_pages=pages, play_polls=polls)
    old, new = str(tmp_path / "warehouse"), str(tmp_path / "clean")
    pipelines.nightly_refresh(spark, landing, old)

    report = {r.table: (r.removed, r.kept) for r in erasure.erase_listener(spark, landing, old, new, listener_id=7).collect()}
    assert report == {"chart_pages": (2, 1), "play_polls": (2, 1), "fact_top_50": (2, 2), "fact_top_50_stage": (2, 2),
                      "fact_recently_played": (1, 1)}
    again = erasure.erase_listener(spark, f"{new}/landing", f"{new}/warehouse", str(tmp_path / "twice"), listener_id=7)
    assert {r.table: (r.removed, r.kept) for r in again.collect()} == {k: (0, v[1]) for k, v in report.items()}

    pipelines.nightly_refresh(spark, f"{new}/landing", f"{new}/warehouse")
    for table in (tmp_path / "clean" / "warehouse").iterdir():
        if table.name != "_commits":
            rows = spark.read.parquet(str(table))
            assert "listener_id" not in rows.columns or rows.where("listener_id = 7").count() == 0, table.name
    assert queries.build_dim_track(spark, f"{new}/landing").count() == 0
    assert spark.read.parquet(f"{landing}/play_polls.parquet").count() == 3
