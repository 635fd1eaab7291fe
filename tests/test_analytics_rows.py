"""Chart and play analytics against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import at, chart_page, poll, write_landing
from tunestack.operators import plays
from tunestack.plans import queries


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def charts(spark, tmp_path_factory):
    """Listener 1: ABC, then CD.  Listener 2: A, B, A; the first chart lands last."""
    pages = [
        chart_page(1, 1, at(1), "short_term", list("ABC")), chart_page(2, 1, at(2), "short_term", list("CD")),
        chart_page(3, 2, at(1), "long_term", ["A"], landed=at(9)), chart_page(4, 2, at(2), "long_term", ["B"]),
        chart_page(5, 2, at(3), "long_term", ["A"]),
    ]
    return write_landing(spark, tmp_path_factory.mktemp("charts"), chart_pages=pages)


def test_chart_movers(spark, charts):
    got = queries.chart_movers(spark, charts).where("listener_id = 1").collect()
    assert {(r.track_id, r.prev_rank, r.curr_rank, r.move, r.status) for r in got} == {
        ("A", 1, None, None, "dropped"), ("B", 2, None, None, "dropped"), ("C", 3, 1, 2, "up"), ("D", None, 2, None, "new")}


def test_tenure_orders_charts_not_their_rows(spark, tmp_path):
    """A track on both pages of a snapshot counts once; nothing is sorted after charts became rows."""
    pages = [
        chart_page(1, 1, at(1), "short_term", list("AB")), chart_page(2, 1, at(1), "short_term", list("CA"), offset=50),
        chart_page(3, 1, at(2), "short_term", list("BCB")),
    ]
    got = queries.chart_tenure(spark, write_landing(spark, tmp_path, chart_pages=pages))
    assert rows(got, "track_id", "snapshots", "best_rank", "current_rank") == [("A", 1, 1, None), ("B", 2, 1, 1), ("C", 2, 2, 2)]
    assert plan(got).index("Generate") < plan(got).index("Sort ")


def test_chart_churn(spark, charts):
    got = rows(queries.chart_churn(spark, charts), "listener_id", "snapshot_at", "size", "entered", "left", "churn")
    assert got == [(1, at(2), 2, 1, 2, 0.5), (2, at(2), 1, 1, 1, 1.0), (2, at(3), 1, 1, 1, 1.0)]


def test_churn_reads_pages_once(spark, charts):
    assert plan(queries.chart_churn(spark, charts)).count("FileScan") == 1


def test_late_snapshots(spark, charts):
    got = rows(queries.late_snapshots(spark, charts), "listener_id", "snapshot_at", "landed_at", "overtaken_by")
    assert got == [(2, at(1), at(9), at(3))]


def test_orphaned_slots(spark, charts):
    got = rows(queries.orphaned_slots(spark, charts), "listener_id", "rank", "last_valid_to", "blocked_track_id")
    assert (2, 1, at(3), "A") in got


def full_poll(rid, fetched, oldest, n=50):
    times = [oldest + dt.timedelta(seconds=i) for i in range(n)]
    return poll(rid, 1, fetched, [(f"t{i}", f"{t.isoformat()}Z") for i, t in enumerate(times)])


@pytest.fixture(scope="module")
def evening(spark):
    """Plays around midnight: 30 minutes of silence stay in a session, 31 end it."""
    times = [(22, 50, "A"), (23, 20, "B"), (23, 50, "A"), (24, 10, "B"), (24, 40, None), (25, 11, "A"), (25, 12, "B"), (49, 0, "A")]
    log = [(1, t, dt.datetime(2025, 1, 1) + dt.timedelta(hours=h, minutes=m)) for h, m, t in times]
    return spark.createDataFrame(log, "listener_id long, track_id string, played_at timestamp_ntz")


def test_sessions_run_across_hours_and_days(evening):
    day = dt.datetime(2025, 1, 2)
    assert rows(plays.listening_sessions(evening), "session_start", "session_end", "plays", "distinct_tracks") == [
        (day - dt.timedelta(minutes=70), day + dt.timedelta(minutes=40), 5, 2),
        (day + dt.timedelta(minutes=71), day + dt.timedelta(minutes=72), 2, 2),
        (day + dt.timedelta(hours=25), day + dt.timedelta(hours=25), 1, 1)]


def test_transitions_stay_within_sessions(evening):
    assert rows(plays.next_track_transitions(evening), "from_track_id", "to_track_id", "transitions", "listeners") == [
        ("A", "B", 3, 1), ("B", "A", 1, 1)]
