"""The published report equals a full rebuild after every load, and only changed slices are written."""

from __future__ import annotations

from builders import at, chart_page, lookup, track, write_landing
from compare import normalise
from tunestack.operators import report
from tunestack.plans import chart_store, pipelines
from tunestack.sources import landed
from tunestack.sources.warehouse import Warehouse


def rebuilt(spark, wh, root):
    keys = landed.read_landed(spark, root, "song_keys")
    return report.top_50_report(
        chart_store.read_history(wh), pipelines.read_dim_track(wh), wh.read_batches("dim_artist"), wh.read_batches("dim_album"), keys)


def test_only_slices_with_news_are_written(spark, tmp_path):
    # Made-up charts of 12 listeners; listener 3 alone has the track "late", listener 5 that of artist "a5".
    tables = {
        "chart_pages": [chart_page(i, i, at(1), "short_term", ["t", {3: "late", 5: "t5"}.get(i, "u")]) for i in range(1, 13)],
        "track_lookups": [lookup(100, at(1), "tracks", [track("t"), track("u"), track("t5", artists=("a5",))])],
    }
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ids = spark.range(1, 13).withColumnRenamed("id", "listener_id")
    slice_of = {r[0]: r[1] for r in ids.select("listener_id", chart_store.slice_of(chart_store.SLICES)).collect()}

    def load(name):
        """Load the landed tables, publish, and name the slices that were written."""
        root = write_landing(spark, tmp_path / name, **tables)
        pipelines.refresh_charts(spark, root, wh.root)
        before = wh.slice_versions("top_50")
        got = normalise(pipelines.publish_report(spark, root, wh).collect())
        assert got == normalise(rebuilt(spark, wh, root).collect()) and sum(got.values()) == 24
        return {s for s, version in wh.slice_versions("top_50").items() if version != before.get(s)}

    assert load("first") == set(slice_of.values())
    assert load("again") == set()
    tables["chart_pages"].append(chart_page(50, 1, at(2), "short_term", ["u", "t"]))
    assert load("new chart") == {slice_of[1]}
    tables["track_lookups"].append(lookup(101, at(3), "tracks", [track("late")]))
    assert load("late track") == {slice_of[3]}
    tables["artist_lookups"] = [lookup(102, at(3), "artists", [{"id": "a5", "name": "Five", "popularity": 7, "genres": ["pop"]}])]
    assert load("late artist") == {slice_of[5]}
    tables["song_keys"] = [(0, "Do")]
    assert load("other key names") == set(slice_of.values())

    commits = wh.committed()
    pipelines.publish_report(spark, str(tmp_path / "other key names"), wh)
    assert wh.committed() == commits
