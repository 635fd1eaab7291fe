"""Key audits and compaction of a written warehouse.  The plays are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import normalise
from tunestack import schemas
from tunestack.operators import dimensions, flatten
from tunestack.plans import maintenance, pipelines
from tunestack.sources.warehouse import Warehouse

MAY, JUNE = dt.datetime(2024, 5, 9), dt.datetime(2024, 6, 1)


def log(spark, tmp_path, *batches):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for i, rows in enumerate(batches):
        pipelines.write_plays(wh, spark.createDataFrame(rows, schemas.FACT_PLAYS), f"{i:020d}")
        wh.commit(f"{i:020d}")
    return wh


def test_compaction_keeps_every_row(spark, tmp_path):
    wh = log(spark, tmp_path, [(1, "T", MAY), (1, None, MAY), (1, None, MAY)], [(1, "T", JUNE), (2, "T", MAY)], [(1, "U", None)], [])
    before = wh.read_batches(maintenance.LOG)
    rows = normalise(before.collect())
    got = {(r.month, r.plays, r.batches) for r in maintenance.compact_play_log(wh).collect()}
    assert got == {(dt.date(2024, 5, 1), 4, 2), (dt.date(2024, 6, 1), 1, 1), (None, 1, 1)}
    assert len(wh.batch_ids(maintenance.LOG)) == 1
    assert normalise(wh.read_batches(maintenance.LOG).collect()) == rows
    # A reader that listed the old batches still finds them.
    assert normalise(before.collect()) == rows
    assert {r.batches for r in maintenance.compact_play_log(wh).collect()} == {1}
    assert len(wh.batch_ids(maintenance.LOG)) == 1


def test_stopped_compaction_changes_nothing_and_new_batches_stay(spark, tmp_path, monkeypatch):
    wh = log(spark, tmp_path, [(1, "T", MAY)], [(1, "T", JUNE)])
    commit = Warehouse.commit

    def stopped(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, "commit", stopped)
    with pytest.raises(KeyboardInterrupt):
        maintenance.compact_play_log(wh)
    assert wh.batch_ids(maintenance.LOG) == [f"{i:020d}" for i in range(2)]

    def late(own, commit_id, source=None):
        # Another load commits while the compaction is about to.
        pipelines.write_plays(own, spark.createDataFrame([(3, "V", MAY)], schemas.FACT_PLAYS), "9" * 20)
        commit(own, "9" * 20)
        commit(own, commit_id, source)

    monkeypatch.setattr(Warehouse, "commit", late)
    maintenance.compact_play_log(wh)
    assert sorted(r.track_id for r in wh.read_batches(maintenance.LOG).collect()) == ["T", "T", "V"]


def test_audit_counts_broken_keys_and_blocks_publication(spark, tmp_path):
    wh = log(spark, tmp_path, [(1, "T", MAY), (1, None, MAY), (1, None, MAY)])
    audit = {r.table: tuple(r)[1:] for r in maintenance.audit_keys(wh).collect()}
    assert audit == {t: (0, 0, 0, 0) for t in maintenance.KEYS} | {maintenance.LOG: (3, 2, 1, 0)}
    maintenance.require_keys(wh)
    pipelines.write_plays(wh, spark.createDataFrame([(1, "T", MAY)], schemas.FACT_PLAYS), "9" * 20)
    albums = spark.createDataFrame([(None,)], "album_id string")
    wh.write_batch("dim_album", albums, "9" * 20)
    wh.commit("9" * 20)
    assert {r.table: r.violations for r in maintenance.audit_keys(wh).where("violations > 0").collect()} == {maintenance.LOG: 1, "dim_album": 1}
    with pytest.raises(maintenance.KeyCheckFailed, match="dim_album"):
        maintenance.require_keys(wh)
    broken = wh.read_latest("broken_keys", maintenance.BROKEN)
    assert {(r.table, r.rows) for r in broken.where(F.col("key").isNotNull()).collect()} == {(maintenance.LOG, 2), ("dim_album", 1)}


def test_audit_of_whole_keys_moves_no_key(spark, tmp_path):
    wh = log(spark, tmp_path, [(1, "T", MAY), (2, "T", MAY), (1, None, MAY)])
    audit = maintenance.audit_keys(wh)
    assert "hashpartitioning" not in audit._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[1:] for r in audit.where(F.col("table") == maintenance.LOG).collect()} == {(3, 1, 2, 0)}


def test_audit_without_a_warehouse_reads_lookups_and_charts_once(spark, sf0001, monkeypatch):
    made = []
    for module, name in ((dimensions, "build_dim_track"), (flatten, "chart_snapshots")):
        def noted(*args, build=getattr(module, name), name=name):
            made.append(name)
            return build(*args)

        monkeypatch.setattr(module, name, noted)
    assert {r.violations for r in pipelines.audit_warehouse_keys(spark, sf0001).collect()} == {0}
    assert sorted(made) == ["build_dim_track", "chart_snapshots"]
