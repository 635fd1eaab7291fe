"""Listeners whose all-time charts share the most tracks.

Exact Jaccard top-k without emitting every pair of listeners that share a
track.  Listeners are hashed into blocks; each pair of blocks is one group
whose task builds the two blocks' listener-by-track incidence matrices and
multiplies them with numpy, keeping only each listener's top k partners of
that block pair.  A final per-listener ranking merges the block-pair
candidates, at most k per block pair.  Memory per task is bounded by the
block size, whatever the popularity of a track.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_SCHEMA = "listener_id long, other_listener_id long, jaccard double"


def _block_pair_topk(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    out = []
    sides = {s: g for s, g in pdf.groupby("side")}
    a = sides.get(0)
    same = pdf["_lo"].iat[0] == pdf["_hi"].iat[0]
    b = a if same else sides.get(1)
    if a is None or b is None:
        return pd.DataFrame({"listener_id": [], "other_listener_id": [], "jaccard": []})
    tracks = pd.Index(pd.unique(pd.concat([a["track_id"], b["track_id"]])))
    la = np.sort(a["listener_id"].unique())
    lb = np.sort(b["listener_id"].unique())

    def incidence(g, listeners):
        m = np.zeros((len(listeners), len(tracks)), dtype=np.float32)
        m[np.searchsorted(listeners, g["listener_id"].to_numpy()), tracks.get_indexer(g["track_id"])] = 1.0
        return m

    ma, mb = incidence(a, la), incidence(b, lb)
    inter = (ma @ mb.T).astype(np.int64)
    sa, sb = ma.sum(axis=1).astype(np.int64), mb.sum(axis=1).astype(np.int64)
    union = sa[:, None] + sb[None, :] - inter
    jac = np.where(inter > 0, inter / np.maximum(union, 1), 0.0)
    if same:
        np.fill_diagonal(jac, 0.0)

    def emit(mat, rows, cols):
        # stable sort keeps ascending partner id among equal scores
        order = np.argsort(-mat, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(mat, order, axis=1)
        r, c = np.nonzero(top > 0)
        out.append(pd.DataFrame({
            "listener_id": rows[r], "other_listener_id": cols[order[r, c]], "jaccard": top[r, c],
        }))

    emit(jac, la, lb)
    if not same:
        emit(jac.T, lb, la)
    return pd.concat(out, ignore_index=True)


def similar_listeners(sets: DataFrame, k: int = 10, block_size: int = 256) -> DataFrame:
    """Per listener, the k others with the highest Jaccard similarity (> 0).

    ``sets`` holds distinct (listener_id, track_id) membership rows.
    Ties go to the smaller other listener id.
    """
    n = sets.select("listener_id").distinct().count()
    blocks = max(1, math.ceil(n / block_size))
    b = F.pmod(F.xxhash64("listener_id"), F.lit(blocks)).cast("int")
    rows = sets.select("listener_id", "track_id", b.alias("_b"))
    # Each block is sent to every block pair it belongs to.
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_o")
    paired = rows.select("*", other).select(
        "listener_id", "track_id",
        F.least("_b", "_o").alias("_lo"), F.greatest("_b", "_o").alias("_hi"),
        F.when(F.col("_b") <= F.col("_o"), 0).otherwise(1).alias("side"),
    )
    # A block paired with itself appears once, as side 0.
    paired = paired.where(~((F.col("_lo") == F.col("_hi")) & (F.col("side") == 1)))
    cand = paired.groupBy("_lo", "_hi").applyInPandas(lambda pdf: _block_pair_topk(pdf, k), CANDIDATE_SCHEMA)
    w = Window.partitionBy("listener_id").orderBy(F.col("jaccard").desc(), F.col("other_listener_id").asc())
    return cand.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k).select(
        "listener_id", F.col("position").cast("int").alias("position"), "other_listener_id", "jaccard"
    )


def recommend_tracks(sets: DataFrame, similar: DataFrame, plays: DataFrame, n: int = 50) -> DataFrame:
    """Per listener, up to n tracks of similar listeners that they neither charted nor ever played.

    ``sets`` holds (listener_id, track_id) memberships and ``similar`` the rows of
    :func:`similar_listeners`.  A track scores the summed similarity of the
    neighbours that have it; ties go to the track more listeners have, then to
    the smaller id.
    """
    theirs = sets.withColumnRenamed("listener_id", "other_listener_id")
    offers = similar.join(theirs, "other_listener_id").groupBy("listener_id", "track_id").agg(
        F.round(F.sum("jaccard"), 9).alias("score"), F.count(F.lit(1)).cast("int").alias("neighbours"))
    had = sets.select("listener_id", "track_id").unionByName(plays.select("listener_id", "track_id"))
    popularity = sets.groupBy("track_id").agg(F.count(F.lit(1)).alias("_listeners"))
    order = Window.partitionBy("listener_id").orderBy(
        F.col("score").desc(), F.col("_listeners").desc(), F.col("track_id"))
    fresh = offers.join(had, ["listener_id", "track_id"], "left_anti").join(popularity, "track_id")
    return fresh.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n).select(
        "listener_id", "position", "track_id", "score", "neighbours")
