"""Connected components, listener similarity and clustering against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tunestack.operators.graph import artist_collaboration_components
from tunestack.operators.similarity import similar_listeners
from tunestack.plans import queries


def test_components_match_union_find(spark):
    rng = random.Random(3)
    artists = [f"a{i:03d}" for i in range(60)]
    tracks = [(f"t{i}", rng.sample(artists, rng.choice([1, 1, 2, 3]))) for i in range(45)]
    tracks.append(("t-null", [None, "a999"]))
    dim = spark.createDataFrame(tracks, "track_id string, artist_ids array<string>")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _, ids in tracks:
        ids = [i for i in ids if i is not None]
        for a in ids:
            find(a)
        for a, b in zip(ids, ids[1:]):
            parent[find(a)] = find(b)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.artist_id: (r.component_id, r.component_size) for r in artist_collaboration_components(dim).collect()}
    assert got == want


def _brute_similar(sets, k):
    out = []
    for a in sorted(sets):
        scored = []
        for b in sets:
            if a == b:
                continue
            inter = len(sets[a] & sets[b])
            if inter:
                scored.append((-(inter / len(sets[a] | sets[b])), b))
        for pos, (neg, b) in enumerate(sorted(scored)[:k], start=1):
            out.append((a, pos, b, round(-neg, 12)))
    return out


def test_similar_listeners_match_brute_force_across_blocks(spark):
    rng = random.Random(5)
    tracks = [f"x{i}" for i in range(30)]
    sets = {lid: set(rng.sample(tracks, rng.randint(1, 8))) for lid in range(1, 41)}
    sets[99] = {"only-mine"}
    rows = [(lid, t) for lid, s in sets.items() for t in s]
    df = spark.createDataFrame(rows, "listener_id long, track_id string")
    for block in (2, 7, 1000):  # blocks of two leave some blocks empty
        got = sorted((r.listener_id, r.position, r.other_listener_id, round(r.jaccard, 12))
                     for r in similar_listeners(df, k=10, block_size=block).collect())
        assert got == _brute_similar(sets, 10)


def test_mood_clusters_label_every_complete_track(spark, sf001):
    df = queries.track_mood_clusters(spark, sf001)
    dim = queries.build_dim_track(spark, sf001)
    assert df.count() == dim.count()
    complete = df.where(F.col("danceability").isNotNull() & F.col("tempo").isNotNull()
                        & F.col("loudness").isNotNull() & F.col("energy").isNotNull())
    assert complete.where(F.col("mood_cluster").isNull()).count() == 0
    assert df.where(F.col("mood_cluster").isNotNull()).select("mood_cluster").distinct().count() > 1


def test_similarity_ties_go_to_the_smaller_partner(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (3, "a"), (2, "b")], "listener_id long, track_id string")
    got = [(r.position, r.other_listener_id, r.jaccard)
           for r in similar_listeners(df).where("listener_id = 1").orderBy("position").collect()]
    assert got == [(1, 2, 0.5), (2, 3, 0.5)]
