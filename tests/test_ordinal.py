"""Global ordinals over many partitions equal a sort done in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tunestack.operators.ordinal import global_ordinal


def test_global_ordinal_matches_sorted_order(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), f"id{rng.randrange(10**6):07d}", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "kind string, id string, seq int").repartition(13)
    got = global_ordinal(df, [F.col("kind"), F.col("id"), F.col("seq")], "n").collect()
    want = {r: n for n, r in enumerate(sorted(rows), start=1)}
    assert sorted(r.n for r in got) == list(range(1, len(rows) + 1))
    assert all(want[(r.kind, r.id, r.seq)] == r.n for r in got)
