"""Joins of many rows to one row per key, when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than one row in so many; at most as many keys can be.
HOT_SHARE = 1000


def join_to_keys(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Add the columns of ``values`` (one row per ``key``) to the rows whose key it has.

    The values of hot keys, at most ``HOT_SHARE`` of them, are sent to the rows, so no
    task receives all rows of such a key.  Other rows meet theirs in a shuffle.
    ``rows`` is read three times and should be a table or a checkpoint.  NULL keys match nothing.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    hot = counts.where(F.col("n_rows") * HOT_SHARE > rows.count()).select(key)
    hot = F.broadcast(hot.checkpoint())
    few = rows.join(F.broadcast(values.join(hot, key, "left_semi")), key)
    return few.unionByName(rows.join(hot, key, "left_anti").join(values, key))
