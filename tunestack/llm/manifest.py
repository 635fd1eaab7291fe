"""Merkle manifest of a table: one root that vouches for every row, and a proof for each.

Every row is hashed to a leaf.  Leaves of one part of the table (a language, a day)
form a tree in id order; the parts' roots form one more tree.  A level of a tree is an
aggregation by parent: conditional aggregates spread its children into one column for
each slot.  All columns concatenated and hashed are the parent; all columns but a child's
own are that child's siblings, the step of its proof.

Levels are built several at a time: a block of neighbouring nodes is dealt to one task
and climbed there, so a table of n rows takes one small shuffle for every ``levels``
levels and no task ever holds a whole tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 2
LEVELS = 7
STEP = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(columns: list[str]) -> Column:
    """The hash of a row: each value with its length in bytes, so that no two rows read alike; ``-`` for NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, the place of each row in its ``tree``, and ``width``, the rows of the tree.

    Rows are sorted over all tasks; only one count for each task and tree is summed up.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    # Row numbers count up from the task's number shifted by 33 bits.
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33))
    counts = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    counts = counts.select("tree", "task", "first", (F.sum("n").over(tree.orderBy("task")) - F.col("n")).alias("before"), F.sum("n").over(tree).alias("width"))
    return rows.join(counts, ["tree", "task"]).withColumn("at", F.col("before") + F.col("row") - F.col("first")).drop("row", "task", "first", "before")


def longer_paths(members: Column, grows: Column, left: list[Column], right: list[Column]) -> Column:
    """The members of one child, with the child's siblings as one more step where the tree grows."""
    step = F.array(F.struct(F.concat(F.lit(""), *left).alias("left"), F.concat(F.lit(""), *right).alias("right")))
    return F.transform(members, lambda m: F.struct(m["item"].alias("item"), F.when(grows, F.concat(m["path"], step)).otherwise(m["path"]).alias("path")))


def climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Climb ``levels`` levels from nodes (tree, at, width, hash, item).

    Returns one row per block of fanout^levels nodes: tree, ``at`` (the block's place), ``width``
    (blocks of the tree), ``hash`` and ``members``, the items below with their steps so far.
    """
    size = fanout**levels
    up = nodes.select(
        "tree", F.expr(f"at div {size}").alias("block"), "at", "width", "hash",
        F.array(F.struct("item", F.array().cast(STEP).alias("path"))).alias("members")).repartition("tree", "block")
    for _ in range(levels):
        def slot(s: int, column: str) -> Column:
            return F.any_value(F.when(F.col("at") % fanout == s, F.col(column)), True)

        spread = [slot(s, c).alias(f"{c}{s}") for s in range(fanout) for c in ("hash", "members")]
        up = up.groupBy("tree", "block", F.expr(f"at div {fanout}").alias("at"), F.col("width").alias("n")).agg(*spread)
        hashes = [F.coalesce(f"hash{s}", F.lit("")) for s in range(fanout)]
        alone = F.col("n") == 1  # the tree's root, which rises as it is
        members = [longer_paths(F.coalesce(f"members{s}", F.array()), ~alone, hashes[:s], hashes[s + 1:]) for s in range(fanout)]
        up = up.select("tree", "block", "at", F.ceil(F.col("n") / fanout).alias("width"),
                       F.when(alone, F.col("hash0")).otherwise(digest(*hashes)).alias("hash"), F.concat(*members).alias("members"))
    return up.drop("at").withColumnRenamed("block", "at")


def grow(nodes: DataFrame, fanout: int, levels: int) -> list[DataFrame]:
    """The blocks of every climb, from the leaves up to one block for each tree."""
    passes = []
    most = nodes.agg(F.max("width")).first()[0] or 1
    while not passes or most > 1:
        passes.append(climb(nodes, fanout, levels).checkpoint())
        nodes = passes[-1].select("tree", "at", "width", "hash", F.col("at").alias("item"))
        most = -(-most // fanout**levels)
    return passes


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, start, lambda h, s: digest(s["left"], h, s["right"]))


def descend(blocks: DataFrame, above: DataFrame, roots: list[str]) -> DataFrame:
    """The items of ``blocks``, each with its whole path: its steps within the block and the block's own (tree, at, path)."""
    below = blocks.select("tree", "at", "members").join(above, ["tree", "at"])
    return below.select("tree", *roots, "path", F.explode("members").alias("m")).select(
        "tree", *roots, "m.item", F.concat("m.path", "path").alias("path"))


def descend_all(passes: list[DataFrame], above: DataFrame, roots: list[str]) -> DataFrame:
    """Take the paths of the trees' tops down to the leaves."""
    for blocks in reversed(passes[1:]):
        above = descend(blocks, above, roots).withColumnRenamed("item", "at")
    return descend(passes[0], above, roots)


def table_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", part_col: str = "lang",
                   received: dict[str, str] | None = None, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Hash ``columns`` of every row into one root, and check each row against it.

    Within a part, rows stand in the order of ``id_col``; parts in the bytewise order of ``part_col``,
    NULL first.  ``fanout`` consecutive nodes make one parent, the last ones maybe fewer; a lone
    leaf is its part's root.  ``received`` names columns of a received copy by the column whose
    values they should repeat; without it a row is checked as it is.

    Returns one row per row: ``id_col``, ``leaf``, ``subroot``, ``root``, ``path`` (steps of ``left`` and
    ``right`` siblings, from the leaf up), ``folded_root`` (from the received values and ``path``) and
    ``verified``.  NULL and empty values differ.  NULL ids come first; rows under one id stand in the order
    of their hashes, so repeated rows are leaves of their own.  An empty table gives no rows.
    """
    received = received or {}
    changed = F.lit(False)
    for column, copy in received.items():
        changed |= ~F.col(column).eqNullSafe(F.col(copy))
    rows = docs.select(
        F.col(id_col).alias("id"), leaf(columns).alias("hash"), F.when(changed, leaf([received.get(c, c) for c in columns])).alias("now"),
        F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit("")).alias("tree"))
    leaves = placed(rows, ["id", "hash"]).select("tree", "at", "width", "hash", F.struct("id", "hash", "now").alias("item"))
    passes = grow(leaves, fanout, levels)

    parts = placed(passes[-1].select(F.lit("").alias("tree"), "hash", F.col("tree").alias("part")), ["part"])
    tops = grow(parts.select("tree", "at", "width", "hash", F.struct("part", "hash").alias("item")), fanout, levels)

    top = tops[-1].select("tree", "at", F.col("hash").alias("root"), F.array().cast(STEP).alias("path"))
    subroots = descend_all(tops, top, ["root"]).select(
        F.col("item.part").alias("tree"), F.lit(0).cast("bigint").alias("at"), "root", F.col("item.hash").alias("subroot"), "path")
    down = descend_all(passes, subroots, ["subroot", "root"])
    folded = fold(F.coalesce("item.now", "item.hash"), F.col("path"))
    return down.select(F.col("item.id").alias(id_col), F.col("item.hash").alias("leaf"), "subroot", "root", "path", folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
