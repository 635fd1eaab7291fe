"""Connected components of the artist collaboration graph.

Artists credited on the same track are linked.  A track with n artists is
expanded into a star of n - 1 edges around its first artist, which keeps the
same components as all pairs without emitting n^2 rows.  Components are
found by repeated min-label propagation over the edge list (each round one
join and one aggregation), until no label changes; the lineage is cut with a
reliable checkpoint every few rounds.  Rounds follow the graph's diameter,
which for collaboration networks (small worlds) grows about with the
logarithm of the number of artists; pointer jumping was tried and cost more
per round than it saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collaboration_edges(dim_track: DataFrame) -> DataFrame:
    """Undirected star edges (src, dst) plus every credited artist as a node."""
    ids = F.filter("artist_ids", lambda x: x.isNotNull())
    t = dim_track.select(ids.alias("ids")).where(F.size("ids") > 0)
    hub = F.get(F.col("ids"), 0)
    star = t.select(hub.alias("src"), F.explode("ids").alias("dst")).where(F.col("src") != F.col("dst"))
    both = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 4,
                         max_rounds: int = 10_000) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has directed ``src``/``dst``
    (include both directions).  Returns (id, component).
    """
    labels = nodes.select("id", F.col("id").alias("component")).distinct()
    previous = None
    for round_no in range(1, max_rounds + 1):
        offers = edges.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.col("component").alias("offer")
        )
        best = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        nxt = labels.join(best, "id", "left").select(
            "id", F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("component"),
            (F.col("offer") < F.col("component")).alias("_changed"),
        )
        if round_no % checkpoint_every == 0:
            nxt = nxt.checkpoint()
        else:
            nxt = nxt.cache()
        changed = nxt.where(F.col("_changed")).limit(1).count() > 0
        if previous is not None:
            previous.unpersist()
        previous = nxt
        labels = nxt.drop("_changed")
        if not changed:
            return labels
    raise RuntimeError("connected components did not converge")


def artist_collaboration_components(dim_track: DataFrame) -> DataFrame:
    """(artist_id, component_id, component_size) for every credited artist."""
    # Every round reads the edges, so they and the credits they come from are computed once.
    credits = dim_track.select("artist_ids").checkpoint()
    nodes = credits.select(F.explode("artist_ids").alias("id")).where(F.col("id").isNotNull()).distinct()
    labels = connected_components(nodes, collaboration_edges(credits).checkpoint())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )
