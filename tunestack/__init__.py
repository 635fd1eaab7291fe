"""tunestack: a listening-history warehouse built on PySpark.

Landed responses of a music service's listener API (charts, play polls and
catalogue lookups) are flattened into track, artist and album dimensions, a
deduplicated play log and a type-2 history of every chart slot, and served as
a denormalised report of the current charts.  Everything is expressed with
DataFrame operations so Catalyst plans it and the work spreads over a cluster.
"""

__all__ = ["schemas", "session"]
