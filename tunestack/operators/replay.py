"""Replaying accepted snapshots one merge at a time, as repeated runs do.

The merge step only ever looks at one slot, so the replay folds each slot's
entries in time order, with the same rules as :func:`history.merge`: close a
current version that another track displaces, open the new track unless the
slot has it (or, under ``"drop"``, ever had it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.functions import open_end
from tunestack.operators.history import HISTORY_COLUMNS, SLOT

VERSIONS = "array<struct<track_id:string,is_current:boolean,valid_from:timestamp_ntz,valid_to:timestamp_ntz>>"


def _merge_step(versions: Column, entry: Column, reentry: str) -> Column:
    """The versions of a slot after one more snapshot, of which ``entry`` is the slot's row."""
    track, at = entry["track_id"], entry["snapshot_at"]

    def close_if_displaced(v: Column) -> Column:
        displaced = v["is_current"] & (v["track_id"] != track)
        return F.struct(v["track_id"], v["is_current"] & ~displaced, v["valid_from"],
                        F.when(displaced, at).otherwise(v["valid_to"]))

    held = F.exists(versions, lambda v: (v["track_id"] == track) & (F.lit(reentry == "drop") | v["is_current"]))
    closed = F.transform(versions, close_if_displaced).cast(VERSIONS)
    opened = F.array(F.struct(track, F.lit(True), at, open_end())).cast(VERSIONS)
    return F.when(held, closed).otherwise(F.concat(closed, opened))


def replay_in_order(accepted: DataFrame, reentry: str = "drop") -> DataFrame:
    """History after merging every accepted snapshot in time order into an empty one."""
    entries = F.sort_array(F.collect_list(F.struct("snapshot_at", "track_id")))
    versions = F.aggregate("entries", F.array().cast(VERSIONS), lambda versions, entry: _merge_step(versions, entry, reentry))
    slots = accepted.groupBy(*SLOT).agg(entries.alias("entries"))
    return slots.select(*SLOT, F.inline(versions)).select(*HISTORY_COLUMNS)
