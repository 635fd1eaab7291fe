"""Small landed tables built in the test, written as a landing folder.

Ids, names and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from tunestack import schemas

T0 = dt.datetime(2025, 1, 1)


def at(day: float) -> dt.datetime:
    return T0 + dt.timedelta(days=day)


def chart_page(rid, listener, fetched, time_range, ids, offset=0, landed=None):
    items = [None if i is ... else {"id": i} for i in ids]
    payload = json.dumps({"items": items, "limit": 50, "offset": offset})
    return (rid, listener, fetched, landed or fetched, time_range, offset, payload)


def poll(rid, listener, fetched, plays, landed=None):
    items = [{"track": {"id": t}, "played_at": p} for t, p in plays]
    return (rid, listener, fetched, landed or fetched, json.dumps({"items": items, "limit": 50}))


def track(tid, name="Song", artists=("a1",), album="b1", popularity=50, duration=200000, explicit=False):
    return {
        "id": tid, "name": name, "duration_ms": duration, "explicit": explicit, "popularity": popularity,
        "album": {"id": album, "name": "Album"}, "artists": [{"id": a, "name": "Artist"} for a in artists],
    }


def lookup(rid, fetched, key, entries):
    payload = json.dumps(entries if key is None else {key: entries})
    return (rid, fetched, payload)


def write_landing(spark, folder: Path, **tables) -> str:
    """Write each given table (a list of row tuples) and empty ones for the rest."""
    for name, schema in schemas.LANDED.items():
        rows = tables.get(name, [])
        if name == "song_keys" and not rows:
            rows = [(i, n) for i, n in enumerate(["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)
