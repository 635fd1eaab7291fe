"""Load steps write their tables, and a second run on the same warehouse adds nothing."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from builders import at
from compare import normalise
from tunestack.operators import plays
from tunestack.plans import  queries


def test_no_plan_exchanges_payload_texts(spark, sf0001, capsys):
    for query in (queries.flatten_tracks, queries.build_dim_track, queries.flatten_plays, queries.latest_plays, queries.flatten_top_tracks):
        query(spark, sf0001).explain("formatted")
        sent = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
        assert sent and not any("payload" in columns for columns in sent)


def top(spark, wh, as_of):
    log = wh.read_batches("fact_recently_played")
    return normalise(plays.top_tracks(log, f"{as_of} 00:00:00").select("listener_id", "time_range", "rank", "track_id", "plays").collect())
