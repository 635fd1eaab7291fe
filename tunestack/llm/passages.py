"""Removing passages that already stand earlier in the corpus.

A passage of ``window`` words is removed where the same words also start
earlier: in a document with a smaller id, or before in the same document.

1. Confirm what recurs.  Every document shard reports fingerprints of short phrases,
   picked so that two equal windows always pick the same one.  Windows whose phrase
   was seen twice meet by hash; those that stand twice or more recur.
2. Compile it.  Each shard learns which of its windows recur and compiles their
   phrases into an Aho-Corasick automaton.
3. Locate every occurrence.  The shard streams all its documents through the automaton,
   compares the windows around each match with the confirmed ones, and removes the
   words of all but the first in the corpus.

Shards report each phrase and window once, where it first stands, so what the whole
corpus repeats adds one entry a shard, and automata stay smaller than a shard's own text.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.words import WordReader, Words, non_space_bytes, run_hashes

SHARD_BYTES = 6 << 20
SHARDS_A_TARGET = 4  # whose reports meet in one task: fewer, larger messages
PHRASE_WORDS = 8
SECOND_FACTOR = 0xA0761D6478BD642F
NO_ID = -(1 << 63)

# A phrase, and whether its shard has it more than once.
PHRASE = np.dtype([("h", "u8"), ("many", "u1")])
# A window's two hashes, its document, the tie between texts of one id, its first word in the
# shard, and whether the shard has it more than once.
PLACE = np.dtype([("h", "u8"), ("g", "u4"), ("doc", "i8"), ("tie", "u4"), ("start", "i4"), ("many", "u1")])
# A window to search for, by its first word in the shard, and whether it is the corpus' first.
PASSAGE = np.dtype([("start", "i4"), ("first", "?")])
BLOBS = "target int, shard int, payload binary"


class Shard:
    """The distinct documents of one shard in corpus order, as words."""

    def __init__(self, docs: pd.DataFrame):
        own = docs[["doc", "tie", "text"]].drop_duplicates(["doc", "tie"]).sort_values(["doc", "tie"])
        self.doc, self.tie = own["doc"].to_numpy(np.int64), own["tie"].to_numpy(np.uint32)
        self.texts = [b" ".join((t or "").encode().split()) for t in own["text"]]
        self.words: Words = WordReader(non_space_bytes()).read(pa.array(self.texts, pa.large_binary()))
        self.text_of = self.words.text
        self.first_word = np.cumsum(self.words.counts) - self.words.counts

    def runs(self, length: int) -> np.ndarray:
        """Places where ``length`` consecutive words of one document start."""
        n = len(self.text_of) - length + 1
        return np.flatnonzero(self.text_of[:n] == self.text_of[length - 1:]) if n > 0 else np.zeros(0, np.int64)


def dealt(shard: int, values: np.ndarray, n_targets: int) -> pd.DataFrame:
    """``values`` packed by the task that their hashes ``h`` belong to."""
    target = (values["h"] % np.uint64(n_targets)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    ends = np.searchsorted(target[order], np.arange(n_targets + 1))
    rows = [(t, shard, values[order[a:b]].tobytes()) for t, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
    return pd.DataFrame(rows, columns=["target", "shard", "payload"])


def unpacked(blobs: pd.DataFrame, kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of the blobs, and the row each came from."""
    parts = [np.frombuffer(p, kind) for p in blobs["payload"]]
    if not parts:
        return np.zeros(0, kind), np.zeros(0, np.int64)
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def sent_back(blobs: pd.DataFrame, row: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """``values`` (ordered by ``row``) packed for the shards that sent those rows."""
    ends = np.searchsorted(row, np.arange(len(blobs) + 1))
    rows = [(s, s, values[a:b].tobytes()) for s, a, b in zip(blobs["shard"].tolist(), ends[:-1], ends[1:], strict=True) if b > a]
    return pd.DataFrame(rows, columns=["target", "shard", "payload"])


def picked_phrases(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For the windows at ``starts``, where their phrase with the least of ``hashes`` starts.

    Equal windows pick the same phrase, so a repeated window has a repeated phrase.
    """
    if not len(starts):
        return starts
    offers = np.lib.stride_tricks.sliding_window_view(hashes, window - PHRASE_WORDS + 1)
    return starts + np.concatenate([offers[part].argmin(axis=1) for part in np.array_split(starts, len(starts) // 200_000 + 1)])


def phrase_reports(n_targets: int, window: int) -> Callable:
    def report(docs: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(docs)
        hashes = run_hashes(shard.words.hashes, PHRASE_WORDS)
        found, times = np.unique(hashes[np.unique(picked_phrases(hashes, shard.runs(window), window))], return_counts=True)
        out = np.zeros(len(found), PHRASE)
        out["h"], out["many"] = found, times > 1
        return dealt(int(docs["shard"].iloc[0]), out, n_targets)

    return report


def recurring_phrases(blobs: pd.DataFrame) -> pd.DataFrame:
    """Sends every shard those of its phrases that occur twice or more anywhere."""
    phrases, row = unpacked(blobs, PHRASE)
    _, which, times = np.unique(phrases["h"], return_inverse=True, return_counts=True)
    many = times + np.bincount(which, phrases["many"])
    again = many[which] > 1
    return sent_back(blobs, row[again], phrases["h"][again])


def window_reports(n_targets: int, window: int) -> Callable:
    def report(docs: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
        if not len(docs) or not len(phrases):
            return pd.DataFrame({"target": [], "shard": [], "payload": []})
        shard = Shard(docs)
        hashes, starts = run_hashes(shard.words.hashes, PHRASE_WORDS), shard.runs(window)
        starts = starts[np.isin(hashes[picked_phrases(hashes, starts, window)], unpacked(phrases, "u8")[0])]
        windows, at, times = np.unique(run_hashes(shard.words.hashes, window)[starts], return_index=True, return_counts=True)
        first = starts[at]
        out = np.zeros(len(first), PLACE)
        out["h"], out["start"], out["many"] = windows, first, times > 1
        out["g"] = run_hashes(shard.words.hashes, window, SECOND_FACTOR)[first] >> np.uint64(32)
        out["doc"], out["tie"] = shard.doc[shard.text_of[first]], shard.tie[shard.text_of[first]]
        return dealt(int(docs["shard"].iloc[0]), out, n_targets)

    return report


def recurring_windows(blobs: pd.DataFrame) -> pd.DataFrame:
    """Sends every shard those of its windows that have a copy to remove in it."""
    found, row = unpacked(blobs, PLACE)
    order = np.lexsort((found["tie"], found["doc"], found["g"], found["h"]))
    keys = found[["h", "g"]][order]
    first = np.ones(len(order), bool)
    first[order[1:]] = keys[1:] != keys[:-1]
    out = np.zeros(len(order), PASSAGE)
    out["start"], out["first"] = found["start"], first
    wanted = ~first | (found["many"] > 0)
    return sent_back(blobs, row[wanted], out[wanted])


def phrase_places(shard: Shard, phrases: np.ndarray) -> np.ndarray:
    """Every place in the shard where one of the phrases that start at ``phrases`` stands, by an automaton."""
    words, data = shard.words, shard.words.data.tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton()
    for a, b in zip(words.starts[phrases].tolist(), words.ends[phrases + PHRASE_WORDS - 1].tolist(), strict=True):
        automaton.add_word(f" {data[a:b]} ", b - a)
    automaton.make_automaton()
    found: list[int] = []
    base = 0
    for text in shard.texts:
        # One character a byte keeps the automaton's places equal to byte offsets.
        found.extend(base + end - length - 1 for end, length in automaton.iter(f" {text.decode('latin-1')} "))
        base += len(text)
    return np.unique(np.searchsorted(words.starts, np.array(found, np.int64)))


def later_copies(shard: Shard, passages: np.ndarray, window: int) -> np.ndarray:
    """Starts of all windows in the shard that equal one of ``passages``, without the corpus' first ones."""
    if not len(passages):
        return np.zeros(0, np.int64)
    hashes = run_hashes(shard.words.hashes, PHRASE_WORDS)
    phrases = np.unique(picked_phrases(hashes, passages["start"].astype(np.int64), window))
    places = phrase_places(shard, phrases[np.unique(hashes[phrases], return_index=True)[1]])
    near = np.zeros(len(shard.text_of) + 1, np.int64)
    np.add.at(near, np.maximum(places - (window - PHRASE_WORDS), 0), 1)
    np.add.at(near, places + 1, -1)
    starts, windows = shard.runs(window), run_hashes(shard.words.hashes, window)
    starts = starts[np.cumsum(near)[starts] > 0]
    copies = starts[np.isin(windows[starts], windows[passages["start"]])]
    return np.setdiff1d(copies, passages["start"][passages["first"]], assume_unique=True)


def removal(window: int) -> Callable:
    def remove(docs: pd.DataFrame, passages: pd.DataFrame) -> pd.DataFrame:
        if not len(docs):
            return pd.DataFrame({"doc": [], "n_words": [], "n_removed": [], "kept": []})
        shard = Shard(docs)
        again = later_copies(shard, unpacked(passages, PASSAGE)[0], window)
        cover = np.zeros(len(shard.text_of) + 1, np.int64)
        cover[again] += 1
        np.add.at(cover, again + window, -1)
        gone = np.cumsum(cover)[:-1] > 0
        kept = []
        for text, first, n in zip(shard.texts, shard.first_word.tolist(), shard.words.counts.tolist(), strict=True):
            own = gone[first: first + n]
            kept.append(b" ".join(w for w, g in zip(text.split(), own.tolist(), strict=True) if not g).decode() if own.any() else text.decode())
        removed = np.bincount(shard.text_of[gone], minlength=len(kept))
        out = pd.DataFrame({"doc": shard.doc, "tie": shard.tie, "n_words": shard.words.counts, "n_removed": removed, "kept": kept})
        return docs[["doc", "tie"]].astype({"tie": np.uint32}).merge(out, on=["doc", "tie"])[["doc", "n_words", "n_removed", "kept"]]

    return remove


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove each word that lies in a window of words which also starts earlier in the corpus.

    Words are separated by ASCII white space and compared as they are; windows
    are judged on the input, not on what is left.  ``id_col`` must be an integer.
    Returns one row per document row: ``id_col``, ``n_words``, ``n_removed``
    and ``kept`` (the words left, joined by one space).

    NULL and empty texts have no words.  NULL ids come first; different texts
    under one id come in a fixed order; rows that repeat id and text are one
    document and get equal results.  ``window`` must be over 8 words.
    """
    if window <= PHRASE_WORDS:
        raise ValueError(f"window must be over {PHRASE_WORDS} words")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_shards = int(size // shard_bytes) + 1
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(
        text.alias("text"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"),
        F.pmod(F.xxhash64(text), F.lit(1 << 32)).alias("tie"),
        F.pmod(F.xxhash64(F.col(id_col).cast("bigint"), text), F.lit(n_shards)).cast("int").alias("shard"))
    by_shard, n_targets = own.groupBy("shard"), n_shards // SHARDS_A_TARGET + 1
    phrases = by_shard.applyInPandas(phrase_reports(n_targets, window), BLOBS).groupBy("target").applyInPandas(recurring_phrases, BLOBS)
    found = by_shard.cogroup(phrases.groupBy("target")).applyInPandas(window_reports(n_targets, window), BLOBS)
    passages = found.groupBy("target").applyInPandas(recurring_windows, BLOBS)
    kept = by_shard.cogroup(passages.groupBy("target")).applyInPandas(
        removal(window), "doc bigint, n_words bigint, n_removed bigint, kept string")
    return kept.select(F.nullif("doc", F.lit(NO_ID)).alias(id_col), "n_words", "n_removed", "kept")
