"""Benchmark contamination through a positional inverted index of the corpus.

``build_index`` stores, for segments of a few thousand texts each, the places
of every term.  ``find_passages`` looks test passages up in every segment: it
starts at the places of a passage's rarest term and intersects them with the
offset-adjusted places of the next rarest terms, so most passages end at their
first term.  With a slack of 0 this finds exact phrases, with more it finds
passages whose words moved by at most that many places.

Segments are bounded, so neither the index nor a search brings the places of
one term together: a word that every text holds costs each segment its share.
Passages are a stated query set and travel to the tasks in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.words import WordReader, alphanumeric_bytes, text_slices
from tunestack.session import scratch_dir

BLOCK_BYTES = 1 << 20


@dataclass
class PassageBlock:
    """Word windows of some items: a term number for each place (-1 past a short window's end)."""

    item_ids: list[str | None]
    terms: np.ndarray
    windows: np.ndarray
    items: np.ndarray


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positional index of all texts to the shared scratch folder and return it.

    One row per segment: ``terms`` (sorted 64-bit term hashes), ``places`` (how
    often each occurs), ``gaps`` (steps between its places), and the texts'
    ``ids`` and ``n_words``.  NULL texts have no words.
    """
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = ids.schema["id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, part, n = WordReader(alphanumeric_bytes(), lower_ascii=True), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                words = reader.read(texts)
                # One free place after each text keeps phrases from crossing into the next.
                place = (np.arange(len(words.hashes)) + words.text).astype(np.int32)
                order = np.argsort(words.hashes, kind="stable")
                terms, first, times = np.unique(words.hashes[order], return_index=True, return_counts=True)
                places = place[order]
                gaps = np.diff(places, prepend=np.int32(0))
                gaps[first] = places[first]
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([f"{part}-{n}"]),
                    "terms": pa.array([terms.tobytes()], pa.binary()),
                    "places": pa.array([times.astype(np.int32).tobytes()], pa.binary()),
                    "gaps": pa.array([gaps.astype(np.int32).tobytes()], pa.binary()),
                    "ids": pa.array([batch.column("id").slice(row, len(texts)).to_pylist()], pa.list_(batch.column("id").type)),
                    "n_words": pa.array([words.counts.tolist()], pa.list_(pa.int64())),
                })
                n += 1

    path = scratch_dir(docs.sparkSession, "token-index")
    ids.mapInArrow(segments, f"segment string, terms binary, places binary, gaps binary, ids array<{id_type}>, n_words array<bigint>").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def passage_blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[PassageBlock]:
    """All items' word windows, in blocks of about a megabyte of text each."""
    items = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
    reader = WordReader(alphanumeric_bytes(), lower_ascii=True)
    for b in range(n_blocks):
        rows = items.where(block == b).collect()
        if not rows:
            continue
        words = reader.read(pa.array([r.text or "" for r in rows], pa.large_string()))
        terms, number = np.unique(words.hashes, return_inverse=True)
        ends = np.cumsum(words.counts)
        windows, owner = [], []
        for k, (end, n) in enumerate(zip(ends.tolist(), words.counts.tolist(), strict=True)):
            for start in range(end - n, max(end - window + 1, end - n + 1)) if n else ():
                own = number[start: min(start + window, end)]
                windows.append(np.pad(own, (0, window - len(own)), constant_values=-1))
                owner.append(k)
        if windows:
            yield PassageBlock([r.id for r in rows], terms, np.stack(windows), np.array(owner))


class Segment:
    """One segment of the index, opened for lookups."""

    def __init__(self, terms: bytes, places: bytes, gaps: bytes, n_words: list[int]):
        self.terms = np.frombuffer(terms, np.uint64)
        self.times = np.frombuffer(places, np.int32)
        self.ends = np.cumsum(self.times)
        self.gaps = np.frombuffer(gaps, np.int32)
        self.n_words = np.asarray(n_words, np.int64)
        self.bases = np.cumsum(self.n_words + 1) - self.n_words - 1

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each term stands in the segment's list, and how often it occurs (0: not at all)."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        if not len(self.terms):
            return at, np.zeros(len(terms), np.int32)
        return at, np.where(self.terms[at] == terms, self.times[at], 0)

    def places(self, at: int) -> np.ndarray:
        return np.cumsum(self.gaps[self.ends[at] - self.times[at]: self.ends[at]])

    def find(self, lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of passages whose i-th word is in ``lists[i]``, up to ``slack`` places off, and their texts.

        The rarest term proposes the starts; each further term only thins them out.
        """
        order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
        found = lists[order[0]]
        text = np.searchsorted(self.bases, found, "right") - 1
        start = found - order[0]
        for i in order[1:]:
            low = np.maximum(start + i - slack, self.bases[text])
            high = np.minimum(start + i + slack, self.bases[text] + self.n_words[text] - 1)
            near = np.searchsorted(lists[i], low)
            ok = lists[i][np.minimum(near, len(lists[i]) - 1)] <= high
            ok &= near < len(lists[i])
            start, text = start[ok], text[ok]
            if not len(start):
                break
        return start, text


def find_passages(index: DataFrame, block: PassageBlock, slack: int) -> DataFrame:
    """Per text with matches: hit word places, items with exact windows, items with near windows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = (block.windows >= 0).sum(axis=1)
        for row in (r for batch in batches for r in batch.to_pylist()):
            seg = Segment(row["terms"], row["places"], row["gaps"], row["n_words"])
            at, times = seg.lookup(block.terms)
            rarest = np.where(block.windows >= 0, times[block.windows], 1).min(axis=1)
            opened: dict[int, np.ndarray] = {}
            hits: list[np.ndarray] = []
            exact: set[tuple[int, int]] = set()
            near: set[tuple[int, int]] = set()
            for w in np.flatnonzero(rarest > 0):
                own = block.windows[w, : lengths[w]]
                for t in own:
                    if t not in opened:
                        opened[t] = seg.places(at[t])
                lists = [opened[t] for t in own]
                start, text = seg.find(lists, 0)
                if len(start):
                    hits.append((start[:, None] + np.arange(lengths[w])).ravel())
                    exact.update((t, block.items[w]) for t in np.unique(text).tolist())
                if slack:
                    near.update((t, block.items[w]) for t in np.unique(seg.find(lists, slack)[1]).tolist())
            if not exact and not near:
                continue
            hit = np.unique(np.concatenate(hits)) if hits else np.zeros(0, np.int64)
            of = np.searchsorted(seg.bases, hit, "right") - 1
            texts = sorted({t for t, _ in exact | near})
            by_exact, by_near = ({t: [] for t in texts} for _ in range(2))
            for found, by in ((exact, by_exact), (near, by_near)):
                for t, k in found:
                    by[t].append(block.item_ids[k])
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([row["segment"]] * len(texts), pa.string()),
                "text_no": pa.array(texts, pa.int32()),
                "hit": pa.array([(hit[of == t] - seg.bases[t]).tolist() for t in texts], pa.list_(pa.int32())),
                "items": pa.array([by_exact[t] for t in texts], pa.list_(pa.string())),
                "near_items": pa.array([by_near[t] for t in texts], pa.list_(pa.string())),
            })

    return index.select("segment", "terms", "places", "gaps", "n_words").mapInArrow(
        search, "segment string, text_no int, hit array<int>, items array<string>, near_items array<string>")


def contamination_report(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                         slack: int = 0, hit_percent: int = 5) -> DataFrame:
    """How much of every document stands in test items.

    Words are runs of ASCII letters (lower-cased), ASCII digits and non-ASCII
    characters.  A document word is hit inside any occurrence of ``window``
    consecutive item words, or of a whole shorter item.  A document is
    contaminated when at least ``hit_percent`` percent of its words are hit.

    Returns one row per document row: ``id_col``, ``n_words``, ``n_hit``,
    ``items`` (sorted ids of items with exact windows), ``near_items`` (ids of
    items with windows up to ``slack`` places off; empty for a slack of 0) and
    ``contaminated``.  NULL and empty texts have no words; items without words
    match nothing; repeated items count once; rows with equal ids are reported
    on their own.
    """
    index = build_index(docs, id_col, text_col)
    texts = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("text_no", "t")).select(
        "segment", "text_no", F.col("t.ids").alias(id_col), F.col("t.n_words").alias("n_words"))
    found = [find_passages(index, b, slack) for b in passage_blocks(items, item_id_col, item_text_col, window)]
    none = F.array().cast("array<string>")
    if not found:
        return texts.select(id_col, "n_words", F.lit(0).cast("bigint").alias("n_hit"), none.alias("items"),
                            none.alias("near_items"), F.lit(False).alias("contaminated"))

    def merged(name: str):
        return F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_list(name))))).alias(name)

    # A text has at most one row for each block of items.
    hits = reduce(DataFrame.unionByName, found).groupBy("segment", "text_no").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("bigint").alias("n_hit"),
        merged("items"), merged("near_items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return texts.join(hits, ["segment", "text_no"], "left").select(
        id_col, "n_words", n_hit.alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * hit_percent)).alias("contaminated"))
