"""Grouping spelling variants of a corpus's words around their most frequent form.

The vocabulary is read as two tries, one of the words and one of the reversed words.  A word
without one of its letters is a pair of trie nodes: the prefix before it and the suffix after it.
Two words with the same pair differ in that letter only.  A word's own pairs, with nothing
left out between prefix and suffix, meet those of the words that have one letter more.  So an
equality join on two integers finds all words one edit apart, and no two words are compared
that are not.

A node's number follows from its parent's and its letter, so all tasks number a node alike
without sharing a trie, and a long word costs as many numbers as it has letters.  Words that
meet are checked letter by letter, should two nodes ever share a number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.words import mix

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_TIMES = 5
# A form stands at least so many times as often as its variant.
FORM_RATIO = 5
FACTOR = 0x9E3779B97F4A7C15


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_times: int = MIN_TIMES) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, lower-cased from A to Z, that are long and frequent enough."""
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")
    lower = {c: c + 32 for c in range(0x41, 0x5B)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column("text"):
                found.update(run.findall(text.as_py()))
            yield pa.RecordBatch.from_pydict({
                "word": pa.array([w.translate(lower) for w in found], pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_times)


def node_numbers(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of both tries on the ways of all ``words``: their words, places, and numbers forward and reversed.

    A word has a node at each place before, between and after its letters.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    letters = mix(np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1))
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(letters)) - (np.cumsum(sizes) - sizes)[word]
    steps = np.full(int(sizes.max(initial=0)) + 1, FACTOR, np.uint64)
    steps[0] = 1
    powers = np.cumprod(steps)

    def summed(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        return sums

    node_word = np.repeat(np.arange(len(words)), sizes + 1)
    place = np.arange(len(node_word)) - (np.cumsum(sizes + 1) - sizes - 1)[node_word]
    start, end = (np.cumsum(sizes) - sizes)[node_word], np.cumsum(sizes)[node_word]
    forward, back = summed(letters * powers[at]), summed(letters * powers[sizes[word] - 1 - at])
    prefix = mix(forward[start + place] - forward[start] + place.astype(np.uint64))
    suffix = mix(back[end] - back[start + place] + (sizes[node_word] - place).astype(np.uint64))
    return node_word, place, prefix, suffix


def node_pairs(words: DataFrame, skips: int) -> DataFrame:
    """(prefix, suffix, at, id): the pairs of nodes that each word (id, word) spans with ``skips`` (0 or 1) letters between them."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, place, prefix, suffix = node_numbers(batch.column("word").to_pylist())
            start = np.flatnonzero(word[: len(word) - skips] == word[skips:])
            yield pa.RecordBatch.from_pydict({
                "prefix": pa.array(prefix[start].view(np.int64)), "suffix": pa.array(suffix[start + skips].view(np.int64)),
                "at": pa.array(place[start].astype(np.int32)), "id": batch.column("id").take(pa.array(word[start]))})

    return words.select("id", "word").mapInArrow(pairs, "prefix bigint, suffix bigint, at int, id bigint")


def neighbours(words: DataFrame) -> DataFrame:
    """(id, near, near_n): all ordered pairs of ``words`` (id, word, n) that one inserted, deleted or replaced letter tells apart."""
    nodes = ["prefix", "suffix"]
    skipped, whole = node_pairs(words, 1), node_pairs(words, 0).select(*nodes, F.col("id").alias("id2"))
    replaced = skipped.join(skipped.select(*nodes, F.col("id").alias("id2")), nodes).where("id < id2").select("id", "id2", "at", F.lit(1).alias("more"))
    # Leaving out any of several equal letters in a row gives the same word; that pair counts once.
    shorter = skipped.join(whole, nodes).groupBy("id", "id2").agg(F.min("at").alias("at"), F.lit(0).alias("more"))
    # The words themselves join only the pairs found, so long ones are not copied for each of their letters.
    found = replaced.union(shorter).join(words, "id").join(words.select(F.col("id").alias("id2"), F.col("word").alias("word2"), F.col("n").alias("n2")), "id2")
    same = F.expr("left(word, at) = left(word2, at) and substring(word, at + 2) = substring(word2, at + 1 + more)")
    both_ways = "inline(array(struct(id, word2 as near, n2 as near_n), struct(id2 as id, word as near, n as near_n)))"
    return found.where(same).selectExpr(both_ways)


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Lead every word (word, n) to the form that it is a variant of.

    A word's ``form`` is the most frequent word one letter away (of equally frequent ones the first
    by code points), if that one is at least ``ratio`` times as frequent; ``root`` is where following
    forms ends, the word itself if it has none.  Returns word, form, root, ``n``, ``n_near`` (words one letter
    away) and ``form_n``.  Words must be distinct and not NULL; no words give no rows.
    """
    # Ids count up within each task's rows, which the checkpoint fixes.
    words = words.select("word", "n").checkpoint().withColumn("id", F.monotonically_increasing_id())
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = neighbours(words).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= ratio * F.col("n")
    out = words.join(near, "id", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near_n")).alias("form_n")).checkpoint()
    # Each form is several times as frequent as its variant, so ways are short; every round doubles what they cover.
    ways = out.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return out.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
