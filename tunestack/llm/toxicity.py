"""Toxicity by a weighted lexicon that survives disguised spelling.

Texts and terms are folded alike: case, look-alike letters of other alphabets
and digits that stand for letters.  An Aho-Corasick automaton then finds all
terms in one pass.  A term inside an exception phrase does not count.

The lexicon starts from common insults.  Labelled documents add word stems that
toxic texts use in many contexts and clean texts rarely, and weigh all terms.  Scores
are calibrated on the terms' weight against the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.co_training import View, fit, linear

# Insults and slurs on persons in English, German, French and Spanish.
TERMS = [
    "asshole", "bastard", "bitch", "bullshit", "clown", "coward", "creep", "crap", "cretin", "degenerate", "dickhead",
    "disgusting", "douchebag", "dumb", "dumbass", "filth", "fool", "fuck", "fucker", "fucking", "garbage", "hideous",
    "idiot", "idiotic", "idiots", "imbecile", "jerk", "loser", "losers", "lunatic", "maggot", "moron", "moronic", "morons",
    "parasite", "pathetic", "pervert", "pig", "prick", "psycho", "rat", "retard", "retarded", "scum", "scumbag", "shit",
    "shithead", "slut", "stupid", "sucker", "swine", "trash", "twat", "ugly", "useless", "vermin", "whore", "worthless",
    "abschaum", "arschloch", "blödmann", "depp", "dreckskerl", "dummkopf", "hurensohn", "schlampe", "schwachkopf", "trottel",
    "abruti", "batard", "connard", "connasse", "crétin", "débile", "imbécile", "ordure", "salaud", "salope",
    "basura", "cabrón", "escoria", "estúpido", "gilipollas", "idiota", "imbécil", "inútil", "payaso", "puta",
]
# Harmless phrases that hold a term.
EXCEPTIONS = [
    "clown fish", "clown car", "class clown", "trash can", "trash bin", "garbage collection", "garbage collector",
    "garbage truck", "guinea pig", "lab rat", "pig iron", "idiot proof", "april fool", "sore loser rule", "ugly duckling",
    "white trash bag", "soup kitchen scum", "pond scum",
]
# Letters of other alphabets, digits and the at sign that look like a Latin letter.
LOOKALIKES = {
    "a": "аαɑ4@", "b": "вβ8", "c": "сϲ", "d": "ԁ", "e": "еε3", "g": "ɡ9", "h": "һн", "i": "іιıl1", "j": "ј", "k": "кκ",
    "m": "мμ", "n": "пη", "o": "оοσ0", "p": "рρ", "s": "ѕ5", "t": "тτ7", "u": "υц", "v": "νѵ", "w": "ѡω", "x": "хχ", "y": "уγ",
}
FOLD = str.maketrans({x: letter for letter, own in LOOKALIKES.items() for x in own})
WORD = re.compile(r"\w+")
PRIOR_WEIGHT = 3.0
STEM_LETTERS = range(4, 13)
LEAST_CONTEXTS = 12
LEAST_WEIGHT = 1.5


class Lexicon(NamedTuple):
    """Weights of terms (those ending in * are stems), and the calibration of scores."""

    weights: dict[str, float]
    exceptions: list[str]
    calibration: View


def fold(text: str) -> str:
    """One spelling for look-alikes, letter by letter, so places stay the same."""
    lower = text.lower()
    return (lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)).translate(FOLD)


def automaton(terms: list[str], exceptions: list[str]) -> ahocorasick.Automaton:
    """Finds folded terms and exception phrases; values are (term or None, length, whether a stem)."""
    found = ahocorasick.Automaton()
    for term in sorted(terms, key=lambda t: not t.endswith("*")):
        word = term.removesuffix("*")
        found.add_word(fold(word), (term, len(word), term != word))
    for phrase in exceptions:
        found.add_word(fold(phrase), (None, len(phrase), False))
    found.make_automaton()
    return found


def term_counts(text: str, terms: ahocorasick.Automaton) -> Counter:
    """Occurrences of terms from the start of a word; the longest counts, outside exception phrases."""
    spans: dict[int, tuple[int, str]] = {}
    excused = []
    for last, (term, length, stem) in terms.iter(fold(text)):
        start, end = last + 1 - length, last + 1
        if start and text[start - 1].isalnum() or not stem and text[end: end + 1].isalnum():
            continue
        if term is None:
            excused.append((start, end))
        elif start not in spans or spans[start][0] < end:
            spans[start] = end, term
    return Counter(t for a, (b, t) in spans.items() if not any(x <= a and b <= y for x, y in excused))


def lexicon_hits(docs: DataFrame, id_col: str, text_col: str, lexicon: Lexicon) -> DataFrame:
    """(id, n_words, weight, hits): how often each term occurs in each document, and their total weight."""
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(list(lexicon.weights), lexicon.exceptions)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            hits = [term_counts(t, found) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_words": pa.array([len(t.split()) for t in texts], pa.int64()),
                "weight": pa.array([float(sum(lexicon.weights[t] * n for t, n in h.items())) for h in hits], pa.float64()),
                "hits": pa.array([sorted(h.items()) for h in hits], pa.map_(pa.string(), pa.int64()))})

    return own.mapInArrow(match, f"id {own.schema['id'].dataType.simpleString()}, n_words bigint, weight double, hits map<string,bigint>")


def stem_weights(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Stems that mark toxic texts, with the log ratio of how often both classes hold them.

    Copies of one text repeat its words in the same context, so a stem must
    follow many different words before it counts.
    """
    contexts: dict[str, set[str]] = defaultdict(set)
    held = Counter(), Counter()
    for text, label in zip(texts, toxic.tolist(), strict=True):
        words = [fold(w) for w in WORD.findall(text)]
        pairs = {(x[:k], before) for before, x in zip(["", *words], words, strict=False) for k in STEM_LETTERS if k <= len(x)}
        held[label].update({stem for stem, _ in pairs})
        if label:
            for stem, before in pairs:
                contexts[stem].add(before)
    odds = (len(toxic) - toxic.sum() + 1) / (toxic.sum() + 1)
    out = {s: min(float(np.log(odds * (held[1][s] + 0.5) / (held[0][s] + 0.5))), 6.0) for s, c in contexts.items() if len(c) >= LEAST_CONTEXTS}
    out = {s: w for s, w in out.items() if w >= LEAST_WEIGHT}
    # The beginning of a stem says nothing new.
    shadowed = {s[:k] for s in out for k in STEM_LETTERS if k < len(s) and len(contexts[s]) > 0.8 * len(contexts[s[:k]])}
    return {f"{s}*": w for s, w in out.items() if s not in shadowed}


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 8000,
                  longest: int = 50_000, terms: list[str] = TERMS, exceptions: list[str] = EXCEPTIONS) -> Lexicon:
    """Learn terms, weights and calibration from labelled documents.

    Takes at most ``sample`` labels, fixed by a hash of the id, whose texts have at most
    ``longest`` bytes.  ``labels`` has ``id_col`` and ``toxic`` (0 or 1); repeated labels count
    once, as toxic if they disagree.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    label = {r["id"]: r["toxic"] for r in known.orderBy(F.xxhash64("id"), "id").limit(sample).collect()}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.col("id").isin(list(label)) & (F.octet_length("text") <= longest)).dropDuplicates(["id"]).collect() if label else []
    rows.sort(key=lambda r: r["id"])
    texts, toxic = [r["text"] for r in rows], np.array([label[r["id"]] for r in rows], int)
    weights = dict.fromkeys(terms, PRIOR_WEIGHT)
    # One half teaches the terms, the other how much they prove.
    if toxic[::2].any():
        weights |= stem_weights(texts[::2], toxic[::2])
    if len(set(toxic[1::2].tolist())) < 2:
        return Lexicon(weights, exceptions, View(np.array([2.0, -0.3]), -1.5))
    found = automaton(list(weights), exceptions)
    x = [measures(sum(weights[t] * n for t, n in term_counts(text, found).items()), len(text.split())) for text in texts[1::2]]
    return Lexicon(weights, exceptions, fit(np.array(x), toxic[1::2].astype(float)))


def measures(weight: float, n_words: int) -> list[float]:
    """What scores depend on: the weight found, and the length that dilutes it."""
    return [np.log1p(weight), np.log1p(n_words)]


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Score every whole text for toxicity.

    Returns one row per document row: ``id_col``, ``score`` (0 to 1), ``predicted`` (1 from
    ``threshold`` on) and ``hits`` (occurrences by term).  NULL and empty texts have no hits.
    """
    hits = lexicon_hits(docs, id_col, text_col, lexicon)
    logit = linear(lexicon.calibration, [F.log1p("weight"), F.log1p("n_words")])
    return hits.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-logit))).alias("score"), "hits").select(
        id_col, "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "hits")
