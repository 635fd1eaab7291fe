"""Spans that the tagger adds to the patterns'.  All personal data here is made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tunestack.llm import personal_data
from tunestack.llm.tagger import Tagger


def card(draw):
    digits = "4" + "".join(draw.choices("0123456789", k=14))
    return next(digits + c for c in "0123456789" if personal_data.luhn(digits + c))


def rows(seed, n, unusual):
    """Texts with one span each, and where it stands."""
    draw, out = random.Random(seed), []
    for i in range(n):
        number = card(draw)
        parts = [number[k: k + 4] for k in range(0, 16, 4)]
        host = f"{draw.choice('abcdef')}mail.example"
        phone = f"{draw.randint(30, 49)} {draw.randint(100, 999)} {draw.randint(10**5, 10**6)}"
        kind, value = [("email", f"jo{i} @ {host}" if unusual else f"jo{i}@{host}"), ("card", ("." if unusual else " ").join(parts)),
                       ("phone", ("00" if unusual else "+") + phone)][i % 3]
        before = draw.choice(["please write to ", "the number is ", "on file: ", "in 2024 they gave "])
        text = f"{before}{value} and {draw.randint(1, 99)} more words follow"
        out.append((i, text, kind, len(before), len(before) + len(value)))
    return out


def test_tagger_finds_forms_that_patterns_miss(spark):
    known = spark.createDataFrame([r[:2] for r in rows(1, 300, False)], "doc_id int, text string")
    tagger = personal_data.train_tagger(known)
    asked = rows(2, 150, True)
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame([r[:2] for r in asked], "doc_id int, text string"), tagger).collect()}
    exact = sum((kind, a, b) in {tuple(s) for s in found[i].added} for i, _, kind, a, b in asked)
    wrong = sum(all(s.end <= a or b <= s.start for s in [*found[i].added]) and bool(found[i].added) for i, _, kind, a, b in asked)
    assert not any(r.base for r in found.values())
    assert exact > 0.7 * len(asked)
    assert wrong == 0


def test_nothing_to_learn_from_adds_nothing(spark):
    # One long harmless text is no sample to learn from.
    docs = spark.createDataFrame([(1, "in 1999 we sold 20 of 345 boxes. " * 1000), (2, "no numbers")], "doc_id int, text string")
    assert personal_data.train_tagger(docs) is None
    assert all(not r.base and not r.added for r in personal_data.find_personal_data(docs, None).collect())


def test_decoding_equals_trying_every_sequence():
    tagger, draw = Tagger(3), np.random.default_rng(3)
    tagger.weights["next"] = draw.normal(size=(3, 3))
    lengths = np.array([4, 1, 5, 2])
    scores = draw.normal(size=(lengths.sum(), 3))
    want, at = [], 0
    for n in lengths.tolist():
        own = scores[at: at + n]
        want += max(itertools.product(range(3), repeat=n), key=lambda tags: sum(own[range(n), tags]) + sum(tagger.weights["next"][tags[:-1], tags[1:]]))
        at += n
    assert tagger.decode(scores, lengths).tolist() == want


@pytest.mark.parametrize(("kind", "text", "holds"), [
    (2, "4111.1111.1111.1111", True), (2, "4111.1111.1111.1112", False), (1, "10 . 0 . 0 . 1", True), (1, "10 . 0 . 0 . 999", False),
    (3, "0049 30 123456", True), (3, "1999 2000 2001", False), (0, "a @ b.example", True), (0, "5 @ 3", False)])
def test_added_spans_hold_what_their_kind_needs(kind, text, holds):
    assert personal_data.plausible(kind, text) == holds
