"""The manifest, fingerprint groups and spelling variants against plain versions of each."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from tunestack.llm.fingerprints import fingerprint, fingerprint_groups
from tunestack.llm.manifest import table_manifest
from tunestack.llm.spelling import spelling_variants, word_counts

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves, fanout):
    """The root, and for every leaf the siblings of each level as (left, right)."""
    paths, nodes = [[] for _ in leaves], [(x, [i]) for i, x in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), fanout):
            run = nodes[i: i + fanout]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(x for x, _ in run[:k]), "".join(x for x, _ in run[k + 1:])))
            above.append((h(*[x for x, _ in run]), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], paths


def plain_manifest(rows, fanout):
    parts = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, row_hash(r))):
        parts.setdefault(r[2], []).append(r)
    order = sorted(parts, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: plain_tree([row_hash(r) for r in parts[k]], fanout) for k in order}
    root, above = plain_tree([trees[k][0] for k in order], fanout)
    return sorted((row_hash(r), trees[k][0], root, path + above[i]) for i, k in enumerate(order) for r, path in zip(parts[k], trees[k][1], strict=True))


@pytest.mark.parametrize(("fanout", "levels"), [(2, 7), (2, 2), (3, 1), (5, 2)])
def test_manifest_equals_a_plain_tree(spark, sf0001, fanout, levels):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select(COLUMNS)
    odd = [(10**6, "s", None, None, None), (10**6 + 1, None, "zz", 0, ""), (None, "s", "", 3, "abc"), (10**6 + 2, "s", None, 1, "é"), (10**6 + 2, "s", None, 1, "é")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    got = table_manifest(docs, COLUMNS, fanout=fanout, levels=levels).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == plain_manifest([tuple(r) for r in docs.collect()], fanout)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_manifest_finds_changed_rows(spark):
    rows = [(i, "x", "y", i if i != 4 else None, f"text {i}", i + (i == 3) if i != 4 else None) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, lang string, n_chars int, text string, now int")
    got = {r.doc_id: r.verified for r in table_manifest(docs, COLUMNS, received={"n_chars": "now"}).collect()}
    assert got == {i: i != 3 for i in range(9)}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    found = [xxh64_intdigest(b" ".join(words[i: i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in found) > len(found))


def plain_groups(prints):
    """The smallest key of each component of fingerprints at most two bits apart."""
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_fingerprint_groups_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    # Made-up texts: copies of a long text with one word changed have fingerprints few bits apart.
    draw, words = random.Random(8), [f"w{i}" for i in range(900)]
    edited = [(10**6 + i, " ".join([*words[:i], f"new{draw.random()}", *words[i + 1:]])) for i in range(0, 900, 12)]
    docs = docs.union(spark.createDataFrame([*edited, (2 * 10**6, None), (2 * 10**6 + 1, ""), (2 * 10**6 + 2, " \n")], docs.schema))
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(docs).collect()}
    groups = plain_groups(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len({prints[i] for i in prints if i > 10**6 and groups[i] == 10**6}) > 5


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    monkeypatch.setattr("tunestack.llm.fingerprints.SHINGLES_AT_ONCE", 64)
    assert fingerprint(text) == plain_fingerprint(text)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(9)
    words = {"".join(draw.choices("aabé", k=draw.randint(4, 7))): 5 ** draw.randint(1, 5) + draw.randint(0, 1) for _ in range(400)}
    words |= {"letter": 4000, "leter": 700, "leeter": 20, "lettter": 700, "lettre": 9, "x" * 30_000: 5, "x" * 30_001: 50}
    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert {tuple(r) for r in got} == plain_variants(words)
    assert len(got) == len(words)


def test_word_counts(spark):
    texts = ["Letter LETTER letter's lett3r", None, "", "ÀLetter letter_letter", "short"]
    got = word_counts(spark.createDataFrame([(t,) for t in texts], "text string"), min_times=1).collect()
    assert Counter({r.word: r.n for r in got}) == {"letter": 5, "Àletter": 1}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        assert table_manifest(docs, COLUMNS).count() == docs.count()
        assert fingerprint_groups(docs).count() == docs.count()
        assert spelling_variants(word_counts(docs)).count() == word_counts(docs).count()
