"""Corpus operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tunestack.llm import contamination, line_chunks, near_duplicates, passages, personal_data, rules, secrets, subwords, toxicity
from tunestack.llm.co_training import classify_quality
from tunestack.llm.queries import VOCABULARY, benchmark_contamination
from tunestack.llm.tagger import Tagger

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def alphanumeric(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def spaced(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    return docs, {r.doc_id: r.text for r in docs.collect()}


def test_contamination_equals_brute_force(spark, texts, sf0001):
    docs, own = texts
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").union(
        spark.createDataFrame([(900, "short item"), (901, None), (902, "")], "item_id bigint, text string"))
    extra = spark.createDataFrame([(9000, "A Short, item. indeed short item")], "doc_id bigint, text string")
    own = own | {9000: "A Short, item. indeed short item"}
    windows = {}
    for r in items.collect():
        words = alphanumeric(r.text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i: i + 13]), set()).add(str(r.item_id))
    sizes = {len(w) for w in windows}
    found = contamination.contamination_report(docs.select("doc_id", "text").union(extra), items)
    for r in found.collect():
        words = alphanumeric(own[r.doc_id])
        hit, named = set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i: i + n])) in windows:
                    hit.update(range(i, i + n))
                    named |= windows[w]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(named))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_slack_finds_passages_with_an_added_word(spark):
    item = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(13)))], "item_id int, text string")
    doc = spark.createDataFrame([(1, " ".join(f"w{i}" if i != 6 else "w6 new" for i in range(13)))], "doc_id int, text string")
    row = contamination.contamination_report(doc, item, slack=1).first()
    assert (row.n_hit, row["items"], row.near_items) == (0, [], ["1"])


def test_contamination_query_names_near_items(spark, tmp_path):
    words = [f"w{i}" for i in range(13)]
    spark.createDataFrame([(7, " ".join(words))], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, " ".join([*words[:6], "new", *words[6:]]))], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = benchmark_contamination(spark, str(tmp_path)).first()
    assert (row.n_hit, row.n_items, row.contaminated, row.n_near_items, row.near_items) == (0, 0, False, 1, "7")


def test_passages_equal_brute_force(texts):
    docs, own = texts
    seen, want = set(), {}
    for i in sorted(own):
        words = spaced(own[i])
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k: k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = passages.remove_repeated_passages(docs, shard_bytes=100_000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 0


def test_every_copy_is_located_from_one_confirmed_window():
    # Made-up texts: one passage of 25 words, whole, shortened and doubled.
    passage = [f"w{i}" for i in range(25)]
    texts = [" ".join(passage), " ".join(["new", *passage[3:], "end"]), " ".join(passage + passage)]
    shard = passages.Shard(pd.DataFrame({"doc": [1, 2, 3], "tie": [0, 0, 0], "text": texts}))
    confirmed = np.array([(4, True)], passages.PASSAGE)
    assert passages.later_copies(shard, confirmed, 20).tolist() == [25 + 2, 49 + 4, 49 + 25 + 4]
    confirmed["first"] = False  # the corpus has it earlier, in another shard
    assert passages.later_copies(shard, confirmed, 20).tolist() == [4, 25 + 2, 49 + 4, 49 + 25 + 4]
    assert passages.later_copies(shard, confirmed[:0], 20).tolist() == []


def test_near_duplicates_equal_brute_force(texts):
    docs, own = texts
    sets = {i: {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} for i, t in own.items() if (w := spaced(t))}
    group = {i: i for i in own}
    for a in sets:
        for b in sets:
            if a < b and (n := len(sets[a] & sets[b])) and n >= 0.8 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == group
    assert len(set(got.values())) < len(got)


def edited(draw, words, edits):
    words = list(words)
    for at in draw.sample(range(len(words)), edits):
        words[at] = f"new{draw.random()}"
    return words


def test_copies_edited_on_their_own_join_their_original(spark):
    # Made-up texts: each copy is 0.85 like the original, but only 0.73 like the other copies.
    draw = random.Random(4)
    original = [f"w{i}" for i in range(600)]
    rows = [(0, " ".join(original))] + [(i, " ".join(edited(draw, original, 9))) for i in range(1, 200)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.class_id, r.class_size) for r in got} == {(0, 200)}


@pytest.mark.parametrize("block_texts", [256, 7])
def test_families_that_share_buckets_equal_brute_force(spark, monkeypatch, block_texts):
    # Made-up texts: originals that are too different to join, each with its own copies.
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    draw = random.Random(6)
    template = [f"w{i}" for i in range(600)]
    texts = []
    for _ in range(8):
        family = edited(draw, template, 12)
        texts += [family] + [edited(draw, family, 9) for _ in range(12)]
    sets = [{tuple(t[k: k + 5]) for k in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if (n := len(sets[a] & sets[b])) >= 0.8 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [r.class_id for r in sorted(got)] == group
    assert len(set(group)) == 8


def test_line_chunks_equal_brute_force(texts):
    docs, own = texts
    first, want = {}, {}
    for i in sorted(own):
        lines, gone = own[i].split("\n"), set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            doc, at = first.setdefault(pair, (i, k))
            if doc != i or k >= at + 2:
                gone |= {k, k + 1}
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    got = line_chunks.remove_repeated_chunks(docs).select("doc.doc_id", "text", "n_removed").collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == want


def test_short_and_periodic_runs_are_removed(spark):
    rows = [(0, "\n".join(f"{k} a\n{k} b\nonly {k}" for k in range(30)))]
    rows += [(k + 1, f"before {k}\n{k} a\n{k} b\nafter {k}") for k in range(30)] + [(40, "same\n" * 9 + "end")]
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id int, text string")).select("doc.doc_id", "text").collect()}
    assert got == {0: rows[0][1], 40: "same\nsame\nend"} | {k + 1: f"before {k}\nafter {k}" for k in range(30)}


def test_chunk_borders_survive_inserted_lines():
    lines = [str(i % 37).encode() * 3 for i in range(60)]
    plain = {tuple(lines[a: a + n]) for a, n in line_chunks.chunk_ranges(lines, 3)}
    moved = [b"new", b"lines", *lines]
    assert len(plain & {tuple(moved[a: a + n]) for a, n in line_chunks.chunk_ranges(moved, 3)}) >= len(plain) - 2


def test_rules_equal_brute_force(texts):
    docs, own = texts
    for r in rules.judge(docs).select("doc.doc_id", "m.*", "base_failed").collect():
        words, text = spaced(own[r.doc_id]), own[r.doc_id]
        times = Counter(tuple(words[i: i + 5]) for i in range(len(words) - 4))
        again = {k for i in range(len(words) - 4) if times[tuple(words[i: i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if spaced(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum(map(text.count, rules.SYMBOLS)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_subwords_equal_the_tokenizer_library(texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoder, library = subwords.Encoder(json.load(open(path, encoding="utf-8"))), tokenizers.Tokenizer.from_file(path)
    draw = random.Random(5)
    every = list(texts[1].values()) + ["".join(draw.choices("aabdeehilnorst", k=draw.randint(1, 30))) for _ in range(3000)]
    every += ["!" * n for n in range(300)] + ["ΣΑΣ <|endoftext|>x<|startoftext|>", "", " ", "it's 'LL İ ﬁ 漢字 😀 é\x85\xa0x"]
    for text, ids in zip(every, encoder.encode(every), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_pattern_spans_equal_plain_patterns():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}", r"[0-9](?:[ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices("a1@.-+_ 5()2", k=60))
        found = [[(m.span(), re.sub("[^0-9]", "", m[0]), m[0]) for m in re.finditer(p, text)] for p in plain]
        keep = [lambda d, t: True, lambda d, t: all(int(p) < 256 for p in t.split(".")),
                lambda d, t: 16 <= len(d) <= 19 and personal_data.luhn(d), lambda d, t: 8 <= len(d) <= 15]
        assert personal_data.pattern_spans(text) == [[s for s, d, t in own if k(d, t)] for own, k in zip(found, keep, strict=True)]


def test_tagger_gradients_equal_differences():
    tagger = Tagger(3, hidden=3)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    draw = np.random.default_rng(1)
    chars, tags = draw.integers(0, 4, (6, 2)), draw.integers(0, 3, (6, 2))
    for name, grad in tagger.gradients(chars, tags)[1].items():
        weight, at = tagger.weights[name], tuple(draw.integers(0, min(n, 4)) for n in grad.shape)
        weight[at] += 1e-3
        up = tagger.gradients(chars, tags)[0]
        weight[at] -= 2e-3
        down = tagger.gradients(chars, tags)[0]
        weight[at] += 1e-3
        assert abs((up - down) / 2e-3 - grad[at]) < 1e-3


def test_tagger_learns_the_patterns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    tagger = personal_data.train_tagger(docs)
    own = [r.text for r in docs.where(F.col("text").rlike("[0-9@]")).collect()]
    want = {(i, k, *s) for i, t in enumerate(own) for k, spans in enumerate(personal_data.pattern_spans(t)) for s in spans}
    got = {(i, k, *s) for i, found in enumerate(personal_data.tagged_spans(tagger, own)) for k, spans in enumerate(found) for s in spans}
    assert len(want & got) > 0.6 * len(want)


def test_toxicity_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    out = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels.where(~held))).join(labels.where(held), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in out) > 0.9 * len(out)


def test_disguised_terms_and_exceptions():
    found = toxicity.automaton(["idiot", "clown"], ["clown fish"])
    assert toxicity.term_counts("An 1D10T, an idiоt and a clown fish; idiots", found) == {"idiot": 2}


def test_quality_on_all_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    out = classify_quality(docs, labels).select("doc.doc_id", "kept").join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in out) > 0.95 * len(out)


def test_secrets_are_told_from_other_long_tokens(spark):
    # Made-up credentials and numbers.
    draw = random.Random(2)
    rows = []
    for i in range(60):
        value = "".join(draw.choices("0123456789abcdef", k=40))
        number = "".join(draw.choices("0123456789", k=16))
        rows.append((i, f'some words token = "{value}" then {number} and img/page-{i}-2024.example.com/view'))
    out = secrets.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).groupBy("secret").count().collect()
    assert {r.secret: r["count"] for r in out} == {True: 60, False: 120}


def test_every_long_token_of_a_word_is_a_candidate(spark):
    # Made-up credentials.
    one, two = "a1b2c3d4e5f6a7b8c9d0", "Zx9Yw8Vu7Ts6Rq5Po4Nm"
    rows = [(1, f"export aws_secret_access_key={one}"), (2, f'DATABASE_PASSWORD="{one}"'), (3, f'{{"api_key":"{one}","id":"{two}"}}')]
    got = secrets.candidates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.id, r.value, r.before) for r in got} == {
        (1, one, "export aws_secret_access_key="), (2, one, ' DATABASE_PASSWORD="'),
        (3, one, ' {"api_key":"'), (3, two, f' {one}","id":"')}


def test_names_and_links_are_parted_from_their_secrets(spark):
    # Made-up credentials.
    one = "a1b2c3d4e5f6a7b8c9d0"
    rows = [(1, f"api_key:{one}"), (2, f"postgres://admin:{one}@db.example.com:5432/main"), (3, f"at 2024-05-17T10:20:30.123 https://www.example.com/{one}"),
            (4, "pass:short1")]
    got = {(r.id, r.value, r.before.strip()) for r in secrets.candidates(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert {(1, one, "api_key="), (2, one, 'postgres://admin,password="')} <= got
    assert {(i, v) for i, v, _ in got if i > 2} == {(3, "2024-05-17T10:20:30.123"), (3, f"https://www.example.com/{one}")}
    short = secrets.candidates(spark.createDataFrame(rows[3:], "doc_id int, text string"), shortest=6)
    assert [r.value for r in short.collect()] == ["short1"]


def test_forest_beats_the_rule_on_held_out_findings(spark):
    """The rule: a value is secret if it is assigned to a credential's name and neither a number nor a link."""
    held_out = secrets.made_up_findings(spark, 2_000, seed=5)
    scored = secrets.score_secrets(held_out, secrets.made_up_findings(spark))
    named = F.col("before").rlike(secrets.CREDENTIAL) & F.col("before").rlike(r"[=:]\s*[\"']?\s*$")
    rule = named & ~F.col("value").rlike(r"^[0-9.:-]+$|[@/]")
    rows = scored.select("secret", rule.alias("rule"), (F.col("label") == 1).alias("truth")).collect()
    forest, by_rule = (sum(r[c] == r.truth for r in rows) / len(rows) for c in ("secret", "rule"))
    assert len(rows) > 1_900 and forest > 0.97 and forest > by_rule + 0.1


def test_odd_rows_keep_their_place(odd_docs, no_docs, labels, spark):
    items = spark.createDataFrame([(None, "no id here"), (1, None)], "item_id int, text string")
    vocabulary = subwords.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    operators = {
        "contamination": lambda d: contamination.contamination_report(d, items),
        "lines": line_chunks.remove_repeated_chunks,
        "personal data": lambda d: personal_data.find_personal_data(d, personal_data.train_tagger(d, steps=2)),
        "near duplicates": near_duplicates.near_duplicate_classes,
        "passages": passages.remove_repeated_passages,
        "rules": rules.judge,
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.learn_lexicon(d, labels)),
        "subwords": lambda d: subwords.encode_texts(d, vocabulary),
        "quality": lambda d: classify_quality(d, labels),
    }
    for name, operator in operators.items():
        assert operator(odd_docs).count() == odd_docs.count(), name
        assert operator(no_docs).count() == 0, name
    assert secrets.find_secrets(odd_docs).count() == 0
    assert secrets.find_secrets(no_docs).count() == 0
    kept = {(r.doc_id, r.n_removed) for r in passages.remove_repeated_passages(odd_docs).collect()}
    assert {(4, 0), (5, 30), (6, 30), (1, 0), (None, 0)} <= kept
