"""Byte-pair encoding by proposing tokens first and merging only where that fails.

Byte-pair encoding replays thousands of ranked merges for each word.  Most words
need none of that: the greedy longest match from the left already gives the
right tokens.  A proposal is right exactly when no merge would cross any border
between two neighbouring tokens, which depends on those two tokens alone, so
all borders of all new words are tested together as arrays.  Words that fail
are merged exactly.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_WORDS = 200_000
LONG_WORD = 100
NEVER = (1 << 63) - 1


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes follow
    from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Subwords:
    """A byte-level BPE vocabulary whose words end in a marked token."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.end = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.size = max(*vocab.values(), *self.special.values()) + 1
        self.names = [""] * self.size
        for name, i in (vocab | self.special).items():
            self.names[i] = name
        self.rank, self.left, self.right = np.full(self.size, -1), np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.ranks: dict[tuple[int, int], int] = {}
        self.made = [vocab[a + b] for a, b in merges]
        for r, (a, b) in enumerate(merges):
            i, pair = self.made[r], (vocab[a], vocab[b])
            self.ranks.setdefault(pair, r)
            if self.rank[i] < 0:
                self.rank[i], self.left[i], self.right[i] = r, *pair
        keys = np.array([a * self.size + b for a, b in self.ranks])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([*self.ranks.values()])[order]
        # Only tokens that their own letters merge into can be proposed.
        made = np.flatnonzero(self.rank >= 0)
        sound = np.ones(self.size, bool)
        sound[made] = self.apart(self.left[made], self.right[made], self.rank[made])
        for i in made[np.argsort(self.rank[made])].tolist():
            sound[i] &= sound[self.left[i]] and sound[self.right[i]]
        self.inner = {n: i for n, i in vocab.items() if sound[i] and not n.endswith(self.end)}
        self.final = {n.removesuffix(self.end): i for n, i in vocab.items() if sound[i] and n.endswith(self.end)}
        self.longest = max(map(len, self.inner))
        self.letters = dict(enumerate(byte_letters()))

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border between tokens ``a`` and ``b`` (earlier than ``before``).

        The merges that made both tokens are undone from the last to the first; at
        every step the two parts at the border must not merge sooner than the
        undone step did.  Of merges with equal rank, the one further left comes first.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), NEVER) if before is None else before.astype(np.int64)
        ok, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            at = np.minimum(np.searchsorted(self.pair_keys, x * self.size + y), len(self.pair_keys) - 1)
            sooner = (self.pair_keys[at] == x * self.size + y) & (self.pair_ranks[at] < limit[open_])
            ok[open_[sooner]] = False
            rx, ry = self.rank[x], self.rank[y]
            left = rx > ry
            a[open_[left]], limit[open_[left]] = self.right[x[left]], rx[left]
            b[open_[~left]], limit[open_[~left]] = self.left[y[~left]], ry[~left] + 1
            open_ = open_[~sooner & (np.maximum(rx, ry) >= 0)]
        return ok

    def propose(self, word: str) -> list[int]:
        """Tokens of ``word`` by the longest match from the left."""
        out, at, n = [], 0, len(word)
        while (last := self.final.get(word[at:]) if n - at <= self.longest + 1 else None) is None:
            size = min(self.longest, n - at - 1)
            while word[at: at + size] not in self.inner:
                size -= 1
            out.append(self.inner[word[at: at + size]])
            at += size
        return [*out, last]

    def merged(self, word: str) -> list[int]:
        """Tokens of ``word`` by its merges in order of rank, then from the left."""
        tokens = [self.inner[c] for c in word[:-1]] + [self.final[word[-1]]]
        rank, made = self.ranks.get, self.made
        ranks = [rank(p, NEVER) for p in zip(tokens, tokens[1:], strict=False)]
        while ranks and (least := min(ranks)) < NEVER:
            if len(ranks) > LONG_WORD:
                tokens = self.merged_once(tokens, ranks, least)
                ranks = [rank(p, NEVER) for p in zip(tokens, tokens[1:], strict=False)]
                continue
            i = ranks.index(least)
            tokens[i: i + 2] = [made[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), NEVER)
        return tokens

    def merged_once(self, tokens: list[int], ranks: list[int], least: int) -> list[int]:
        """All merges of one rank at once, which keeps very long words from costing the square of their length."""
        out, i = [], 0
        while i < len(tokens):
            merges = i < len(ranks) and ranks[i] == least
            out.append(self.made[least] if merges else tokens[i])
            i += 1 + merges
        return out

    def tokens(self, words: list[str]) -> list[list[int]]:
        """Tokens of each word, given as text."""
        spelled = ["".join(map(self.letters.__getitem__, w.encode())) for w in words]
        out = [self.propose(w) for w in spelled]
        flat = np.array([t for o in out for t in o], np.int64)
        word = np.repeat(np.arange(len(out)), [len(o) for o in out])
        inside = np.flatnonzero(word[:-1] == word[1:])
        failed = inside[~self.apart(flat[inside], flat[inside + 1])]
        for i in np.unique(word[failed]).tolist():
            out[i] = self.merged(spelled[i])
        return out


class Encoder:
    """Encodes whole texts; remembers the tokens of recent words."""

    def __init__(self, definition: dict):
        self.subwords = Subwords(definition)
        split = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split)
        marks = sorted(self.subwords.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Words after composing, and lower-casing each letter on its own; special tokens stay whole."""
        if self.marks is None or not self.marks.search(text):
            return self.words(text)
        return [p for i, part in enumerate(self.marks.split(text)) for p in ([part] if i % 2 else self.words(part))]

    def words(self, text: str) -> list[str]:
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        pieces = [self.pieces(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        if not self.known:
            self.known = {m: np.uint32(i).tobytes() for m, i in self.subwords.special.items()}
        new = list({p for own in pieces for p in own if p not in self.known})
        for word, tokens in zip(new, self.subwords.tokens(new), strict=True):
            self.known[word] = np.array(tokens, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]

    def decode(self, ids: bytes) -> str:
        """The tokens' names joined by spaces, as vocabularies without a decoder give them."""
        return " ".join(map(self.subwords.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_definition(path: str) -> dict:
    """A tokenizer definition (JSON) with a byte-level BPE model and word ends."""
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def encode_texts(docs: DataFrame, definition: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per document row: ``id_col``, ``n_tokens``, ``ids`` (packed
    little-endian unsigned 32-bit integers) and ``decoded``.  NULL and empty
    texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(shared.value)
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()), "decoded": pa.array([encoder.decode(i) for i in ids], pa.string())})

    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(encode, f"id {kind}, n_tokens bigint, ids binary, decoded string").withColumnRenamed("id", id_col)
