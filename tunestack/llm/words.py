"""Words of many texts at once, as flat numpy arrays.

Python strings per word would dominate the cost of every word-level operator.
Here the UTF-8 bytes of a slice of a text column are classified in one go:
word borders come from a 256-entry byte table and each word gets a 64-bit
polynomial hash from prefix sums, so the cost is a few passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_FACTOR = 0x9E3779B97F4A7C15
SLICE_BYTES = 2 << 20


def non_space_bytes() -> np.ndarray:
    """Bytes of words separated by space, tab, line feed, \\v, \\f or carriage return."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def alphanumeric_bytes() -> np.ndarray:
    """Bytes of words of ASCII digits, ASCII lower-case letters and all non-ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[0x30:0x3A] = table[0x61:0x7B] = table[0x80:] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) runs of about ``limit`` bytes; a longer text stands alone.

    NULL texts become empty.
    """
    texts = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


@dataclass
class Words:
    """Words of some texts in reading order; ``starts`` and ``ends`` are byte offsets in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  # words of each text

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class WordReader:
    """Splits texts into words by a table of word bytes, optionally lower-casing A-Z."""

    def __init__(self, word_bytes: np.ndarray, lower_ascii: bool = False):
        self.word_bytes = word_bytes
        fold = np.arange(256, dtype=np.uint8)
        if lower_ascii:
            fold[0x41:0x5B] += 0x20
        self.fold = fold if lower_ascii else None
        self.letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_FACTOR))
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.full(n, WORD_FACTOR, np.uint64)
            back = np.full(n, pow(WORD_FACTOR, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.powers, self.inverses = np.cumprod(steps), np.cumprod(back)

    def read(self, texts: pa.Array) -> Words:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        if not size:
            none = np.zeros(0, np.int64)
            return Words(np.zeros(0, np.uint8), none, none, none.astype(np.uint64), np.zeros(len(texts), np.int64))
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
        if self.fold is not None:
            data = self.fold[data]
        borders = offsets - offsets[0]
        inside = self.word_bytes[data]
        before, after = np.zeros(size, bool), np.zeros(size, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[borders[borders < size]] = False
        after[borders[borders > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        self._grow(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.letters[data] * self.powers[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        counts = np.diff(np.searchsorted(starts, borders))
        return Words(data, starts, ends, hashes, counts)


def run_hashes(hashes: np.ndarray, length: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words, by the first word's place."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= np.uint64(factor)
        out += hashes[i: i + n]
    return mix(out)
