"""Personal data in texts: exact patterns, and a trained tagger for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
The tagger learns their shapes from the patterns' spans, written as they are and in other ways, and adds
spans of unusual forms.  An added span must still hold what its kind needs, such as a card's check digit.
Each of these kinds holds a digit or an at sign, so only windows with one
are tagged; a text without any costs one pass over its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.tagger import PAD, Tagger, character_classes
from tunestack.llm.words import text_slices

KINDS = ["email", "ip", "card", "phone"]
WINDOW = 96
STEP = 48
EDGE = (WINDOW - STEP) // 2
LEAST_ADDED = 7

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """Addresses from the left; looking back from each at sign keeps long words linear."""
    out, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            last = found.end()
            out.append((start, last))
        at = text.find("@", found.end() if found else at + 1)
    return out


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[list[Span]]:
    """Spans of every kind, in the order of ``KINDS``."""
    def count(m: re.Match) -> int:
        return sum(c.isdigit() for c in m[0])

    return [
        emails(text),
        [m.span() for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))],
        [m.span() for m in CARD.finditer(text) if 16 <= count(m) <= 19 and luhn(re.sub("[ -]", "", m[0]))],
        [m.span() for m in PHONE.finditer(text) if 8 <= count(m) <= 15],
    ]


def windows_of(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows that hold a digit or an at sign: their first places and classes.

    The text is padded, so that every character is in the middle of one window.
    """
    digit, at = character_classes("0@")
    n = -(-max(len(chars), 1) // STEP)
    padded = np.full(n * STEP + 2 * EDGE, PAD, np.uint8)
    padded[EDGE: EDGE + len(chars)] = chars
    anchors = np.flatnonzero((padded == digit) | (padded == at))
    first = np.unique(np.concatenate([anchors // STEP - k for k in range(-(-WINDOW // STEP))]))
    first = first[(first >= 0) & (first < n)]
    return first * STEP, np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[first * STEP]


def respelt(text: str, spans: list[list[Span]]) -> tuple[str, list[list[Span]]]:
    """The text with its personal data written in ways that the patterns miss, and where it stands then."""
    ways = [lambda s: s.replace("@", " @ "), lambda s: s.replace(".", " . "), lambda s: re.sub("[ -]|(?<=[0-9]{4})(?=[0-9])", ".", s, count=3),
            lambda s: s.replace("+", "00")]
    out, done, moved = "", 0, [[] for _ in KINDS]
    for a, b, kind in sorted((a, b, k) for k, own in enumerate(spans) for a, b in own):
        if a >= done:
            out += text[done:a]
            new = ways[kind](text[a:b])
            moved[kind].append((len(out), len(out) + len(new)))
            out, done = out + new, b
    return out + text[done:], moved


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged span holds what its kind must, however it is written."""
    numbers = re.findall("[0-9]+", text)
    digits = "".join(numbers)
    return (
        re.search(r"[A-Za-z0-9] ?@ ?[A-Za-z0-9-]+ ?\.", text) is not None,
        len(numbers) == 4 and all(len(n) < 4 and int(n) <= 255 for n in numbers),
        16 <= len(digits) <= 19 and luhn(digits),
        8 <= len(digits) <= 15 and text[0] in "+(0",
    )[kind]


def train_tagger(docs: DataFrame, text_col: str = "text", sample: int = 500, longest: int = 20_000, steps: int = 200) -> Tagger | None:
    """Learn from the patterns' spans in at most ``sample`` texts of up to ``longest`` bytes each, as they are and respelt.

    The sample is fixed by a hash of the text.  Without any span there is nothing to learn, and no tagger.
    """
    text = F.col(text_col)
    rows = docs.select(text.alias("text")).where(text.rlike("[0-9@]") & (F.octet_length(text) <= longest))
    chars, tags = [], []
    # Hashes pick the sample, so that no task sends more texts than are used.
    place = F.xxhash64("text")
    last = rows.select(place.alias("place")).distinct().orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    for (text,) in rows.where(place <= F.lit(last)).distinct().collect() if last is not None else ():
        found = pattern_spans(text)
        for own_text, own_spans in ((text, found), respelt(text, found)) if any(found) else ((text, found),):
            own = np.zeros(len(own_text) + WINDOW + STEP, np.int64)
            for kind, spans in enumerate(own_spans, 1):
                for a, b in spans:
                    own[EDGE + a: EDGE + b] = kind
            starts, windows = windows_of(character_classes(own_text))
            chars.append(windows)
            tags.append(np.lib.stride_tricks.sliding_window_view(own, WINDOW)[starts])
    if not any(t.any() for t in tags):
        return None
    return Tagger(len(KINDS) + 1).fit(np.concatenate(chars), np.concatenate(tags), steps)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[list[Span]]]:
    """The tagger's spans of every kind in each text.

    Where windows overlap, each character takes the mean of their scores; windows that follow each
    other are then decoded as one sequence, so a span is judged whole however many windows it crosses.
    """
    found = [windows_of(character_classes(t)) for t in texts]
    chars = np.concatenate([w for _, w in found])
    out = [[[] for _ in KINDS] for _ in texts]
    if not len(chars):
        return out
    scores = np.concatenate([tagger.scores(part.T).transpose(1, 0, 2) for part in np.array_split(chars, len(chars) // 2048 + 1)])
    text = np.repeat(np.arange(len(texts)), [len(s) for s, _ in found])
    starts = np.concatenate([s for s, _ in found])
    new = np.append(True, (text[1:] != text[:-1]) | (starts[1:] != starts[:-1] + STEP))
    # Each window ends where the one after the next begins, so a run of n windows has n + 1 blocks.
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(new)))
    block = np.arange(len(new)) + np.cumsum(new) - 1
    sums = np.zeros((len(new) + len(first), STEP, scores.shape[2]), np.float32)
    sums[block] += scores[:, :STEP]
    sums[block + 1] += scores[:, STEP:]
    inner = np.ones(len(sums), bool)
    inner[block[first]] = inner[block[first] + counts] = False
    sums[inner] /= 2
    tags = tagger.decode(sums.reshape(-1, scores.shape[2]), (counts + 1) * STEP)
    ends = np.cumsum((counts + 1) * STEP)
    for i, begin, end in zip(first.tolist(), (ends - (counts + 1) * STEP).tolist(), ends.tolist(), strict=True):
        own, at, whole = np.concatenate([[0], tags[begin:end], [0]]), int(starts[i]) - EDGE, texts[text[i]]
        edges = np.flatnonzero(own[1:] != own[:-1]).tolist()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if own[a + 1]:
                a, b, kind = max(a + at, 0), min(b + at, len(whole)), own[a + 1] - 1
                part = whole[a:b]
                if part.strip():
                    out[text[i]][kind].append((b - len(part.lstrip()), a + len(part.rstrip())))
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per document row: ``id_col``, ``base`` and ``added``, arrays of
    (kind, start, end) in code points, ordered by kind and start.  ``base`` holds the
    patterns' spans, ``added`` the tagger's that touch none of them (none without a tagger).  NULL and empty
    texts have no spans.
    """
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def packed(spans: list[list[Span]]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k, own in zip(KINDS, spans, strict=True) for a, b in own]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = np.zeros(256, bool)
        anchor[[*range(0x30, 0x3A), 0x40]] = True
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
                held = np.unique(np.searchsorted(offsets - offsets[0], np.flatnonzero(anchor[data]), "right") - 1)
                some = texts.take(pa.array(held)).to_pylist()
                base, added = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
                extra = tagged_spans(tagger, some) if tagger and some else [[[] for _ in KINDS] for _ in some]
                for i, text, more in zip(held.tolist(), some, extra, strict=True):
                    spans = pattern_spans(text)
                    taken = [s for own in spans for s in own]
                    base[i] = packed(spans)
                    added[i] = packed([
                        [(a, b) for a, b in own if b - a >= LEAST_ADDED and plausible(k, text[a:b]) and all(b <= x or y <= a for x, y in taken)]
                        for k, own in enumerate(more)])
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(row, len(texts)), "base": pa.array(base, pa.list_(span)), "added": pa.array(added, pa.list_(span))})

    kind, spans = own.schema["id"].dataType.simpleString(), "array<struct<kind:string,start:int,end:int>>"
    return own.mapInArrow(find, f"id {kind}, base {spans}, added {spans}").withColumnRenamed("id", id_col)
