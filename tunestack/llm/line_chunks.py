"""Removing runs of lines that stand elsewhere in the corpus.

Lines are grouped into chunks where a rolling hash over the last lines' hashes
meets a fixed pattern.  Chunk borders therefore follow the content: a run that
two documents share is cut alike in both, however many lines come before it.
Chunks that stand earlier in the corpus, joined where they follow each other in both places,
are the runs to remove.  What a chunk's borders leave over, the ends of runs and runs too
short for a chunk of their own, is found by pairs of lines, offered only outside those runs.

All of this works on digests of lines.  Texts are dealt to the tasks once, and serve twice: to
read the first occurrence of every run, and to compare it byte by byte with each later one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack.operators.skew import join_to_keys
from tunestack.session import scratch_dir

ROLLING_LINES = 2
MEAN_LINES = 3
MODULUS = (1 << 61) - 1
FACTOR = 0x1F3D5B79A2C4E681 % MODULUS
LINE_BYTES = 16
SHARD_BYTES = 6 << 20

# A run of a document: first line, lines, and where the same lines stand first.
Run = tuple[int, int, bytes, int]
RUNS = "array<struct<start:int,n:int,doc:binary,at:int>>"


def chunk_ranges(lines: list[bytes], mean_lines: int) -> Iterator[tuple[int, int]]:
    """(first line, line count) of each chunk; borders depend on the last lines only."""
    hashes = [int.from_bytes(blake2b(x, digest_size=7).digest()) for x in lines]
    leaving = pow(FACTOR, ROLLING_LINES, MODULUS)
    rolling = start = 0
    for i, h in enumerate(hashes):
        rolling = (rolling * FACTOR + h) % MODULUS
        if i >= ROLLING_LINES:
            rolling = (rolling - hashes[i - ROLLING_LINES] * leaving) % MODULUS
        if i == len(lines) - 1 or i > start and rolling % mean_lines == 0:
            yield start, i + 1 - start
            start = i + 1


def joined_runs(runs: list[Run]) -> list[Run]:
    """Runs that touch or overlap in both of their places, made one."""
    out: list[Run] = []
    for start, n, doc, at in sorted(runs, key=lambda r: (r[2], r[3] - r[0], r[0])):
        if out and out[-1][2] == doc and out[-1][3] - out[-1][0] == at - start and start <= out[-1][0] + out[-1][1]:
            first = out.pop()
            start, n, at = first[0], max(first[1], start + n - first[0]), first[3]
        out.append((start, n, doc, at))
    return out


def as_runs(found: list[dict] | None) -> list[Run]:
    return joined_runs([(r["start"], r["n"], r["doc"], r["at"]) for r in found or []])


def pairs_outside(n_lines: int, runs: list[Run]) -> Iterator[tuple[int, int]]:
    """Every two adjacent lines that no single run holds."""
    held = {i for start, n, _, _ in runs for i in range(start, start + n - 1)}
    return ((i, 2) for i in range(n_lines - 1) if i not in held)


def offered(documents: DataFrame, ranges: Callable[[list[bytes], list[Run]], Iterator[tuple[int, int]]]) -> DataFrame:
    """(digest, place, n) of the line ranges that ``ranges`` picks in each document (id, key, lines, runs)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, count, digests = [], [], [], []
            for i, (lines, runs) in enumerate(zip(batch.column("lines").to_pylist(), batch.column("runs").to_pylist(), strict=True)):
                own = [lines[k: k + LINE_BYTES] for k in range(0, len(lines), LINE_BYTES)]
                for first, n in ranges(own, as_runs(runs)):
                    if n > 1:
                        row.append(i)
                        start.append(first)
                        count.append(n)
                        digests.append(blake2b(lines[first * LINE_BYTES: (first + n) * LINE_BYTES], digest_size=16).digest())
            rows = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(rows), "key": batch.column("key").take(rows), "start": pa.array(start, pa.int32()),
                "n": pa.array(count, pa.int32()), "digest": pa.array(digests, pa.binary())})

    kind = documents.schema["id"].dataType.simpleString()
    out = documents.mapInArrow(read, f"id {kind}, key binary, start int, n int, digest binary")
    return out.select("digest", F.struct("id", "key", "start").alias("place"), "n")


def earlier(ranges: DataFrame) -> DataFrame:
    """(key, runs): the ranges of each document that stand earlier, with their first places.

    ``ranges`` is a table.  A range that overlaps its own first occurrence, as when a line repeats back to back, stays.
    """
    first = ranges.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    apart = (F.col("place.key") != F.col("first.key")) | (F.col("place.start") >= F.col("first.start") + F.col("n"))
    run = F.struct("place.start", "n", F.col("first.key").alias("doc"), F.col("first.start").alias("at"))
    return join_to_keys(ranges, first, "digest").where(apart).groupBy("place.key").agg(F.collect_list(run).cast(RUNS).alias("runs"))


def repeated_runs(docs: DataFrame, id_col: str, text_col: str, mean_lines: int = MEAN_LINES, pairs: bool = True) -> DataFrame:
    """(key, start, n, doc, at): the runs of each document that stand earlier, by chunks alone or by pairs of lines too."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [b"".join(blake2b(x, digest_size=LINE_BYTES).digest() for x in t.as_py().encode().split(b"\n")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), pa.array(lines, pa.binary())], ["key", "id", "lines"])

    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "lines")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    own = docs.select(document_key(id_col, text_col), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    own = own.mapInArrow(digest, f"key binary, id {own.schema['id'].dataType.simpleString()}, lines binary")
    documents = kept(own.dropDuplicates(["key"]), "documents")
    chunks = kept(offered(documents.withColumn("runs", F.lit(None).cast(RUNS)), lambda lines, _: chunk_ranges(lines, mean_lines)), "chunks")
    runs = kept(earlier(chunks), "chunk_runs")
    if pairs:
        rest = kept(offered(documents.join(runs, "key", "left"), lambda lines, known: pairs_outside(len(lines), known)), "pairs")
        runs = runs.union(earlier(rest))

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, *run) for key, found in zip(batch.column("key").to_pylist(), batch.column("runs").to_pylist(), strict=True) for run in as_runs(found)]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

    names = ["key", "start", "n", "doc", "at"]
    schema = pa.schema(list(zip(names, (pa.binary(), pa.int32(), pa.int32(), pa.binary(), pa.int32()), strict=True)))
    all_runs = runs.groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    return kept(all_runs.mapInArrow(join_runs, "key binary, start int, n int, doc binary, at int"), "runs")


def document_key(id_col: str, text_col: str) -> Column:
    """A digest of id and text: rows that repeat both are one document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(":"), text))).alias("key")


def lines_of(docs: pa.Table, text_col: str) -> Iterator[tuple[bytes, list[bytes]]]:
    """(key, lines) of dealt rows."""
    texts = docs["doc"].combine_chunks().field(text_col)
    for key, text in zip(docs["key"], texts, strict=True):
        yield key.as_py(), (text.as_py() or "").encode().split(b"\n")


def by_key(rows: pa.Table) -> dict[bytes, list[dict]]:
    out: dict[bytes, list[dict]] = {}
    for row in rows.to_pylist():
        out.setdefault(row["key"], []).append(row)
    return out


def first_texts(text_col: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Reads the lines that ``wanted`` (key, at, n) names from a shard's documents."""

    def read(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        places, out = by_key(wanted), []
        for key, lines in lines_of(docs, text_col) if places else ():
            out += [{"doc": key, "at": r["at"], "n": r["n"], "lines": b"\n".join(lines[r["at"]: r["at"] + r["n"]])} for r in places.pop(key, ())]
        return pa.Table.from_pylist(out, pa.schema([("doc", pa.binary()), ("at", pa.int32()), ("n", pa.int32()), ("lines", pa.binary())]))

    return read


def removal(text_col: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Removes the runs (key, start, n, lines) that a shard's documents hold byte for byte."""

    def remove(docs: pa.Table, runs: pa.Table) -> pa.Table:
        found, texts, n_lines, n_removed = by_key(runs), [], [], []
        for (key, lines), doc in zip(lines_of(docs, text_col), docs["doc"].combine_chunks().field(text_col), strict=True):
            gone = set()
            for r in found.get(key, ()):
                if b"\n".join(lines[r["start"]: r["start"] + r["n"]]) == r["lines"]:
                    gone.update(range(r["start"], r["start"] + r["n"]))
            texts.append(b"\n".join(x for i, x in enumerate(lines) if i not in gone).decode() if gone else doc.as_py())
            n_lines.append(len(lines))
            n_removed.append(len(gone))
        return pa.table({"doc": docs["doc"], "text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    return remove


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           mean_lines: int = MEAN_LINES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every run of two or more lines that stands earlier in the corpus.

    "Earlier" goes by id, then by place in the document; the first occurrence stays,
    as do single repeated lines.  Returns one row per row of ``docs``: ``doc`` (the
    whole input row as a struct), ``text`` (what is left), ``n_lines`` and ``n_removed``.

    NULL and empty texts are one empty line and stay as they are.  Rows that
    repeat id and text are one document; NULL ids come first.
    """
    runs = repeated_runs(docs, id_col, text_col, mean_lines)
    n_shards = int((docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // shard_bytes) + 1

    def shard(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_shards)).cast("int").alias("shard")

    # Both uses of the documents read one shuffle.
    dealt = docs.select(document_key(id_col, text_col), F.struct(*docs.columns).alias("doc")).withColumn("shard", shard("key")).groupBy("shard")
    wanted = runs.select(F.col("doc").alias("key"), "at", "n", shard("doc")).distinct()
    texts = dealt.cogroup(wanted.groupBy("shard")).applyInArrow(first_texts(text_col), "doc binary, at int, n int, lines binary")
    later = runs.join(texts, ["doc", "at", "n"]).select("key", "start", "n", "lines", shard("key"))
    schema = T.StructType([T.StructField("doc", docs.schema), *[T.StructField(c, t) for c, t in (
        ("text", T.StringType()), ("n_lines", T.LongType()), ("n_removed", T.LongType()))]])
    return dealt.cogroup(later.groupBy("shard")).applyInArrow(removal(text_col), schema)
