"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; texts that share most of their shingles get fingerprints that
differ in few bits.  To find all pairs that differ in at most two, a fingerprint is cut into
four segments.  Two differing bits touch at most two segments: leave out one of them, and the
other three are equal but for at most one bit.  So each fingerprint stands in four tables, one for
each segment left out, and looks up the Hamming ball of radius one around its other segments.
What the tables return is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunestack.operators.graph import connected_components
from tunestack.operators.skew import join_to_keys

SHINGLE_WORDS = 3
SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
DISTANCE = 2
# Bits of so many shingles are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, length: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    Bytes are lower-cased from A to Z.  A text of fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = min(length, len(words)) - 1
    places = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in places], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i: i + SHINGLES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, length: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print) of every row; the unsigned fingerprint is kept as a signed bigint."""
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), length) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "print"])

    return own.mapInArrow(read, f"id {own.schema['id'].dataType.simpleString()}, print bigint")


def table_keys(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(segment left out, the other segments, fingerprints): where each fingerprint stands."""
    for out in range(SEGMENTS):
        yield out, prints & ~np.uint64((1 << SEGMENT_BITS) - 1 << out * SEGMENT_BITS), prints


def ball_keys(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The places one bit away that each fingerprint looks up.

    Of two fingerprints that differ in a bit, one has it set; only that one clears it, so each pair
    is looked up once.  The later of two segments with a differing bit is the one left out.
    """
    for out, rest, _ in table_keys(prints):
        for bit in range(out * SEGMENT_BITS):
            one = np.uint64(1 << bit)
            held = (rest & one) > 0
            yield out, rest[held] ^ one, prints[held]


def links(prints: DataFrame) -> DataFrame:
    """(src, dst): all pairs of the distinct fingerprints ``print`` that differ in one or two bits."""

    def keyed(keys):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for out, rest, own in keys(batch.column("print").to_numpy().view(np.uint64)):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(own), out, np.int8)), pa.array(rest.view(np.int64)), pa.array(own.view(np.int64))], ["out", "rest", "print"])

        return prints.select("print").mapInArrow(read, "out tinyint, rest bigint, print bigint")

    table = keyed(table_keys).withColumnRenamed("print", "dst")
    # Fingerprints that differ within the segment left out meet in the table itself.
    asked = keyed(ball_keys).withColumn("same", F.lit(False)).union(keyed(table_keys).withColumn("same", F.lit(True)))
    found = asked.withColumnRenamed("print", "src").join(table, ["out", "rest"]).where(~F.col("same") | (F.col("src") < F.col("dst")))
    return found.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= DISTANCE).select("src", "dst")


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two bits.

    Returns one row per row: ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id in the group.  NULL, empty and blank texts have the fingerprint 0, which links like
    any other.  Equal texts always share a group.  A group without any id has a NULL ``component_id``.
    """
    own = fingerprints(docs, id_col, text_col, length).checkpoint()
    prints = own.groupBy("print").agg(F.min("id").alias("first"))
    found = links(prints)
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = found.select(F.inline(both)).checkpoint()
    groups = connected_components(edges.select(F.col("src").alias("id")), edges).withColumnRenamed("id", "print")
    prints = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    ids = prints.groupBy("component").agg(F.min("first").alias("component_id"))
    named = prints.join(ids, "component").select("print", "component_id").checkpoint()
    return join_to_keys(own, named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
