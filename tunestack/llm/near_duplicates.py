"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every distinct shingle of a text sends arrivals of a Poisson process whose rate
is the shingle's weight; each arrival picks one of the signature's registers,
and a register keeps the shingle that reached it first.  Two texts agree in a
register with the probability Jaccard similarity of their weighted shingles.
Arrivals later than every register's first cannot change it, so the process
stops early.

Bands of registers propose candidates: texts that share a bucket.  Each bucket first
compares its members with one head, the member that shares most buckets; an original
with many edited copies is such a head, so one pass joins them at the cost of a pair
for each copy.  Members that are still in different groups are then compared with each
other in bounded blocks.  So every pair of candidates is either compared on the whole
sets of shingles or already in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.words import WordReader, mix, non_space_bytes, run_hashes, text_slices
from tunestack.operators.graph import connected_components
from tunestack.operators.skew import join_to_keys
from tunestack.session import scratch_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
# Open members of a bucket are compared in blocks of about so many texts and shingles.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 20


class Shingles:
    """Distinct shingles of some texts, ordered by text: hashes, counts and owners.

    A text with fewer words than a shingle is one shingle.
    """

    def __init__(self, reader: WordReader, texts: pa.Array, length: int):
        words = reader.read(texts)
        runs, text = run_hashes(words.hashes, length), words.text
        whole = text[: len(runs)] == text[length - 1:] if len(runs) else np.zeros(0, bool)
        short = np.flatnonzero((words.counts > 0) & (words.counts < length))
        first = np.cumsum(words.counts) - words.counts
        whole_text = [run_hashes(words.hashes[first[t]: first[t] + words.counts[t]], int(words.counts[t])) for t in short]
        owner = np.concatenate([text[: len(runs)][whole], short])
        hashes = np.concatenate([runs[whole], *whole_text])
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        starts = np.flatnonzero(new)
        self.owner, self.hashes = owner[starts], hashes[starts]
        self.counts = np.diff(np.append(starts, len(owner)))


def waits(hashes: np.ndarray, arrival: int) -> np.ndarray:
    """Exponential waiting times, drawn from each shingle's own random sequence."""
    bits = mix(hashes + np.uint64((2 * arrival + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    return -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)


def signatures(shingles: Shingles, n_texts: int, size: int) -> np.ndarray:
    """The shingle that reached each register first, for every text (0: the text has none)."""
    weights = 1.0 + np.log(shingles.counts)
    first = np.full(n_texts * size, np.inf)
    winner = np.zeros(n_texts * size, np.uint64)
    mass = np.bincount(shingles.owner, weights, minlength=n_texts)
    # Most texts have filled their registers by this time; later arrivals wait for the next pass.
    patience = size * (np.log(size) + 2.0) / np.maximum(mass, 1e-9)
    owner, hashes = shingles.owner, shingles.hashes
    time, arrival = waits(hashes, 0) / weights, np.zeros(len(hashes), np.int64)
    while len(owner):
        due = np.flatnonzero(time <= patience[owner])
        bits = mix(mix(hashes[due]) + arrival[due].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        register = owner[due] * size + (bits % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, register, time[due])
        won = first[register] == time[due]
        winner[register[won]] = hashes[due][won]
        arrival[due] += 1
        for k in np.unique(arrival[due]).tolist():
            of = due[arrival[due] == k]
            time[of] += waits(hashes[of], k) / weights[of]
        latest = first.reshape(n_texts, size).max(axis=1)
        going = time < latest[owner]
        owner, hashes, weights, time, arrival = (x[going] for x in (owner, hashes, weights, time, arrival))
        idle = np.isinf(latest) & (np.bincount(owner[time <= patience[owner]], minlength=n_texts) == 0)
        patience = np.where(np.isinf(latest), np.where(idle, 2 * patience, patience), latest)
    return winner.reshape(n_texts, size)


def band_keys(texts: DataFrame, bands: int, rows: int, length: int) -> DataFrame:
    """(key, bands) for (key, text): one hash for each band of the text's signature; none without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(non_space_bytes())
        for batch in batches:
            for row, part in text_slices(batch.column("text")):
                shingles = Shingles(reader, part, length)
                keys = np.zeros((len(part), bands), np.uint64)
                for i, column in enumerate(signatures(shingles, len(part), bands * rows).reshape(len(part), bands, rows).transpose(2, 0, 1)):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(i))
                keys = mix(keys + np.arange(bands, dtype=np.uint64)).astype(np.int64)
                some = np.isin(np.arange(len(part)), shingles.owner)
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").slice(row, len(part)),
                    "bands": pa.array([k.tolist() if s else [] for k, s in zip(keys, some, strict=True)], pa.list_(pa.int64())),
                })

    return texts.mapInArrow(sign, "key binary, bands array<bigint>")


def shingle_sets(texts: DataFrame, length: int) -> DataFrame:
    """(key, shingles) for (key, text): the distinct shingles' hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(non_space_bytes())
        for batch in batches:
            for row, part in text_slices(batch.column("text")):
                shingles = Shingles(reader, part, length)
                offsets = np.searchsorted(shingles.owner, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").slice(row, len(part)),
                    "shingles": pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles.hashes.view(np.int64))),
                })

    return texts.mapInArrow(collect, "key binary, shingles array<bigint>")


def common_shingles(hashes: np.ndarray, owner: np.ndarray, n_texts: int, columns: int = 4096) -> np.ndarray:
    """How many distinct shingles each pair of texts shares."""
    _, number, times = np.unique(hashes, return_inverse=True, return_counts=True)
    several = times > 1
    kept = several[number]
    number, owner = (np.cumsum(several) - 1)[number[kept]], owner[kept]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    common = np.zeros((n_texts, n_texts), np.float32)
    for start in range(0, int(several.sum()), columns):
        low, high = np.searchsorted(number, [start, start + columns])
        holds = np.zeros((n_texts, columns), np.float32)
        holds[owner[low:high], number[low:high] - start] = 1
        common += holds @ holds.T
    return common.astype(np.int64)


def compare_open(members: DataFrame, similarity: float) -> DataFrame:
    """(src, dst): groups that similar members of one bucket join.

    ``members`` has ``band``, ``i`` and ``j`` (the two blocks to compare), ``block``, ``grp``,
    ``bands`` and ``shingles``.  A pair is compared in the first bucket that it shares.
    """

    def compare(table: pa.Table) -> pa.Table:
        n, none = table.num_rows, pa.table({"src": pa.array([], pa.binary()), "dst": pa.array([], pa.binary())})
        bands = pc.list_flatten(table["bands"]).to_numpy().reshape(n, -1)
        _, group = np.unique(np.array([g.hex() for g in table["grp"].to_pylist()]), return_inverse=True)
        block = table["block"].to_numpy()
        sizes = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
        pairs = group[:, None] != group
        if table["i"][0] != table["j"][0]:
            pairs &= block[:, None] != block
        pairs &= np.minimum(sizes[:, None], sizes) >= similarity * np.maximum(sizes[:, None], sizes)
        for k in range(int(np.argmax(bands[0] == table["band"][0].as_py()))):
            pairs &= bands[:, k][:, None] != bands[:, k]
        if not pairs.any():
            return none
        common = common_shingles(pc.list_flatten(table["shingles"]).to_numpy(), np.repeat(np.arange(n), sizes), n)
        alike = pairs & (common >= similarity * (sizes[:, None] + sizes - common))
        # Each text names the first one that it is joined with, so n texts give fewer than n rows.
        first, last = np.arange(n), None
        while last is None or (first != last).any():
            last, first = first, np.minimum(first, np.where(alike, first, n).min(axis=1))
        joined = np.flatnonzero(first != np.arange(n))
        return pa.table({"src": table["grp"].take(pa.array(joined)), "dst": table["grp"].take(pa.array(first[joined]))})

    return members.groupBy("band", "i", "j").applyInArrow(compare, "src binary, dst binary")


def both_ways(links: DataFrame, a: str, b: str) -> DataFrame:
    ways = F.array(F.struct(F.col(a).alias("src"), F.col(b).alias("dst")), F.struct(F.col(b).alias("src"), F.col(a).alias("dst")))
    return links.select(F.inline(ways))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                           bands: int = BANDS, rows: int = ROWS, length: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose sets of ``length``-word shingles are at least ``similarity`` alike.

    Words are separated by ASCII white space.  Groups are transitive.  Returns one
    row per document row: ``id_col``, ``class_id`` (the smallest id in its group)
    and ``class_size`` (rows in the group).

    Equal texts are always one group; so are all NULL and empty texts.  A group
    whose ids are all NULL has a NULL ``class_id``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))
    texts = own.groupBy("key").agg(F.first("text").alias("text"))

    path = scratch_dir(spark, "near-duplicates")
    band_keys(texts, bands, rows, length).write.parquet(f"{path}/bands")
    signed = spark.read.parquet(f"{path}/bands")
    members = signed.select("key", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members.join(shared, "band").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    reach = members.groupBy("key").agg(F.sum("n").alias("reach"))
    members.join(reach, "key").groupBy("band").agg(F.max(F.struct("reach", "key"))["key"].alias("head")).write.parquet(f"{path}/heads")
    others = members.join(spark.read.parquet(f"{path}/heads"), "band").where("key != head")
    others.select(F.least("key", "head").alias("a"), F.greatest("key", "head").alias("b")).distinct().write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    shingle_sets(texts.join(involved, "key", "left_semi"), length).write.parquet(f"{path}/shingles")
    sets = spark.read.parquet(f"{path}/shingles")
    common = F.size(F.array_intersect("x", "y"))
    links = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b").where(
        common >= similarity * (F.size("x") + F.size("y") - common))
    both_ways(links, "a", "b").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    groups = connected_components(links.select(F.col("src").alias("id")), links).select(F.col("id").alias("key"), F.col("component"))

    # What the heads left open: members of one bucket in different groups.
    sizes = sets.select("key", F.size("shingles").alias("size"))
    rest = others.join(groups, "key", "left").join(sizes, "key").select("band", "key", "size", F.coalesce("component", "key").alias("grp"))
    rest.write.parquet(f"{path}/rest")
    rest = spark.read.parquet(f"{path}/rest")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    still = rest.groupBy("band").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), blocks.alias("blocks")).where("low < high")
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    rest = rest.join(still.select("band", "blocks"), "band").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = rest.select("band", "key", "grp", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    compare_open(rest.join(signed, "key").join(sets, "key"), similarity).distinct().write.parquet(f"{path}/joins")
    joins = both_ways(spark.read.parquet(f"{path}/joins"), "src", "dst")
    merged = connected_components(joins.select(F.col("src").alias("id")), joins).select(F.col("id").alias("grp"), F.col("component").alias("merged"))

    # Copies of one text are counted before their groups are; hot texts and groups meet theirs without a shuffle.
    own = own.select("id", "key").checkpoint()
    keys = own.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    keys = keys.join(groups, "key", "left").withColumn("grp", F.coalesce("component", "key")).join(merged, "grp", "left")
    keys = keys.select("key", "first", "n", F.coalesce("merged", "grp").alias("group")).checkpoint()
    sizes = keys.groupBy("group").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    classes = join_to_keys(keys, sizes, "group").select("key", "class_id", "class_size").checkpoint()
    return join_to_keys(own, classes, "key").select(F.col("id").alias(id_col), "class_id", "class_size")
