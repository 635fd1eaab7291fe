"""The corpus operators over a folder of landed tables, with production parameters.

Every function takes (spark, root) and returns one row per document of
``documents`` unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.co_training import classify_quality
from tunestack.llm.contamination import contamination_report
from tunestack.llm.fingerprints import fingerprint_groups
from tunestack.llm.line_chunks import remove_repeated_chunks
from tunestack.llm.near_duplicates import near_duplicate_classes
from tunestack.llm.passages import remove_repeated_passages
from tunestack.llm.personal_data import find_personal_data, train_tagger
from tunestack.llm.rules import judge
from tunestack.llm.secrets import find_secrets
from tunestack.llm.subwords import encode_texts, read_definition
from tunestack.llm.toxicity import learn_lexicon, score_toxicity

VOCABULARY = "word_bpe_49k.json"
# How many places the words of a benchmark passage may have moved in a near match.
NEAR_PLACES = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which; over 5% is contaminated.

    ``near_items`` also names items whose passages stand there with words added or moved.
    """
    out = contamination_report(table(spark, root, "documents"), table(spark, root, "benchmark"), slack=NEAR_PLACES)
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                      digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated",
                      F.size("near_items").cast("bigint").alias("n_near_items"), F.array_join("near_items", ",").alias("near_items"))


def repeated_line_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the runs of lines that stand earlier in the corpus."""
    return remove_repeated_chunks(table(spark, root, "documents")).select("doc.doc_id", "n_lines", "n_removed", "text")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document, counted by kind, and all its spans."""
    docs = table(spark, root, "documents")
    out = find_personal_data(docs, train_tagger(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    order = F.array(*[F.lit(k) for k in ("email", "ip", "card", "phone")])
    every = F.transform(F.sort_array(F.transform(F.concat("base", "added"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return out.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                      digest(listed("base")).alias("base_sha256"), listed(every).alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    return near_duplicate_classes(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of the rest."""
    out = remove_repeated_passages(table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", digest(F.col("kept")).alias("kept_sha256"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The measures of each document, and whether it passes the quality rules."""
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(table(spark, root, "documents")).select("doc.doc_id", *[f"m.{c}" for c in base], "base_failed", "kept", "failed")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of each document; a quarter of the labels, by id, is held out of training."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    lexicon = learn_lexicon(docs, table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, lexicon).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def subword_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    ``vocabulary`` is a tokenizer definition, by default one in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    out = encode_texts(table(spark, root, "documents"), read_definition(path))
    return out.select("doc_id", "n_tokens", digest(F.col("ids")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """One row per possible credential: where it stands, a digest of it, and whether it is one."""
    out = find_secrets(table(spark, root, "documents"))
    return out.select("doc_id", "word_no", F.length("value").alias("length"), digest(F.col("value")).alias("value_sha256"), "score", "secret")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document by its content, by its metadata and by both."""
    out = classify_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return out.select("doc.doc_id", "content", "metadata", "score", "kept")


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and the group that steps of at most two differing bits link it to."""
    return fingerprint_groups(table(spark, root, "documents"))
