"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes (spark, docs, root), where ``root`` holds the tables ``labels`` and
``benchmark``, and works on all documents that the stage before it kept.  ``run``
writes every stage's result as Parquet in the shared scratch folder, so a lost
executor or a restarted stage never repeats the stages before it.  All stages but the last
return the columns of their input, whatever their names; an empty table passes as one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.co_training import classify_quality
from tunestack.llm.contamination import contamination_report
from tunestack.llm.line_chunks import document_key, remove_repeated_chunks
from tunestack.llm.near_duplicates import near_duplicate_classes
from tunestack.llm.queries import VOCABULARY, table
from tunestack.llm.subwords import encode_texts, read_definition
from tunestack.session import scratch_dir


def keyed(docs: DataFrame) -> DataFrame:
    """(key, id, text, doc): every row whole beside a key that rows share only if they repeat id and text."""
    key = document_key("doc_id", "text")
    return docs.select(key, F.struct(F.col("doc_id").alias("id"), key).alias("id"), "text", F.struct(*docs.columns).alias("doc"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; NULL and empty texts are judged like any other."""
    return classify_quality(docs, table(spark, root, "labels")).where("kept").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without runs of lines that stand earlier in the corpus; ``n_chars`` follows the text.

    NULL and empty texts stay as they are; rows that repeat id and text lose the same lines.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return remove_repeated_chunks(docs).select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id.

    All NULL and empty texts are one group, so one of them stays.  Of rows that repeat id and text one stays.
    """
    rows = keyed(docs)
    first = near_duplicate_classes(rows, id_col="id").select("class_id.key").distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold less than 5% of benchmark passages; NULL and empty texts hold none."""
    rows = keyed(docs).select("key", "text", "doc")
    found = contamination_report(rows, table(spark, root, "benchmark"), id_col="key").where("contaminated").select("key")
    return rows.join(found, "key", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, ready for training, and the text they decode to."""
    return encode_texts(docs, read_definition(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("subword encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs, path = table(spark, root, "documents"), scratch_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
