"""The corpus pipeline: every stage's decisions take effect, and clean documents stay."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline

cloudpickle.register_pickle_by_value(corpus_pipeline)


def test_stages_pass_documents_on(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns, name
        assert 0.7 * before < docs.count() <= before, name
        before = docs.count()
    assert corpus_pipeline.run(spark, sf0001).count() == before


def test_odd_rows_pass_every_stage(spark, odd_docs, sf0001):
    docs = odd_docs.withColumns({c: F.lit("theirs") for c in ("doc", "_key", "runs", "n", "n_removed")})
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns
    assert 0 < docs.count() <= odd_docs.count()
    assert docs.where("doc = 'theirs' and runs = 'theirs' and n_chars <=> length(text)").count() == docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == docs.count()


def test_an_empty_table_passes_every_stage(spark, no_docs, sf0001):
    docs = no_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001).checkpoint()
    assert docs.count() == 0
