"""Streaming chart history: each micro-batch of pages advances fact_top_50.

A micro-batch goes through the same store as the batch job
(:mod:`tunestack.plans.chart_store`), so a stream continues a warehouse that was
loaded in batch, and writes only the slices of the listeners it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.plans.chart_store import fold_pages, read_history
from tunestack.plans.pipelines import QUARANTINE, _conform
from tunestack.sources import landed
from tunestack.sources.warehouse import Warehouse, new_id
from tunestack.streaming import batch_source, landed_stream, run_available, stream_identity


def fold_page_batch(wh: Warehouse, raw: DataFrame, source: str, reentry: str = "drop") -> None:
    """Fold one batch of landed pages into fact_top_50, once for each ``source``; malformed ones go to quarantine."""
    if wh.committed_as(source):
        return
    commit_id = new_id()
    have_bad = wh.read_batches("quarantine", QUARANTINE).select("table", "response_id")
    bad = landed.with_entries(raw, "chart_pages").where(F.col("malformed")).select(
        F.lit("chart_pages").alias("table"), "response_id", "listener_id", "fetched_at", "reason", "payload"
    ).distinct()
    wh.write_batch("quarantine", _conform(bad.join(have_bad, ["table", "response_id"], "left_anti"), QUARANTINE), commit_id)
    fold_pages(wh, raw, commit_id, reentry)
    wh.commit(commit_id, source)


def stream_charts(spark: SparkSession, source_dir: str, warehouse: str, checkpoint: str,
                  files_per_batch: int | None = None, reentry: str = "drop") -> DataFrame:
    """Run the chart stream over every file now in ``source_dir``; returns the history."""
    wh = Warehouse(spark, warehouse)

    identity = stream_identity(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_page_batch(wh, batch, batch_source("charts", identity, batch_id), reentry)

    run_available(landed_stream(spark, source_dir, "chart_pages", files_per_batch), handle, checkpoint, "stream_charts")
    return read_history(wh)
