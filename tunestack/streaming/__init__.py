"""Structured Streaming jobs over folders that receive landed response files.

Every job reads its landed table as a file stream (files are taken in the
order they arrive, which is landing order) and folds each micro-batch into
the warehouse in ``foreachBatch`` with the same operators as the batch jobs.
A micro-batch commits with its source: an identity kept in the stream's
checkpoint and the batch's number.  A batch retried after a failure is therefore
written once, and a new checkpoint starts anew.  The checkpoint also records
which files were read, so a stopped stream resumes where it stopped.  No
watermark is used: the warehouse itself is the state, so nothing is ever
expired for lateness.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunestack import schemas
from tunestack.session import FILE_PARTS, file_parts, parts_to_parse


def landed_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one landed table with its explicit schema."""
    reader = spark.readStream.schema(schemas.LANDED[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_available(df: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop."""
    spark = df.sparkSession
    usual = spark.conf.get(FILE_PARTS, None)

    def fold(batch: DataFrame, batch_id: int) -> None:
        # The batch's own files are dealt out by now; more parts elsewhere would only mean more small files.
        with file_parts(spark, usual):
            handler(batch, batch_id)

    with file_parts(spark, parts_to_parse(spark)):
        query = (
            df.writeStream.queryName(name)
            .foreachBatch(fold)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return query


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """A name for the stream that owns ``checkpoint``, made on its first start."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/identity")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder) and (names := [s.getPath().getName() for s in fs.listStatus(folder)]):
        return min(names)
    name = uuid.uuid4().hex
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, name), True).close()
    return name


def batch_source(stream: str, identity: str, batch_id: int) -> str:
    return f"{stream}-{identity}-{batch_id}"
