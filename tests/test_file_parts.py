"""Files whose rows take long to parse are read in more parts than there are cores."""

from __future__ import annotations

from builders import at, poll, write_landing
from tunestack.session import FILE_PARTS, file_parts
from tunestack.streaming import landed_stream, run_available


def test_a_stream_shares_one_file_among_many_tasks(spark, tmp_path):
    # Made-up polls without plays.
    root = write_landing(spark, tmp_path / "landing", play_polls=[poll(i, i, at(1), []) for i in range(200)])
    folder, cores, seen = f"{root}/play_polls.parquet", spark.sparkContext.defaultParallelism, []

    def handle(batch, _):
        seen.append((batch.rdd.getNumPartitions(), spark.read.parquet(folder).rdd.getNumPartitions(), batch.count()))

    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        run_available(landed_stream(spark, folder, "play_polls"), handle, str(tmp_path / "checkpoint"), "parts")
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    [(parts, parts_elsewhere, rows)] = seen
    assert parts >= 3 * cores and parts_elsewhere < 3 * cores and rows == 200
    assert spark.conf.get(FILE_PARTS, None) is None


def test_file_parts_puts_the_setting_back(spark):
    with file_parts(spark, "5"):
        with file_parts(spark, None):
            assert spark.conf.get(FILE_PARTS, None) is None
        assert spark.conf.get(FILE_PARTS) == "5"
    assert spark.conf.get(FILE_PARTS, None) is None
