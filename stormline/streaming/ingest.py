"""Continuous load of landed responses into a versioned archive.

Responses arrive as Parquet files, in any order, and are read as a stream with
a declared schema.  Each micro-batch writes its invalid responses to
``quarantine/batch_id=<n>`` with their reason and merges the valid ones into
the archive table: rows stored before the stream's first start never change,
and of the others the earliest fetch counts, also when it arrives late.

The archive changes in whole versions and merging a batch again changes
nothing.  So a stop at any point followed by a restart loses and repeats no
row, and only keys of the batch's own years are read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.schema import PAYLOADS_SCHEMA
from stormline.session import row_by_row
from stormline.sources.loads import loaded_rows, merge_responses
from stormline.sources.payloads import check_payloads
from stormline.streaming.common import read_stream, run_until_caught_up


def payload_batch_writer(table: str, run_dir: str, load: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = check_payloads(batch).where(~F.col("valid")).withColumn(
            "reason", F.when(F.col("expected").isNull(), "bad_window").otherwise("length_mismatch")
        )
        bad.drop("valid").write.mode("overwrite").parquet(f"{run_dir}/quarantine/batch_id={batch_id}")
        merge_responses(batch, table, load)

    return handle


def start_payload_stream(
    spark: SparkSession,
    source: str,
    table: str,
    run_dir: str,
    load: str = "payload-stream",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Start or resume the load ``load`` into the versioned archive at ``table``, which must exist.

    ``run_dir`` keeps the stream's progress and its quarantine.
    """
    stream = read_stream(row_by_row(spark), source, PAYLOADS_SCHEMA, max_files_per_trigger)
    return (
        stream.writeStream.option("checkpointLocation", f"{run_dir}/checkpoint")
        .foreachBatch(payload_batch_writer(table, run_dir, load))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def streaming_ingest_job(spark: SparkSession, source: str, table: str, run_dir: str) -> DataFrame:
    """Consume what has landed and return the rows that the stream has added to the archive."""
    run_until_caught_up(start_payload_stream(spark, source, table, run_dir))
    return loaded_rows(spark, table, "payload-stream")
