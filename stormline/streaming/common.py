"""Stream sources and an idempotent changelog sink.

Every ``start_*`` function takes a ``trigger``: by default the stream
consumes what has landed and stops (``availableNow``); pass for example
``{"processingTime": "1 minute"}`` to keep it running.

Sinks use ``foreachBatch`` and write each micro-batch to its own folder
``<table>/batch_id=<n>`` in overwrite mode: when a batch is replayed after a
failure (the checkpoint records offsets before the batch runs), it rewrites
the same folder, so the table never holds a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormline.session import is_folder


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files with a declared schema.

    ``path`` may be a folder that files land in, or a single file; a single
    file is watched through its folder with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def changelog_writer(table_path: str):
    """A ``foreachBatch`` function appending each batch's rows under ``batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Every change written so far, with its ``batch_id`` (from the folder names)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).option("basePath", table_path).parquet(f"{table_path}/batch_id=*")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent version of each key (highest batch)."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to consume what was available, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = ["changelog_writer", "latest_per_key", "read_changelog", "read_stream", "run_until_caught_up"]
