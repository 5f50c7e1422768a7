"""Streaming jobs run until they have consumed what has landed, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormline.schema import ARCHIVE_SCHEMA
from stormline.session import work_dir
from stormline.sources import versions
from stormline.sources.tables import table_path
from stormline.streaming import ingest as stream_ingest
from stormline.streaming import summaries


def streaming_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary kept current by a stream over the archive's files."""
    return summaries.streaming_daily_summary_job(
        spark, table_path(tables_dir, "hourly_weather"), work_dir(spark, "streaming_daily_summary")
    )


def streaming_heatwave_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily heatwave flag and running streak kept current by a stream over the archive's files."""
    return summaries.streaming_heatwave_job(
        spark, table_path(tables_dir, "hourly_weather"), work_dir(spark, "streaming_heatwave_state")
    )


def streaming_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly profile kept current by a stream over the archive's files."""
    return summaries.streaming_hourly_profile_job(
        spark, table_path(tables_dir, "hourly_weather"), work_dir(spark, "streaming_hourly_profile")
    )


def streaming_ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a continuous load of the landed responses adds to the archive.

    The archive's files are taken over by a versioned table, which the stream then extends.
    """
    run = work_dir(spark, "streaming_ingest_payloads")
    versions.create(spark, f"{run}/archive", ARCHIVE_SCHEMA, adopt=table_path(tables_dir, "hourly_weather"))
    return stream_ingest.streaming_ingest_job(spark, table_path(tables_dir, "payloads"), f"{run}/archive", run)
