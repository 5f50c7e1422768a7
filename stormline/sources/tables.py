"""Reading the weather tables with declared schemas.

A table is a Parquet file or folder named ``<name>.parquet`` under a tables
folder.  Readers never infer schemas: the declared schema makes Spark prune
columns at the scan and fill columns missing from older files with NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.cleaning import nan_to_null
from stormline.schema import ARCHIVE_SCHEMA, DAILY_SCHEMA, MEASUREMENTS, STATION, TABLE_SCHEMAS, TIME
from stormline.session import row_by_row, stored_once


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema; landed responses, whose rows are long, one by one."""
    if name == "payloads":
        spark = row_by_row(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly archive exactly as stored: repeats, NaN and undated rows included."""
    return read_table(spark, tables_dir, "hourly_weather")


def readings(archive: DataFrame) -> DataFrame:
    """Distinct dated readings with NaN turned into NULL.

    This is the input of every analysis: an undated row has no place in a
    series, a repeated row must count once, and NaN means missing.  Rows are
    first dealt by station and day.  Few are repeated, so looking for repeats
    before that would fill a task's memory and save little, and daily figures
    shrink to one row a day where the readings lie.
    """
    cleaned = nan_to_null(archive, MEASUREMENTS).where(F.col(TIME).isNotNull())
    return cleaned.withColumn("_day", F.to_date(TIME)).repartition(STATION, "_day").dropDuplicates().drop("_day")


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dated readings of the archive.

    De-duplication compares whole rows, so it reads every column and
    shuffles the whole archive: two rows that differ in any measurement are
    two readings, even where a job then only looks at temperature.  Nearly
    every analysis starts here, so the distinct readings are stored once per
    session and archive state (sorted by time within files, so time filters
    skip row groups) and shared by the jobs that follow.
    """
    path = table_path(tables_dir, "hourly_weather")

    def build() -> DataFrame:
        return readings(read_archive(spark, tables_dir)).sortWithinPartitions(STATION, TIME)

    return stored_once(spark, "readings", [path], build, ARCHIVE_SCHEMA)


def station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct station ids of the catalogue."""
    return read_table(spark, tables_dir, "stations").select(STATION).dropDuplicates()


def read_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-free daily summary of the archive, stored once per session and archive state.

    Normals, anomalies, heatwaves, features and both forecasters start from
    it; it is about a twenty-fourth of the readings and is read back with
    column pruning.
    """
    from stormline.operators.daily import summarize_days

    path = table_path(tables_dir, "hourly_weather")
    return stored_once(
        spark, "daily", [path], lambda: summarize_days(read_readings(spark, tables_dir)), DAILY_SCHEMA
    )
