"""Exploration jobs: profiles, seasonal means, calendar features, slices and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.cleaning import nan_to_null
from stormline.operators import audit, profiles
from stormline.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, MEASUREMENTS, STATION, TIME
from stormline.operators.select import number_in_time_order, trailing_period
from stormline.sources.ingest import replace_table, stored_table
from stormline.sources.tables import read_archive, read_readings, read_table
from stormline.sources.tables import readings as readings_of


def hourly_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average day per station: mean temperature, humidity and wind for each hour."""
    prof = profiles.hourly_profile(read_readings(spark, tables_dir))
    return prof.select(STATION, F.col("heure").cast("int"), "temp", "humidite", "vent")


def hourly_profile_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly profile with each variable rescaled to 0-1 within the station."""
    prof = hourly_profile_report(spark, tables_dir)
    scaled = profiles.min_max_scale(prof, ["temp", "humidite", "vent"])
    return scaled.select(STATION, "heure", "temp_norm", "humidite_norm", "vent_norm")


def temperature_mean_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: count, mean and exact median temperature."""
    stats = profiles.mean_median(read_readings(spark, tables_dir), "temperature_2m", [STATION])
    return stats.select(STATION, "n_values", "mean", "median")


def hourly_mean_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and hour: mean and exact median temperature and their gap."""
    stats = profiles.mean_median(
        read_readings(spark, tables_dir), "temperature_2m", [STATION, F.hour(TIME).cast("int").alias("heure")]
    )
    return stats.select(STATION, "heure", "mean", "median", (F.col("mean") - F.col("median")).alias("ecart"))


def yearly_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per station and hour for every second year of its record."""
    prof = profiles.yearly_hourly_profile(read_readings(spark, tables_dir))
    return prof.select(STATION, F.col("annee").cast("int"), F.col("heure").cast("int"), "temperature_2m")


def seasonal_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per station, astronomical season and season year."""
    means = profiles.seasonal_means(read_readings(spark, tables_dir))
    return means.select(STATION, F.col("season_year").cast("int"), "season", "moyenne_temperature_saison", "n_readings")


def enrich_season_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row as stored, plus the mean temperature of its station and season."""
    means = profiles.seasonal_means(read_readings(spark, tables_dir))
    return profiles.enrich_with_season_mean(read_archive(spark, tables_dir), means)


def hourly_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar and cyclical time features for every station and reading time."""
    return profiles.hourly_calendar_features(read_readings(spark, tables_dir))


def time_slice(readings: DataFrame, start, end) -> DataFrame:
    """Readings with ``start <= date <= end``; the filter reaches the Parquet scan."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return readings.where(F.col(TIME).between(lo, hi))


def hourly_time_slice(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-01-01 00:00:00",
    end: str = "2026-01-07 23:00:00",
) -> DataFrame:
    """Readings of every station within a time range, both ends included."""
    return readings_of(time_slice(read_archive(spark, tables_dir), start, end)).select(*ARCHIVE_COLUMNS)


def ten_year_window(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-31", days: int = 3650) -> DataFrame:
    """Readings whose calendar day lies from ``as_of - days`` to ``as_of``, both included."""
    return readings_of(trailing_period(read_archive(spark, tables_dir), as_of, days)).select(*ARCHIVE_COLUMNS)


def archive_in_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row with its place in its station's history, undated rows last."""
    archive = nan_to_null(read_archive(spark, tables_dir), MEASUREMENTS)
    return number_in_time_order(archive, ties=MEASUREMENTS).select(*ARCHIVE_COLUMNS, "position")


def rewrite_with_season_mean(spark: SparkSession, archive_path: str, staging_path: str) -> None:
    """Replace the archive table at ``archive_path`` with its rows plus the seasonal mean column.

    A rerun recomputes the column from the stored readings and yields the
    same table.
    """
    archive = stored_table(spark, archive_path, ARCHIVE_SCHEMA)
    means = profiles.seasonal_means(readings_of(archive))
    replace_table(profiles.enrich_with_season_mean(archive, means), archive_path, staging_path)


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per archive column over all stored rows."""
    return audit.null_counts(read_archive(spark, tables_dir))


def archive_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: the archive defects later jobs must cope with."""
    return audit.quality_report(read_archive(spark, tables_dir), read_table(spark, tables_dir, "stations"))
