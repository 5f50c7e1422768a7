"""Daily jobs: summary, coverage, normals, anomalies and heatwaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.operators import daily as ops
from stormline.operators.features import build_features
from stormline.operators.windows import chronological_split, rolling_mean
from stormline.schema import DAILY_COLUMNS, MEASUREMENTS, STATION, TIME
from stormline.sources.tables import read_archive, read_daily, read_readings, read_table


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly readings rolled up to one row per station and calendar day, gaps included."""
    daily = read_daily(spark, tables_dir)
    return daily.select(STATION, TIME, *DAILY_COLUMNS)


def daily_means_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean of every measurement and a 30-day trailing mean of temperature."""
    means = ops.daily_means(read_readings(spark, tables_dir))
    return means.select(
        STATION, TIME, *MEASUREMENTS, rolling_mean("temperature_2m", 30).alias("temperature_2m_rolling30")
    )


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span of each station's daily table and how many of its days hold readings."""
    return ops.coverage(read_archive(spark, tables_dir).where(F.col(TIME).isNotNull()))


def climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily maximum per station and calendar day of the year, over all years."""
    return ops.climate_normals(read_daily(spark, tables_dir))


def daily_anomaly_heatwave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: departure from the normal and the running heatwave streak."""
    return ops.anomaly_heatwave(read_daily(spark, tables_dir))


def heatwave_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's runs of consecutive hot days and nights, with length and peaks."""
    streaks = ops.with_heatwave(read_daily(spark, tables_dir))
    return ops.heatwave_episodes(streaks).select(
        STATION, "start_date", "end_date", "n_days", "max_temp_max", "max_temp_min"
    )


def future_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 days after each station's last observed day."""
    return ops.future_calendar(read_archive(spark, tables_dir).where(F.col(TIME).isNotNull()), 100)


def fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests that would complete the archive: per station, each run of days without readings."""
    archive = read_archive(spark, tables_dir).where(F.col(TIME).isNotNull())
    days = archive.select(STATION, F.to_date(TIME).alias("day")).dropDuplicates()
    return ops.missing_periods(days, read_table(spark, tables_dir, "stations")).select(
        STATION, "latitude", "longitude", "timezone", "start_date", "end_date", "n_days"
    )


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's training table per station and day, with tomorrow's maximum as target."""
    return build_features(read_daily(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronological split of each station's feature rows: earliest 80% train, rest test."""
    features = build_features(read_daily(spark, tables_dir))
    return chronological_split(features.select(STATION, TIME)).select(STATION, TIME, "split")


def station_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commune and station: the size of the commune's network, coverage and the latest heatwave episode."""
    stations = read_table(spark, tables_dir, "stations").select("commune", STATION)
    networks = stations.groupBy(F.col("commune").alias("_c")).agg(F.count(F.lit(1)).alias("n_stations"))
    latest = F.max_by(F.struct("start_date", "end_date", "n_days", "max_temp_max"), "start_date").alias("e")
    episodes = heatwave_episodes(spark, tables_dir).groupBy(STATION).agg(latest)
    joined = (
        stations.join(networks, F.col("commune").eqNullSafe(F.col("_c")))
        .join(daily_coverage(spark, tables_dir), STATION, "left")
        .join(episodes, STATION, "left")
    )
    return joined.select(
        "commune",
        STATION,
        "n_stations",
        "first_day",
        "last_day",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_days", "n_days_with_readings")],
        F.col("e.start_date").alias("episode_start"),
        F.col("e.end_date").alias("episode_end"),
        F.col("e.n_days").cast("int").alias("episode_days"),
        F.col("e.max_temp_max").alias("episode_temp_max"),
    )
