"""Statistics jobs: correlations, seasonal distributions and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.calendar import meteorological_season
from stormline.operators import correlation, distribution
from stormline.schema import MEASUREMENTS, STATION, TIME
from stormline.sources.tables import read_readings

# The seven variables of the correlation heat map, in display order.
CORE_VARIABLES = [
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "wind_speed_10m",
    "surface_pressure",
    "cloud_cover",
    "precipitation",
]


def complete_rows(readings: DataFrame) -> DataFrame:
    """Readings with every measurement present."""
    return readings.dropna(subset=MEASUREMENTS)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, pairwise-complete Pearson r between all eleven measurements."""
    return correlation.correlation_matrix(read_readings(spark, tables_dir))


def core_correlation_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the strict lower triangle of the seven-variable correlation matrix."""
    return correlation.lower_triangle(read_readings(spark, tables_dir), CORE_VARIABLES)


def lagged_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, each measurement 1 and 24 readings later against the current temperature."""
    return correlation.lead_correlation(read_readings(spark, tables_dir), "temperature_2m", (1, 24))


def pressure_temperature_ccf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, cross-correlation of pressure against temperature for lags 0 to 96 on complete rows."""
    complete = complete_rows(read_readings(spark, tables_dir))
    return correlation.cross_correlation(complete, "surface_pressure", "temperature_2m", 96)


def temperature_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, which measurements run ahead of temperature and which follow it, over 48 readings either way."""
    complete = complete_rows(read_readings(spark, tables_dir))
    return correlation.lead_lag(complete, [m for m in MEASUREMENTS if m != "temperature_2m"], "temperature_2m", 48)


def seasonal_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of temperature per station and meteorological season, on complete rows."""
    complete = complete_rows(read_readings(spark, tables_dir)).withColumn("season", meteorological_season(TIME))
    box = distribution.box_statistics(complete, [STATION, "season"], "temperature_2m")
    return box.select(STATION, "season", "n", "min", "q1", "median", "q3", "max", "whisker_low", "whisker_high")


def seasonal_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of temperature on 100 points per station and season, on complete rows."""
    complete = complete_rows(read_readings(spark, tables_dir)).withColumn("season", meteorological_season(TIME))
    return distribution.gaussian_kde(complete, [STATION, "season"], "temperature_2m", 100)


def approx_hourly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median temperature per station and hour, in bounded memory."""
    readings = read_readings(spark, tables_dir).withColumn("heure", F.hour(TIME).cast("int"))
    med = distribution.hourly_approx_median(readings, "temperature_2m", "heure")
    return med.select(STATION, "heure", F.col("n_values").cast("long"), "median_approx")


def approx_seasonal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature deciles per station and meteorological season, over all readings."""
    readings = read_readings(spark, tables_dir).withColumn("season", meteorological_season(TIME))
    probs = [round(0.1 * k, 1) for k in range(1, 10)]
    q = distribution.approx_quantiles(readings, [STATION, "season"], "temperature_2m", probs)
    return q.select(STATION, "season", F.col("p").cast("double"), "value")
