"""Jobs on extreme weather and faulty sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormline.operators import extremes
from stormline.sources.tables import read_readings, read_table


def rainfall_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year, the most rain within 1, 6, 24 and 72 hours, to prepare for floods."""
    return extremes.rainfall_extremes(read_readings(spark, tables_dir))


def winter_snow_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commune and winter, when and on how many days it snowed, to plan snow clearing."""
    return extremes.winter_snow(read_readings(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def screen_sensor_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures that can only be sensor faults, to check before normals and forecasts use them."""
    return extremes.sensor_faults(read_readings(spark, tables_dir))
