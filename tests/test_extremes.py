"""Heavy rain, snow and sensor faults on small made-up readings."""

import datetime as dt

from pyspark.sql import functions as F

from stormline.operators import extremes
from stormline.sources.tables import readings as distinct_readings


def _readings(spark, rows):
    columns = "station_id string, d string, temperature_2m double, rain double, precipitation double, weather_code double"
    return spark.createDataFrame(rows, columns).withColumn("date", F.to_timestamp_ntz("d")).drop("d")


def test_extremes_by_hand(spark):
    rows = [("S", f"2023-01-01 {hour:02}:00:00", t, rain, 1.0, None) for hour, (t, rain) in enumerate([(10, 1), (11, 0), (40, 2), (12, 4), (11, None)])]
    # Two readings of one hour count as their mean, and a span reaches back into the year before.
    rows += [("S", "2022-12-31 23:00:00", None, 3.0, 3.0, 71.0), ("S", "2022-12-31 23:30:00", None, 5.0, 5.0, None)]
    readings = _readings(spark, [(a, b, *(None if x is None else float(x) for x in rest)) for a, b, *rest in rows])
    assert [tuple(r)[2:] for r in extremes.sensor_faults(readings).collect()] == [(40.0, 11.0)]
    rain = {(r.year, r.hours): (r.max_rain, r.last_hour, r.n_hours) for r in extremes.rainfall_extremes(readings).collect()}
    assert rain[2023, 1] == (4.0, dt.datetime(2023, 1, 1, 3), 4)
    assert rain[2023, 6] == (11.0, dt.datetime(2023, 1, 1, 3), 4)
    assert rain[2022, 72] == (4.0, dt.datetime(2022, 12, 31, 23), 1)
    stations = spark.createDataFrame([("S", "Ville"), ("T", None)], "station_id string, commune string")
    snow = extremes.winter_snow(readings, stations).collect()
    assert [tuple(r) for r in snow] == [("Ville", 2022, 2, 2, dt.date(2022, 12, 31), dt.date(2023, 1, 1), 2)]


def _hourly(spark, n):
    """Made-up hourly readings of one station; the first hour of a week reports an impossible temperature."""
    hour = F.col("id").cast("int")
    return spark.range(n).select(
        F.lit("S").alias("station_id"),
        (F.lit("2023-01-04 21:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)).alias("date"),
        F.when((hour - 3) % 168 == 0, 50.0).otherwise(10.0).alias("temperature_2m"),
    )


def test_one_station_is_screened_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = extremes.sensor_faults(_hourly(spark, 168 * 20)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.date for r in found) == [dt.datetime(2023, 1, 5) + dt.timedelta(weeks=i) for i in range(20)]
    assert {(r.temperature_2m, r.expected) for r in found} == {(50.0, 10.0)}
    assert len({r.task for r in found}) > 1


def test_readings_of_a_day_lie_together(spark):
    measured = ["apparent_temperature", "weather_code", "wind_speed_10m", "rain", "precipitation", "relative_humidity_2m"]
    measured += ["cloud_cover", "surface_pressure", "dew_point_2m", "shortwave_radiation"]
    archive = _hourly(spark, 24 * 30).withColumns({m: F.lit(1.0) for m in measured})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = distinct_readings(archive.union(archive)).select(F.to_date("date").alias("day"), F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(placed) == 24 * 30
    assert len({(r.day, r.task) for r in placed}) == len({r.day for r in placed})
    assert len({r.task for r in placed}) > 1
