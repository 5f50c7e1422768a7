"""Edge cases of the scalar functions, windows and helpers on small made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stormline.functions.calendar import astronomical_season, meteorological_season, season_year
from stormline.functions.weather import heatwave_flag, round_report
from stormline.operators import correlation, daily, select
from stormline.plans import explore
from stormline.schema import ARCHIVE_SCHEMA

ROOT = os.environ["TEST_DATA_DIR"]


def series(spark, values, col="v"):
    rows = [("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"station_id string, date date, {col} double")


def test_streak_counts_runs(spark):
    rows = [1, 1, 0, 1, 1, 1, 0]
    df = spark.createDataFrame(
        [("S", dt.date(2024, 7, 1) + dt.timedelta(days=i), 35.0 if f else 20.0, 20.0) for i, f in enumerate(rows)],
        "station_id string, date date, temp_max double, temp_min double",
    )
    got = [r.jours_canicule_consecutifs for r in daily.with_heatwave(df).orderBy("date").collect()]
    assert got == [1, 2, 0, 1, 2, 3, 0]


def test_heatwave_flag_is_strict(spark):
    df = spark.createDataFrame([(33.0, 19.0), (34.0, 18.0), (34.0, 19.0), (None, 19.0)], "a double, b double")
    assert [r.f for r in df.select(heatwave_flag("a", "b").alias("f")).collect()] == [0, 0, 1, 0]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (2.45,), (-0.25,)], "x double")
    assert [r.y for r in df.select(round_report("x").alias("y")).collect()] == [0.2, 0.4, 2.4, -0.2]


def test_seasons(spark):
    days = ["03-19", "03-20", "06-20", "06-21", "09-21", "09-22", "12-20", "12-21"]
    df = spark.createDataFrame([(f"2023-{d} 12:00:00",) for d in days], "t string").select(
        F.to_timestamp_ntz("t").alias("t")
    )
    got = df.select(astronomical_season("t").alias("s"), season_year("t").alias("y"), meteorological_season("t").alias("m")).collect()
    assert [r.s for r in got] == ["Hiver", "Printemps", "Printemps", "Été", "Été", "Automne", "Automne", "Hiver"]
    assert [r.y for r in got] == [2023] * 7 + [2024]
    assert [r.m for r in got] == [2, 2, 3, 3, 4, 4, 1, 1]


def test_calendar_fill_keeps_gaps(spark):
    rows = [("S", "2024-01-01 05:00:00", 3.0, 1.0), ("S", "2024-01-03 05:00:00", 5.0, None)]
    readings = spark.createDataFrame(rows, "station_id string, t string, temperature_2m double, rain double").select(
        "station_id", F.to_timestamp_ntz("t").alias("date"), "temperature_2m", "rain"
    )
    got = daily.summarize_days(readings).orderBy("date").collect()
    assert [(r.date.day, r.temp_mean, r.rain_sum) for r in got] == [(1, 3.0, 1.0), (2, None, 0.0), (3, 5.0, 0.0)]


def test_correlation_example_and_constant(spark):
    df = spark.createDataFrame(
        [("S", 1.0, 2.0, 5.0), ("S", 2.0, 1.0, 5.0), ("S", None, 9.0, 5.0), ("S", 4.0, 5.0, 5.0), ("S", 7.0, None, 5.0)],
        "station_id string, a double, b double, c double",
    )
    got = {(r.col_a, r.col_b): r for r in correlation.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(got[("a", "b")].corr - 0.838628) < 1e-6 and got[("a", "b")].n_pairs == 3
    assert got[("b", "a")].corr == got[("a", "b")].corr
    assert got[("a", "c")].corr is None and got[("c", "c")].corr is None
    assert got[("a", "a")].corr == 1.0


def test_cross_correlation_example(spark):
    # x = pressure, y = temperature; all other measurements present so rows are complete
    base = dict.fromkeys(["apparent_temperature", "weather_code", "wind_speed_10m", "rain", "precipitation",
                          "relative_humidity_2m", "cloud_cover", "dew_point_2m", "shortwave_radiation"], 1.0)
    rows = []
    for i, (x, y) in enumerate(zip([1, 2, 3, 4], [1, 3, 2, 4])):
        rows.append({"station_id": "S", "date": dt.datetime(2024, 1, 1, i), "temperature_2m": float(y),
                     "surface_pressure": float(x), **base})
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    got = sorted((r.lag, r.ccf) for r in correlation.cross_correlation(df, "surface_pressure", "temperature_2m", 96).collect())
    assert [g[0] for g in got] == [0, 1, 2, 3]
    assert all(abs(a - b) < 1e-12 for a, b in zip([g[1] for g in got], [0.8, 0.05, 0.0, -0.45]))


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("S", "b", 0.5), ("S", "a", 0.5), ("S", "c", 0.9)], "station_id string, f string, v double")
    assert [(r.rank, r.f) for r in select.top_k(df, "v", 2, "f").orderBy("rank").collect()] == [(1, "c"), (2, "a")]


def test_rename_and_drop_present(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert select.drop_present(select.rename_present(df, {"a": "x", "zz": "y"}), ["b", "nope"]).columns == ["x"]


def test_season_mean_rewrite_is_stable(spark, tmp_path):
    archive = str(tmp_path / "archive")
    spark.read.schema(ARCHIVE_SCHEMA).parquet(os.path.join(ROOT, "sf0.001", "hourly_weather.parquet")).write.parquet(archive)
    explore.rewrite_with_season_mean(spark, archive, str(tmp_path / "stage1"))
    first = spark.read.parquet(archive)
    assert "moyenne_temperature_saison" in first.columns
    snapshot = sorted(map(str, first.collect()))
    explore.rewrite_with_season_mean(spark, archive, str(tmp_path / "stage2"))
    assert sorted(map(str, spark.read.parquet(archive).collect())) == snapshot
