"""Stored tables of mixed age, first loads, folder addresses and constant series.  All readings are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormline.operators import correlation, distribution
from stormline.plans import daily, explore, ingest
from stormline.schema import ARCHIVE_SCHEMA, MEASUREMENTS, TABLE_SCHEMAS
from stormline.streaming.common import read_stream, run_until_caught_up

START = dt.datetime(2024, 1, 1)


def hourly(spark, hours, first=0, **columns):
    rows = spark.range(first, first + hours).select(
        F.lit("ST-1").alias("station_id"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int), 0, 0)").alias("date"),
        *[(columns[m] if m in columns else F.col("id").cast("double")).alias(m) for m in MEASUREMENTS],
    )
    return rows.select(*[f.name for f in ARCHIVE_SCHEMA])


def test_season_mean_keeps_columns_that_old_files_lack(spark, tmp_path):
    path = str(tmp_path / "archive")
    hourly(spark, 5).select("station_id", "date", "temperature_2m").write.parquet(path)
    hourly(spark, 7, first=5).withColumn("note", F.lit("kept")).write.mode("append").parquet(path)
    explore.rewrite_with_season_mean(spark, path, str(tmp_path / "staging"))
    after = spark.read.parquet(path)
    assert after.count() == 12
    assert after.where("surface_pressure is not null").count() == 7
    assert after.where("note = 'kept'").count() == 7


def test_migration_keeps_present_values_and_a_rerun_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "legacy_hourly.parquet")
    old = [f.name for f in TABLE_SCHEMAS["legacy_hourly"]]
    rows = hourly(spark, 6).withColumn("date", F.date_format("date", "yyyy-MM-dd HH:mm:ss"))
    rows.select(*old).write.parquet(path)
    assert len(ingest.migrate_stored_table(spark, path, str(tmp_path / "first"))) == 5
    rows.write.mode("append").parquet(path)
    assert ingest.migrate_stored_table(spark, path, str(tmp_path / "second")) == []
    assert ingest.migrate_legacy_schema(spark, str(tmp_path)).where("surface_pressure is not null").count() == 6


def test_stream_reads_a_folder_named_by_a_uri(spark, tmp_path):
    path = tmp_path / "hourly_weather.parquet"
    hourly(spark, 9).repartition(3).write.parquet(str(path))
    stream = read_stream(spark, f"file://{path}", ARCHIVE_SCHEMA)
    seen = []
    query = stream.writeStream.foreachBatch(lambda batch, _: seen.append(batch.count())).trigger(availableNow=True)
    run_until_caught_up(query.option("checkpointLocation", str(tmp_path / "state")).start())
    assert sum(seen) == 9


@pytest.fixture(scope="module")
def constant(spark, tmp_path_factory):
    """A pressure of 950.0 throughout, in three files that are read by three tasks."""
    path = str(tmp_path_factory.mktemp("constant") / "archive")
    for part in range(3):
        hourly(spark, 97, first=97 * part, surface_pressure=F.lit(950.1)).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path).repartition(3)


def test_a_constant_series_correlates_with_nothing(constant):
    rows = correlation.correlation_matrix(constant, ["surface_pressure", "temperature_2m"]).collect()
    found = {(r.col_a, r.col_b): r["corr"] for r in rows}
    assert found.pop(("temperature_2m", "temperature_2m")) == 1.0
    assert set(found.values()) == {None}
    lags = correlation.cross_correlation(constant, "surface_pressure", "temperature_2m", max_lag=3).collect()
    assert len(lags) == 4 and all(r.ccf is None for r in lags)


def test_a_constant_series_has_no_density(constant):
    assert distribution.gaussian_kde(constant, ["station_id"], "surface_pressure").count() == 0


def test_station_network_summary_counts_communes(spark, tmp_path):
    hourly(spark, 50).write.parquet(str(tmp_path / "hourly_weather.parquet"))
    blank = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["stations"]}
    names = [("ST-1", "A"), ("ST-2", "A"), ("ST-3", None)]
    stations = spark.createDataFrame(names, "station_id string, commune string")
    rest = [column for name, column in blank.items() if name not in stations.columns]
    stations.select("*", *rest).write.parquet(str(tmp_path / "stations.parquet"))
    rows = {r.station_id: r for r in daily.station_network_summary(spark, str(tmp_path)).collect()}
    assert {name: (r.n_stations, r.n_days, r.n_days_with_readings) for name, r in rows.items()} == {
        "ST-1": (2, 3, 3),
        "ST-2": (2, 0, 0),
        "ST-3": (1, 0, 0),
    }
    assert rows["ST-1"].first_day == START.date() and rows["ST-2"].first_day is None
    assert rows["ST-1"].episode_days >= 1 and rows["ST-3"].episode_start is None
