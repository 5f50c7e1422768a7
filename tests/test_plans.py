"""Plan properties that matter at scale: filters reach the Parquet reader, scans are pruned,
and daily windows share one shuffle."""

import os

from stormline.operators import daily
from stormline.plans import explore
from stormline.sources.tables import read_archive, readings

ROOT = os.environ["TEST_DATA_DIR"]
TABLES = os.path.join(ROOT, "sf0.01")


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_slice_filter_reaches_the_scan(spark):
    plan = physical_plan(explore.hourly_time_slice(spark, TABLES))
    pushed = plan[plan.index("PushedFilters: [") :]
    assert "GreaterThanOrEqual(date,2026-01-01" in pushed and "LessThanOrEqual(date,2026-01-07" in pushed
    assert "sf0.01/hourly_weather.parquet]" in plan  # the archive itself, not a copy


def test_daily_extremes_read_only_needed_columns(spark):
    df = daily.summarize_days(readings(read_archive(spark, TABLES))).select("station_id", "date", "temp_max")
    plan = physical_plan(df)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("relative_humidity_2m" not in s for s in schemas)


def test_station_windows_share_one_exchange(spark):
    base = daily.summarize_days(readings(read_archive(spark, TABLES)))
    lines = physical_plan(daily.with_normals(daily.with_heatwave(base))).splitlines()
    normal = next(i for i, line in enumerate(lines) if "Window [avg(temp_max" in line)
    streak = next(i for i, line in enumerate(lines) if "Window [max(" in line)
    # the (station, MM-DD) normal window reuses the station partitioning of the streak window
    assert normal < streak
    assert not any("Exchange" in line for line in lines[normal:streak])
