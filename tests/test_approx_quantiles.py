"""Approximate quantiles stay within the promised rank error of the exact ones."""

import math
import os

import numpy as np
import pytest

from stormline.plans import stats
from tests.compare import duck_frame
from tests.conftest import table_dirs

ROOT = os.environ["TEST_DATA_DIR"]

READINGS_SQL = """
SELECT DISTINCT station_id, date,
  CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
  CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END AS a1,
  CASE WHEN isnan(weather_code) THEN NULL ELSE weather_code END AS a2,
  CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS a3,
  CASE WHEN isnan(rain) THEN NULL ELSE rain END AS a4,
  CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS a5,
  CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS a6,
  CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS a7,
  CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END AS a8,
  CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END AS a9,
  CASE WHEN isnan(shortwave_radiation) THEN NULL ELSE shortwave_radiation END AS a10
FROM hourly_weather WHERE date IS NOT NULL
"""


def nearest_rank(sorted_values, q):
    n = len(sorted_values)
    k = max(1, math.ceil(q * n - 1e-12))
    return sorted_values[min(k, n) - 1]


def within(values, q, got, slack=0.01):
    v = np.sort(np.asarray(values, dtype=float))
    lo, hi = nearest_rank(v, max(q - slack, 0.0)), nearest_rank(v, min(q + slack, 1.0))
    return got in set(v.tolist()) and lo <= got <= hi


@pytest.mark.parametrize("tables_dir", table_dirs(ROOT), ids=os.path.basename)
def test_hourly_median_within_rank_error(spark, tables_dir):
    r = duck_frame(READINGS_SQL, tables_dir).dropna(subset=["temperature_2m"])
    r["heure"] = r["date"].dt.hour
    groups = {k: g["temperature_2m"].to_numpy() for k, g in r.groupby(["station_id", "heure"])}
    got = stats.approx_hourly_median(spark, tables_dir).collect()
    assert len(got) == len(groups)
    for row in got:
        values = groups[(row.station_id, row.heure)]
        assert row.n_values == len(values)
        assert within(values, 0.5, row.median_approx)


@pytest.mark.parametrize("tables_dir", table_dirs(ROOT), ids=os.path.basename)
def test_seasonal_deciles_within_rank_error(spark, tables_dir):
    r = duck_frame(READINGS_SQL, tables_dir).dropna(subset=["temperature_2m"])
    r["season"] = (r["date"].dt.month % 12 + 3) // 3
    groups = {k: g["temperature_2m"].to_numpy() for k, g in r.groupby(["station_id", "season"])}
    got = stats.approx_seasonal_quantiles(spark, tables_dir).collect()
    assert len(got) == 9 * len(groups)
    for row in got:
        assert within(groups[(row.station_id, row.season)], row.p, row.value)
