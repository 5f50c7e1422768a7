"""How rows reach the tasks that add up rain and set readings against later ones."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormline.operators.correlation import lead_correlation
from stormline.operators.extremes import rainfall_extremes
from stormline.schema import ARCHIVE_SCHEMA, MEASUREMENTS

START = dt.datetime(2020, 1, 1)


def readings(spark, values: dict[str, list[tuple]]):
    """Hourly readings made up for the test, with temperature and rain only."""
    rows = []
    for station, hours in values.items():
        for i, (temperature, rain) in enumerate(hours):
            known = {"station_id": station, "date": START + dt.timedelta(hours=i), "temperature_2m": temperature, "rain": rain}
            rows.append(tuple(known.get(name) for name in ARCHIVE_SCHEMA.names))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_stations_spread_over_tasks_however_little_is_sent(spark):
    found = rainfall_extremes(readings(spark, {f"S{i}": [(1.0, 0.5)] * 30 for i in range(20)}))
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in rows}) > 1
    assert {(r.hours, r.max_rain, r.n_hours) for r in rows} == {(1, 0.5, 30), (6, 3.0, 30), (24, 12.0, 30), (72, 15.0, 30)}


@pytest.mark.parametrize("block", [24, 40, 4096])
def test_leads_reach_across_blocks_without_a_join_of_readings(spark, block):
    rng = np.random.default_rng(3)
    hours = [(None if i % 17 == 5 else float(t), float(r)) for i, (t, r) in enumerate(rng.normal(10, 5, (130, 2)).round(1))]
    found = lead_correlation(readings(spark, {"A": hours}), leads=(1, 24), block=block)
    rows = {(r.lead_rows, r.column_name): r for r in found.collect()}
    assert len(rows) == 2 * len(MEASUREMENTS)
    for lead in (1, 24):
        for column, name in enumerate(("temperature_2m", "rain")):
            pairs = [(a[0], b[column]) for a, b in zip(hours, hours[lead:]) if a[0] is not None and b[column] is not None]
            assert rows[lead, name].n_pairs == len(pairs)
            assert rows[lead, name].corr == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])
        assert rows[lead, "cloud_cover"].n_pairs == 0
    # One join numbers the days, the other adds pairs without readings.
    assert found._jdf.queryExecution().analyzed().toString().count("Join ") == 2
