"""Lead and lag, backfill and heat alerts on small made-up readings."""

import pytest
from pyspark.sql import functions as F

from stormline.operators.correlation import lead_lag
from stormline.plans.stats import pressure_temperature_ccf, temperature_lead_lag
from stormline.schema import MEASUREMENTS
from stormline.sources.tables import read_table


@pytest.mark.parametrize("block", [2, 3, 100])
def test_lead_and_lag_by_hand(spark, block):
    rows = [(f"2024-01-01 0{i}:00:00", float(x), float(y)) for i, (x, y) in enumerate(zip([1, 2, 3, 4], [1, 4, 3, 2]))]
    readings = spark.createDataFrame(rows, "d string, rain double, temperature_2m double").select(
        F.lit("S").alias("station_id"),
        F.to_timestamp_ntz("d").alias("date"),
        "rain",
        "temperature_2m",
        *[F.lit(1.0).alias(m) for m in MEASUREMENTS if m not in ("rain", "temperature_2m")],
    )
    found = {(r.column_name, r.lag): r.ccf for r in lead_lag(readings, ["rain", "cloud_cover"], "temperature_2m", 2, block).collect()}
    assert set(found) == {(c, k) for c in ("rain", "cloud_cover") for k in range(-2, 3)}
    assert found["rain", 1] == pytest.approx(0.45) and found["rain", -1] == pytest.approx(-0.55)
    assert all(found["cloud_cover", k] is None for k in range(-2, 3))


def test_lead_and_lag_agree_with_the_pressure_correlation(spark, sf0001):
    ours = temperature_lead_lag(spark, sf0001).where("column_name = 'surface_pressure' and lag >= 0")
    both = ours.join(pressure_temperature_ccf(spark, sf0001).where("lag <= 48").withColumnRenamed("ccf", "other"), ["station_id", "lag"], "full")
    assert both.count() > 0
    assert both.where("not (ccf <=> other) and not coalesce(abs(ccf - other) < 1e-9, false)").count() == 0
