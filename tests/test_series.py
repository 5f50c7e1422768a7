"""Distributed row numbering equals a plain per-station row_number on random small frames."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stormline.operators.series import number_rows

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.integers(min_value=0, max_value=24 * 5),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=3)),
    ),
    min_size=1,
    max_size=40,
    unique=True,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_number_rows_matches_row_number(spark, rows):
    start = dt.datetime(2024, 1, 1)
    data = [(s, start + dt.timedelta(hours=h), None if v is None else float(v)) for s, h, v in rows]
    df = spark.createDataFrame(data, "station_id string, date timestamp_ntz, v double")
    order = [F.col("date").asc(), F.col("v").asc_nulls_first()]
    got = {(r.station_id, r.date, r.v): r.t for r in number_rows(df, order).collect()}
    brute = df.withColumn("t", F.row_number().over(Window.partitionBy("station_id").orderBy(*order)))
    want = {(r.station_id, r.date, r.v): r.t for r in brute.collect()}
    assert got == want
