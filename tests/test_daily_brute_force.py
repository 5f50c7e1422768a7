"""The daily roll-up equals a brute-force pandas computation on small made-up rows with
NaN, NULL, repeated rows, undated rows and gaps."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stormline.operators.daily import summarize_days
from stormline.schema import ARCHIVE_SCHEMA, MEASUREMENTS
from stormline.sources.tables import readings

value = st.one_of(st.none(), st.just(math.nan), st.integers(min_value=-20, max_value=40).map(float))
row = st.tuples(st.sampled_from(["A", "B"]), st.one_of(st.none(), st.integers(min_value=0, max_value=24 * 6)), value, value)


def brute_force(rows):
    clean = {}
    for station, hour, temp, rain in rows:
        if hour is None:
            continue
        temp = None if temp is not None and math.isnan(temp) else temp
        rain = None if rain is not None and math.isnan(rain) else rain
        clean[(station, hour, temp, rain)] = True
    out = {}
    for station, hour, temp, rain in clean:
        day = dt.date(2024, 1, 1) + dt.timedelta(days=hour // 24)
        out.setdefault((station, day), []).append((temp, rain))
    result = {}
    for station in {s for s, _ in out}:
        days = sorted(d for s, d in out if s == station)
        d = days[0]
        while d <= days[-1]:
            vals = out.get((station, d), [])
            temps = [t for t, _ in vals if t is not None]
            rains = [r for _, r in vals if r is not None]
            result[(station, d)] = (
                max(temps) if temps else None,
                min(temps) if temps else None,
                sum(temps) / len(temps) if temps else None,
                float(sum(rains)),
            )
            d += dt.timedelta(days=1)
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=30))
def test_daily_summary_matches_brute_force(spark, rows):
    start = dt.datetime(2024, 1, 1)
    records = []
    for station, hour, temp, rain in rows + rows[:3]:  # the first rows arrive twice
        rec = {m: None for m in MEASUREMENTS}
        rec.update({"station_id": station, "date": None if hour is None else start + dt.timedelta(hours=hour)})
        rec.update({"temperature_2m": temp, "rain": rain})
        records.append(rec)
    # tuples keep NULL and NaN apart, so both spellings of "missing" are exercised
    df = spark.createDataFrame([tuple(r[c] for c in ARCHIVE_SCHEMA.fieldNames()) for r in records], ARCHIVE_SCHEMA)
    got = {
        (r.station_id, r.date): (r.temp_max, r.temp_min, r.temp_mean, r.rain_sum)
        for r in summarize_days(readings(df)).collect()
    }
    want = brute_force(rows)
    assert set(got) == set(want)
    for key, (a, b, c, d) in want.items():
        g = got[key]
        assert g[0] == a and g[1] == b and g[3] == d
        assert (g[2] is None and c is None) or abs(g[2] - c) < 1e-9
