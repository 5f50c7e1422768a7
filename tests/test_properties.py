"""Properties: results do not depend on partitioning or on the other stations present."""

import os

from stormline.operators import daily
from stormline.sources.tables import read_archive, readings

ROOT = os.environ["TEST_DATA_DIR"]
TABLES = os.path.join(ROOT, "sf0.01")


def rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_daily_summary_ignores_partitioning(spark):
    base = readings(read_archive(spark, TABLES))
    one = daily.summarize_days(base.coalesce(1))
    many = daily.summarize_days(base.repartition(13, "date"))
    assert rows(one) == rows(many)


def test_repeated_rows_change_nothing(spark):
    archive = read_archive(spark, TABLES)
    doubled = archive.unionByName(archive.sample(fraction=0.3, seed=5))
    assert rows(daily.summarize_days(readings(archive))) == rows(daily.summarize_days(readings(doubled)))


def test_results_do_not_depend_on_session_time_zone(spark):
    from stormline.plans import explore, ingest
    from stormline.plans.daily import daily_anomaly_heatwave as daily_anomaly

    tables = os.path.join(ROOT, "sf0.001")
    jobs = [
        explore.hourly_profile_report,
        explore.hourly_calendar_features,
        explore.seasonal_means,
        ingest.expand_payloads,
        ingest.merge_legacy_archive,
        daily_anomaly,
    ]
    before = [rows(job(spark, tables)) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = [rows(job(spark, tables)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
