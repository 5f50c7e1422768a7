"""Catalogue of the runnable jobs by name, used by the command line and tests."""

from __future__ import annotations

from stormline.plans import daily, explore, extremes, ingest, stats, streams

JOBS = {
    "daily_summary": daily.daily_summary,
    "daily_means_smoothed": daily.daily_means_smoothed,
    "daily_coverage": daily.daily_coverage,
    "climate_normals": daily.climate_normals,
    "daily_anomaly_heatwave": daily.daily_anomaly_heatwave,
    "heatwave_episodes": daily.heatwave_episodes,
    "future_calendar": daily.future_calendar,
    "fetch_plan": daily.fetch_plan,
    "station_network_summary": daily.station_network_summary,
    "archive_in_time_order": explore.archive_in_time_order,
    "rainfall_extremes": extremes.rainfall_extremes,
    "winter_snow_record": extremes.winter_snow_record,
    "screen_sensor_faults": extremes.screen_sensor_faults,
    "daily_features": daily.daily_features,
    "train_test_split": daily.train_test_split,
    "hourly_profile_report": explore.hourly_profile_report,
    "hourly_profile_scaled": explore.hourly_profile_scaled,
    "temperature_mean_median": explore.temperature_mean_median,
    "hourly_mean_median": explore.hourly_mean_median,
    "yearly_hourly_profile": explore.yearly_hourly_profile,
    "seasonal_means": explore.seasonal_means,
    "enrich_season_mean": explore.enrich_season_mean,
    "hourly_calendar_features": explore.hourly_calendar_features,
    "hourly_time_slice": explore.hourly_time_slice,
    "ten_year_window": explore.ten_year_window,
    "null_audit": explore.null_audit,
    "archive_quality_report": explore.archive_quality_report,
    "correlation_matrix": stats.correlation_matrix,
    "core_correlation_lower": stats.core_correlation_lower,
    "lagged_correlation": stats.lagged_correlation,
    "pressure_temperature_ccf": stats.pressure_temperature_ccf,
    "temperature_lead_lag": stats.temperature_lead_lag,
    "seasonal_quartiles": stats.seasonal_quartiles,
    "seasonal_density": stats.seasonal_density,
    "approx_hourly_median": stats.approx_hourly_median,
    "approx_seasonal_quantiles": stats.approx_seasonal_quantiles,
    "expand_payloads": ingest.expand_payloads,
    "payload_validation": ingest.payload_validation,
    "conform_batch": ingest.conform_batch,
    "ingest_payloads": ingest.ingest_payloads,
    "dropped_corrections": ingest.dropped_corrections,
    "backfill_missing_values": ingest.backfill_missing_values,
    "migrate_legacy_schema": ingest.migrate_legacy_schema,
    "merge_legacy_archive": ingest.merge_legacy_archive,
    "streaming_daily_summary": streams.streaming_daily_summary,
    "streaming_heatwave_state": streams.streaming_heatwave_state,
    "streaming_hourly_profile": streams.streaming_hourly_profile,
    "streaming_ingest_payloads": streams.streaming_ingest_payloads,
}
