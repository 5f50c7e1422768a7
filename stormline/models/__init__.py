"""Per-station forecasting models fitted inside grouped Spark tasks."""
