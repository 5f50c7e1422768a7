"""stormline: hourly weather analytics and forecasting on Apache Spark.

The library turns an archive of hourly station readings into daily summaries,
climate normals, heatwave streaks, profiles, correlations, feature tables and
90-day temperature forecasts.  Every operator is a ``DataFrame -> DataFrame``
function keyed by station, so one plan serves a whole network of stations.
"""

__all__ = ["schema"]
