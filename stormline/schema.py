"""Column names and declared schemas of the weather tables.

Reading with a declared schema (never inference) keeps every job stable when
files written before a schema change lack the later columns: Spark returns
NULL for a declared column that a file does not hold.
"""

from pyspark.sql import types as T

STATION = "station_id"
TIME = "date"

# The eleven archive measurements, in table order.
MEASUREMENTS = [
    "temperature_2m",
    "apparent_temperature",
    "weather_code",
    "wind_speed_10m",
    "rain",
    "precipitation",
    "relative_humidity_2m",
    "cloud_cover",
    "surface_pressure",
    "dew_point_2m",
    "shortwave_radiation",
]

# Measurements added to the archive after its first version; older rows hold NULL.
LATER_MEASUREMENTS = [
    "apparent_temperature",
    "precipitation",
    "surface_pressure",
    "dew_point_2m",
    "shortwave_radiation",
]

# The measurements of the first archive version, in its order.
LEGACY_MEASUREMENTS = [m for m in MEASUREMENTS if m not in LATER_MEASUREMENTS]

# Variables a weather service response may carry: the measurements plus snowfall.
PAYLOAD_VARIABLES = MEASUREMENTS + ["snowfall"]

ARCHIVE_COLUMNS = [STATION, TIME] + MEASUREMENTS

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField(STATION, T.StringType()), T.StructField(TIME, T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
)

LEGACY_SCHEMA = T.StructType(
    [T.StructField(STATION, T.StringType()), T.StructField(TIME, T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in LEGACY_MEASUREMENTS]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField(STATION, T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("commune", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField(STATION, T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("utc_offset_s", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("start_s", T.LongType()),
        T.StructField("end_s", T.LongType()),
        T.StructField("step_s", T.LongType()),
    ]
    + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in PAYLOAD_VARIABLES]
)

TABLE_SCHEMAS = {
    "hourly_weather": ARCHIVE_SCHEMA,
    "legacy_hourly": LEGACY_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
}

# Daily summary columns: output name -> (aggregate, source measurement).
# Sums are 0 on a day without values; maxima, minima and means are NULL.
DAILY_SPEC = [
    ("temp_max", "max", "temperature_2m"),
    ("temp_min", "min", "temperature_2m"),
    ("temp_mean", "avg", "temperature_2m"),
    ("humidity_mean", "avg", "relative_humidity_2m"),
    ("wind_mean", "avg", "wind_speed_10m"),
    ("cloud_mean", "avg", "cloud_cover"),
    ("rain_sum", "sum", "rain"),
    ("apparent_temp_mean", "avg", "apparent_temperature"),
    ("pressure_mean", "avg", "surface_pressure"),
    ("precip_sum", "sum", "precipitation"),
    ("dew_point_mean", "avg", "dew_point_2m"),
    ("radiation_mean", "avg", "shortwave_radiation"),
]
DAILY_COLUMNS = [name for name, _, _ in DAILY_SPEC]

# Daily means that are imputed before model training (optional features).
OPTIONAL_DAILY_MEANS = ["apparent_temp_mean", "pressure_mean", "dew_point_mean", "radiation_mean"]

DAILY_SCHEMA = T.StructType(
    [T.StructField(STATION, T.StringType()), T.StructField(TIME, T.DateType())]
    + [T.StructField(name, T.DoubleType()) for name in DAILY_COLUMNS]
)
