"""Extreme and impossible weather: heavy rain, snow, and temperatures that only a faulty sensor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormline.schema import STATION, TIME

#: WMO weather codes of falling snow: slight to heavy, grains, and showers.
SNOW_CODES = [71, 73, 75, 77, 85, 86]
THREE_HOURS = 3 * 3600 * 1_000_000
WEEK = 7 * 24 * 3600 * 1_000_000


def rainfall_extremes(readings: DataFrame, spans=(1, 6, 24, 72)) -> DataFrame:
    """Per station, year and number of hours, the most rain within so many consecutive hours.

    An hour's amount is the mean of its readings, since each states the rain
    of an hour; hours without one add nothing.  A span counts in the year of
    its last hour, which must have an amount.

    The amounts of a day travel in one row.  They unfold to hours only in the
    tasks that add them up, so adaptive execution, which goes by what is sent,
    must not merge these tasks: their number is given.
    """
    amounts = [F.avg(F.when(F.hour(TIME) == h, F.col("rain"))).alias(f"_{h}") for h in range(24)]
    days = readings.where("rain is not null").groupBy(STATION, F.to_date(TIME).alias("day")).agg(*amounts)
    spark = readings.sparkSession
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    by_hour = F.posexplode(F.array(*[f"_{h}" for h in range(24)])).alias("of_day", "amount")
    hour = (F.datediff("day", F.lit("1970-01-01")) * 24 + F.col("of_day")).cast("long")
    hours = days.repartition(width, STATION).select(STATION, "day", by_hour).where("amount is not null").select(STATION, F.year("day").alias("year"), hour.alias("hour"), "amount")
    order = Window.partitionBy(STATION).orderBy("hour")
    totals = hours.select(
        STATION, "year", "hour", *[F.round(F.sum("amount").over(order.rangeBetween(1 - n, 0)), 2).alias(f"within_{n}") for n in spans]
    )
    most = [F.max(F.struct(F.col(f"within_{n}").alias("rain"), (-F.col("hour")).alias("before"))).alias(f"most_{n}") for n in spans]
    years = totals.groupBy(STATION, "year").agg(F.count("*").alias("n_hours"), *most)
    listed = F.array(*[F.struct(F.lit(n).alias("hours"), F.col(f"most_{n}").alias("most")) for n in spans])
    last = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, cast(-most.before as int))")
    return years.select(STATION, "year", "n_hours", F.inline(listed)).select(
        STATION, "year", "hours", F.col("most.rain").alias("max_rain"), last.alias("last_hour"), "n_hours"
    )


def winter_snow(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per commune and winter (July to June): days with snow, the first and last, and the longest run of them.

    A reading shows snow by its weather code, or when more precipitation than
    rain fell.  It snowed in a commune when any of its stations shows snow.
    """
    snow = F.coalesce(F.col("precipitation") > F.col("rain"), F.lit(False)) | F.coalesce(F.col("weather_code").isin(SNOW_CODES), F.lit(False))
    station_days = readings.groupBy(STATION, F.to_date(TIME).alias("day")).agg(F.max(snow).alias("snow"))
    communes = stations.where("commune is not null").select(STATION, "commune").dropDuplicates()
    days = station_days.join(communes, STATION).groupBy("commune", "day").agg(F.max("snow").alias("snow"))
    days = days.withColumn("winter", F.year(F.add_months("day", -6)))
    so_far = F.count_if("snow").over(Window.partitionBy("commune", "winter").orderBy("day"))
    # Days of one run lie equally far from their number among the snow days.
    runs = days.withColumn("run", F.when(F.col("snow"), F.date_sub("day", so_far.cast("int"))))
    snowy = F.when(F.col("snow"), F.col("day"))
    per_run = runs.groupBy("commune", "winter", "run").agg(F.count("*").alias("n"), F.count(snowy).alias("n_snow"), F.min(snowy).alias("first"), F.max(snowy).alias("last"))
    return per_run.groupBy("commune", "winter").agg(
        F.sum("n").alias("n_days"),
        F.sum("n_snow").alias("n_snow_days"),
        F.min("first").alias("first_snow"),
        F.max("last").alias("last_snow"),
        F.max("n_snow").cast("int").alias("longest_run"),
    )


def sensor_faults(readings: DataFrame, limit: float = 15.0) -> DataFrame:
    """Temperatures more than ``limit`` degrees away from the median of the three hours before and after.

    Distinct temperatures of a time are judged separately, and only where at
    least three lie in that span.  Every week of a station is judged on its
    own, with the readings of the three hours around it, so that a station with
    very many readings spreads over tasks.
    """
    known = readings.where("temperature_2m is not null").select(STATION, TIME, "temperature_2m").dropDuplicates()
    span = Window.partitionBy(STATION, "_week").orderBy("_at").rangeBetween(-THREE_HOURS, THREE_HOURS)

    def week(shift: int):
        return F.floor((F.col("_at") + shift) / WEEK)

    timed = known.withColumn("_at", F.unix_micros(F.col(TIME).cast("timestamp")))
    weeks = F.array_distinct(F.array(week(0), week(-THREE_HOURS), week(THREE_HOURS)))
    near = timed.withColumn("_week", F.explode(weeks)).withColumn("_near", F.array_sort(F.collect_list("temperature_2m").over(span)))
    near = near.where(F.col("_week") == week(0))
    size = F.size("_near")
    middle = [F.get("_near", F.floor((size - odd) / 2).cast("int")) for odd in (0, 1)]
    judged = near.where(size >= 3).select(STATION, TIME, "temperature_2m", ((middle[0] + middle[1]) / 2).alias("expected"))
    return judged.where(F.abs(F.col("temperature_2m") - F.col("expected")) > limit)
