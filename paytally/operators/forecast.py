"""Forecasting payments per hour from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.sources.tables import stored

WEEK = 7 * 24


def typical(count: str) -> Column:
    """Mean of a group's counts without the largest and the smallest, so that one odd day doesn't matter."""
    n = F.count(count)
    return F.when(n >= 3, (F.sum(count) - F.max(count) - F.min(count)) / (n - 2)).otherwise(F.avg(count))


def hourly_forecast(payments: DataFrame, start: dt.datetime, days: int = 28, weeks: int = 8) -> DataFrame:
    """``(hour_start, forecast, actual)`` for each hour of the ``days`` from ``start``.

    An hour's forecast is what is typical for that hour of the week over the
    last ``weeks``, times how the last two weeks' days compare with typical ones.
    Weeks without any payment, as before the archive begins, are left out.
    Payments from ``start`` on only count as ``actual``.
    """
    spark, origin = payments.sparkSession, f"TIMESTAMP_NTZ'{start:%Y-%m-%d %H:%M:%S}'"
    hour = F.floor(F.expr(f"timestampdiff(SECOND, {origin}, event_time)") / 3600)
    within = payments.withColumn("h", hour).where(F.col("h").between(-weeks * WEEK, days * 24 - 1))
    counted = stored(within.groupBy("h").agg(F.count(F.lit(1)).alias("n")), "hourly-counts")
    # From here on there is one row for each hour.
    hours = spark.range(-weeks * WEEK, days * 24).withColumnRenamed("id", "h").join(F.broadcast(counted), "h", "left").select(
        "h", F.coalesce("n", F.lit(0)).alias("n"), F.floor(F.col("h") / WEEK).alias("week"), F.pmod("h", F.lit(WEEK)).alias("slot"))
    past = hours.where("h < 0").join(F.broadcast(counted.where("h < 0").select(F.floor(F.col("h") / WEEK).alias("week")).distinct()), "week")
    slots = past.groupBy("slot").agg(typical("n").alias("usual"))
    daily = past.groupBy(F.floor(F.col("h") / 24).alias("day")).agg(F.sum("n").alias("n")).withColumn("weekday", F.pmod("day", F.lit(7)))
    usual_days = daily.groupBy("weekday").agg(typical("n").alias("usual"))
    recent = daily.where("day >= -14").join(F.broadcast(usual_days), "weekday").where("usual > 0")
    level = recent.agg(F.median(F.col("n") / F.col("usual"))).first()[0]
    return hours.where("h >= 0").join(F.broadcast(slots), "slot", "left").select(
        F.expr(f"{origin} + make_dt_interval(0, cast(h as int), 0, 0)").alias("hour_start"),
        (F.coalesce("usual", F.lit(0.0)) * F.lit(1.0 if level is None else level)).alias("forecast"), F.col("n").alias("actual"))
