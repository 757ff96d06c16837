"""Report queries over the base time table.

Every report takes the already aggregated year-weekday-hour table (at most
7 x 24 rows per year), never payments, so reports cost almost nothing even
when the archive is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.calendar import (
    weekday_days_in_year,
    weekday_from_dayofweek,
    weekday_label,
)


def _sum_count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("txn_count").alias("txn_count"))


def yearly_totals(year_dayofweek_hour: DataFrame, before: int | None = 2017) -> DataFrame:
    """Payments per year, for years below ``before`` (exclusive)."""
    df = year_dayofweek_hour
    if before is not None:
        df = df.where(F.col("year") < before)
    return _sum_count(df, "year")


def yearly_growth(year_dayofweek_hour: DataFrame) -> DataFrame:
    """Yearly totals with the previous calendar year's total and the growth rate."""
    totals = yearly_totals(year_dayofweek_hour, before=None)
    prev = totals.select((F.col("year") + 1).alias("year"), F.col("txn_count").alias("prev_count"))
    return totals.join(prev, "year", "left").select(
        "year",
        "txn_count",
        "prev_count",
        ((F.col("txn_count") - F.col("prev_count")) / F.col("prev_count")).cast("double").alias("growth"),
    )


def year_hour_profile(year_dayofweek_hour: DataFrame) -> DataFrame:
    """Payments per (year, hour of day), every year from its own data."""
    return _sum_count(year_dayofweek_hour, "year", "hour")


def year_dayofweek_profile(year_dayofweek_hour: DataFrame) -> DataFrame:
    """Payments per (year, dayofweek Sunday=0)."""
    return _sum_count(year_dayofweek_hour, "year", "dayofweek")


def _with_share(df: DataFrame) -> DataFrame:
    # A year has at most 24 rows here, so the per-year window stays tiny.
    total = F.sum("txn_count").over(Window.partitionBy("year"))
    return df.withColumn("share", (F.col("txn_count") / total).cast("double"))


def weekday_share_by_year(year_dayofweek: DataFrame) -> DataFrame:
    """Each weekday's share of its year's payments."""
    return _with_share(year_dayofweek).select("year", "dayofweek", "txn_count", "share")


def hour_share_by_year(year_hour: DataFrame) -> DataFrame:
    """Each hour's share of its year's payments."""
    return _with_share(year_hour).select("year", "hour", "txn_count", "share")


def busiest_hour_per_weekday(dayofweek_hour: DataFrame) -> DataFrame:
    """Peak hour of each weekday; ties go to the smallest hour."""
    best = F.max(F.struct(F.col("txn_count"), (-F.col("hour")).alias("neg_hour")))
    return dayofweek_hour.groupBy("dayofweek").agg(best.alias("_b")).select(
        "dayofweek", (-F.col("_b.neg_hour")).alias("hour"), F.col("_b.txn_count").alias("txn_count")
    )


def hour_profile_for_year(year_dayofweek_hour: DataFrame, year: int = 2015) -> DataFrame:
    """Payments per hour of day within one year."""
    return _sum_count(year_dayofweek_hour.where(F.col("year") == year), "hour")


def hour_weekday_profile(year_dayofweek_hour: DataFrame, year: int = 2015) -> DataFrame:
    """Payments per (hour, weekday Monday=0) within one year."""
    return year_dayofweek_hour.where(F.col("year") == year).select(
        "hour",
        weekday_from_dayofweek(F.col("dayofweek")).alias("weekday"),
        "txn_count",
    )


def weekday_totals(hour_weekday: DataFrame) -> DataFrame:
    """Labelled payment total per weekday (Monday=0)."""
    return _sum_count(hour_weekday, "weekday").select(
        "weekday", weekday_label(F.col("weekday")).alias("label"), "txn_count"
    )


def weekday_hour_average(hour_weekday: DataFrame, year: int = 2015) -> DataFrame:
    """Payments per calendar day for each (weekday, hour) of ``year``.

    The divisor counts the dates of the calendar year on that weekday (52 or
    53), whether or not they have payments.
    """
    days = weekday_days_in_year(F.lit(year), F.col("weekday"))
    return hour_weekday.select(
        "weekday", "hour", (F.col("txn_count") / days).cast("double").alias("avg_count")
    )


def slice_by_hour(hour_weekday: DataFrame, hour: int = 0) -> DataFrame:
    """One hour of day across the weekdays, labelled."""
    return hour_weekday.where(F.col("hour") == hour).select(
        "weekday", weekday_label(F.col("weekday")).alias("label"), "txn_count"
    )


def slice_by_weekday(hour_weekday: DataFrame, weekday: int = 0) -> DataFrame:
    """One weekday (Monday=0) across the hours of the day."""
    return hour_weekday.where(F.col("weekday") == weekday).select("hour", "txn_count")


def compare_weekdays(weekday_hour_avg: DataFrame, a: int = 0, b: int = 0) -> DataFrame:
    """Hourly averages of weekdays ``a`` and ``b`` side by side; 0.0 where a side has none."""
    # One pass with conditional aggregates instead of a self-join, so the
    # input is computed once; ``a == b`` simply fills both columns.
    picked = weekday_hour_avg.where(F.col("weekday").isin(a, b))
    return picked.groupBy("hour").agg(
        F.coalesce(F.max(F.when(F.col("weekday") == a, F.col("avg_count"))), F.lit(0.0)).alias("avg_a"),
        F.coalesce(F.max(F.when(F.col("weekday") == b, F.col("avg_count"))), F.lit(0.0)).alias("avg_b"),
    )


def daily_payment_trend(payments: DataFrame) -> DataFrame:
    """Payments per calendar date and their average over the seven dates up to it; dates without payments count as 0."""
    daily = payments.groupBy(F.to_date("event_time").alias("date")).agg(F.count(F.lit(1)).alias("txn_count"))
    # One row per date: the window's only partition grows with the years covered, not with the payments.
    week = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.withColumn("avg_7_days", F.sum("txn_count").over(week) / 7)


def archive_lateness_by_day(payments: DataFrame) -> DataFrame:
    """Payments per date of their archive file and days that they are late; only files named by date count."""
    name = r"^([0-9]{4}_[0-9]{2})/pay_(\1_[0-9]{2})-[0-9]+\.json$"
    file_date = F.try_to_date(F.nullif(F.regexp_extract("file_path", name, 2), F.lit("")), "yyyy_MM_dd")
    dated = payments.select(file_date.alias("file_date"), F.to_date("event_time").alias("_paid")).where("file_date IS NOT NULL")
    return dated.groupBy("file_date", F.datediff("file_date", "_paid").alias("days_late")).agg(F.count(F.lit(1)).alias("txn_count"))


def stored_time_reports(time_counts: DataFrame, before: int = 2017) -> DataFrame:
    """The points of the year, year-by-hour and year-by-weekday charts, from a stored year-weekday-hour table."""
    total = F.sum("txn_count").alias("txn_count")

    def chart(report: str, rows: DataFrame, x: str) -> DataFrame:
        points = rows.groupBy("year", F.col(x).alias("x")).agg(total)
        return points.select(F.lit(report).alias("report"), "year", "x", "txn_count")

    yearly = chart("year", time_counts.where(F.col("year") < before), "year")
    return yearly.union(chart("year_hour", time_counts, "hour")).union(chart("year_dayofweek", time_counts, "dayofweek"))
