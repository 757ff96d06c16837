"""Time-of-payment reports from the archive: ``(spark, tables_dir)`` jobs.

All of them start from the base year-weekday-hour count table, computed
from the archive once per job; the reports then only re-aggregate at most
7 x 24 rows per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import activity, counts, reports
from paytally.plans.inputs import archive_payments, table_path
from paytally.sources.tables import read_count_table


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_by_year_dayofweek_hour(archive_payments(spark, tables_dir))


def count_by_year_dayofweek_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir)


def count_by_dayofweek_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_by_dayofweek_hour(_base(spark, tables_dir))


def count_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_by_hour(counts.count_by_dayofweek_hour(_base(spark, tables_dir)))


def yearly_totals(spark: SparkSession, tables_dir: str, before: int = 2017) -> DataFrame:
    return reports.yearly_totals(_base(spark, tables_dir), before)


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_growth(_base(spark, tables_dir))


def year_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_hour_profile(_base(spark, tables_dir))


def year_dayofweek_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_dayofweek_profile(_base(spark, tables_dir))


def weekday_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_share_by_year(reports.year_dayofweek_profile(_base(spark, tables_dir)))


def hour_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_share_by_year(reports.year_hour_profile(_base(spark, tables_dir)))


def busiest_hour_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_hour_per_weekday(counts.count_by_dayofweek_hour(_base(spark, tables_dir)))


def hour_profile_for_year(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    return reports.hour_profile_for_year(_base(spark, tables_dir), year)


def _hour_weekday(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    return reports.hour_weekday_profile(_base(spark, tables_dir), year)


def hour_weekday_profile(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    return _hour_weekday(spark, tables_dir, year)


def weekday_totals(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    return reports.weekday_totals(_hour_weekday(spark, tables_dir, year))


def weekday_hour_average(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    return reports.weekday_hour_average(_hour_weekday(spark, tables_dir, year), year)


def slice_by_hour(spark: SparkSession, tables_dir: str, year: int = 2015, hour: int = 0) -> DataFrame:
    return reports.slice_by_hour(_hour_weekday(spark, tables_dir, year), hour)


def slice_by_weekday(spark: SparkSession, tables_dir: str, year: int = 2015, weekday: int = 0) -> DataFrame:
    return reports.slice_by_weekday(_hour_weekday(spark, tables_dir, year), weekday)


def compare_weekdays(spark: SparkSession, tables_dir: str, year: int = 2015, a: int = 0, b: int = 0) -> DataFrame:
    avg = reports.weekday_hour_average(_hour_weekday(spark, tables_dir, year), year)
    return reports.compare_weekdays(avg, a, b)


def payment_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.payment_time_parts(archive_payments(spark, tables_dir))


def self_payments_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.self_payments_per_year(archive_payments(spark, tables_dir))


def daily_payment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_payment_trend(archive_payments(spark, tables_dir))


def archive_lateness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.archive_lateness_by_day(archive_payments(spark, tables_dir))


def stored_time_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart points from the stored count table alone; the archive is not read."""
    return reports.stored_time_reports(read_count_table(spark, table_path(tables_dir, "prior_time_counts")))


def stored_time_counts_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored year-weekday-hour counts that the archive no longer bears out."""
    stored = read_count_table(spark, table_path(tables_dir, "prior_time_counts"))
    return counts.count_drift(stored, _base(spark, tables_dir), ["year", "dayofweek", "hour"])
