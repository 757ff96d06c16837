"""Batch jobs over the stored topic log, and the live figures set against history.

These recompute, over the whole message log, what the live jobs show as
they go: the counters after every tick, late arrivals, and clock-hour counts
beside the archive's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.calendar import weekday
from paytally.operators import counts, reports
from paytally.operators.parse import parse_messages
from paytally.operators.parse import ticks as _ticks
from paytally.operators.sequence import ordinal, run_count
from paytally.operators.ticks import (
    BOUND_SECONDS,
    clock_counts,
    counter_key,
    counter_vs_window,
    hour_start,
    late_ticks,
    run_count_history,
    ticks_beyond_bound,
    timed_arrivals,
)
from paytally.plans.inputs import archive_lines, archive_payments, stream_messages, table_path
from paytally.session import shared_dir
from paytally.sources.archive import day_lines
from paytally.sources.topic import read_topic_log

DEFAULT_DAY = "2017-06-15"


def message_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ticks(stream_messages(spark, tables_dir))


def run_count_history_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_count_history(_ticks(stream_messages(spark, tables_dir)), "hour")


def run_count_history_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_count_history(_ticks(stream_messages(spark, tables_dir)), "minute")


def late_stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_ticks(_ticks(stream_messages(spark, tables_dir)))


def late_ticks_beyond_bound(spark: SparkSession, tables_dir: str, bound_seconds: int = BOUND_SECONDS) -> DataFrame:
    """Ticks of the long topic log that a clock count with this lateness bound could refuse."""
    shared_dir(spark)
    arrivals = timed_arrivals(parse_messages(read_topic_log(spark, table_path(tables_dir, "topic_log"))))
    return ticks_beyond_bound(arrivals.checkpoint(eager=True), bound_seconds)


def counter_vs_window_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counter_vs_window(run_count_history(_ticks(stream_messages(spark, tables_dir)), "hour"))


def topic_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks per clock hour over the whole topic, as a batch."""
    return clock_counts(_ticks(stream_messages(spark, tables_dir)), "hour")


def reconcile_with_archive(live_hours: DataFrame, payments: DataFrame) -> DataFrame:
    """Each live clock hour beside the archive's payment count for the same hour."""
    archive_hours = payments.groupBy(hour_start(F.col("event_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("archive_count"))
    return live_hours.join(archive_hours, "window_start", "left").select(
        "window_start",
        F.col("txn_count").alias("stream_count"),
        F.coalesce("archive_count", F.lit(0)).cast("bigint").alias("archive_count"),
    )


def stream_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_with_archive(topic_hour_counts(spark, tables_dir), archive_payments(spark, tables_dir))


def beside_weekday_hour_average(live_hours: DataFrame, year_dayofweek_hour: DataFrame, year: int = 2015) -> DataFrame:
    """Each live clock hour beside the historical weekday-hour average of ``year``."""
    avg = reports.weekday_hour_average(reports.hour_weekday_profile(year_dayofweek_hour, year), year)
    live = live_hours.select(
        "window_start",
        weekday(F.col("window_start")).alias("weekday"),
        F.hour("window_start").alias("hour"),
        "txn_count",
    )
    # The averages have at most 7 x 24 rows: a fixed bound, safe to broadcast.
    return live.join(F.broadcast(avg), ["weekday", "hour"], "left").select(
        "window_start", "weekday", "hour", "txn_count", F.col("avg_count").alias("hist_avg"))


def live_vs_weekday_hour_average(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    base = counts.count_by_year_dayofweek_hour(archive_payments(spark, tables_dir))
    return beside_weekday_hour_average(topic_hour_counts(spark, tables_dir), base, year)


def replay_counter(day_lines_df: DataFrame, unit: str = "hour") -> DataFrame:
    """A day's lines through the live counter in replay order: file asc, line desc."""
    timed = parse_messages(day_lines_df.select("file_path", "line_no", "value"))
    day_ticks = timed.where(F.col("event_time").isNotNull()).select("file_path", "line_no", "event_time")
    ordered = ordinal(day_ticks, [F.col("file_path").asc(), F.col("line_no").desc()], "_pos")
    keyed = ordered.withColumn("_key", counter_key(F.col("event_time"), unit))
    counted = run_count(keyed, [], "_pos", "_key")
    return counted.select("file_path", "line_no", "event_time", "counting")


def replay_day_hour_counter(spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    return replay_counter(day_lines(archive_lines(spark, tables_dir), day))


def topic_wide_counter(messages: DataFrame, unit: str = "hour") -> DataFrame:
    """One counter over all partitions, in arrival order (ingest time, partition, offset)."""
    timed = parse_messages(messages).where(F.col("event_time").isNotNull())
    ordered = ordinal(
        timed.select("source_partition", "seq", "ingest_time", "event_time"),
        [F.col("ingest_time").asc(), F.col("source_partition").asc(), F.col("seq").asc()],
        "arrival",
    )
    keyed = ordered.withColumn("_key", counter_key(F.col("event_time"), unit))
    counted = run_count(keyed, [], "arrival", "_key")
    return counted.select("arrival", "source_partition", "seq", "event_time", "counting")


def topic_wide_run_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_wide_counter(stream_messages(spark, tables_dir))
