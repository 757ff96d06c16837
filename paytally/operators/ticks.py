"""Batch operators over ticks: clock windows, run counters and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.calendar import day_of_week, seconds_since_midnight
from paytally.operators.sequence import prior_max, run_count

# Time field each live counter compares between consecutive ticks.
COUNTER_UNITS = ("hour", "minute")

# How late a tick may be before a bounded clock count may refuse it.
BOUND_SECONDS = 600
# A tick dated further than this past its own arrival is taken for a wrong date.
MAX_AHEAD_SECONDS = 86400
# Year 0 and 1970, in seconds from each other.
YEAR_0_TO_1970 = 719528 * 86400


def hour_start(t: Column) -> Column:
    """Start of the clock hour holding ``t`` (TIMESTAMP_NTZ, no zone involved)."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def minute_start(t: Column) -> Column:
    """Start of the clock minute holding ``t``."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def window_start(t: Column, unit: str) -> Column:
    return hour_start(t) if unit == "hour" else minute_start(t)


def counter_key(t: Column, unit: str) -> Column:
    """The field a counter compares: hour of day or minute of the hour."""
    if unit not in COUNTER_UNITS:
        raise ValueError(f"unit must be one of {COUNTER_UNITS}")
    return F.hour(t) if unit == "hour" else F.minute(t)


def clock_counts(ticks: DataFrame, unit: str = "hour") -> DataFrame:
    """Ticks per clock hour or minute ``(window_start, txn_count)``."""
    return ticks.groupBy(window_start(F.col("event_time"), unit).alias("window_start")).agg(
        F.count(F.lit(1)).alias("txn_count"))


def timed_arrivals(parsed: DataFrame) -> DataFrame:
    """Ticks of parsed messages as ``(source_partition, at, arrived, dated_ahead)``.

    ``at`` is the tick's time in seconds since year 0 and ``arrived`` its
    message's arrival in microseconds since then, both taken as UTC.
    ``dated_ahead`` marks ticks dated over a day after they arrived.
    """
    at = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_time) + {YEAR_0_TO_1970}L")
    arrived = F.unix_micros("ingest_time") + F.lit(YEAR_0_TO_1970 * 1000000)
    ahead = F.col("at") * 1000000 > F.col("arrived") + MAX_AHEAD_SECONDS * 1000000
    ticks = parsed.where(F.col("event_time").isNotNull())
    return ticks.select("source_partition", at.alias("at"), arrived.alias("arrived")).withColumn("dated_ahead", ahead)


def from_year_0(seconds: Column) -> Column:
    """The local time that lies ``seconds`` after the start of year 0."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(seconds - YEAR_0_TO_1970).cast("decimal(18,6)"))


def bounded_clock_counts(parsed: DataFrame, bound_seconds: int = BOUND_SECONDS) -> DataFrame:
    """Streaming ticks per clock hour ``(window_start, txn_count)``, forgetting hours once they are closed.

    An hour is closed when a tick dated ``bound_seconds`` or more past its end
    has arrived.  Ticks dated over a day ahead of their arrival are refused, since
    one wrong date would close every hour before it.
    """
    # A watermark starts in 1970 and would refuse earlier ticks, so the clock here starts in year 0.
    clock = timed_arrivals(parsed).where(~F.col("dated_ahead")).select(F.timestamp_seconds("at").alias("clock"))
    counted = clock.withWatermark("clock", f"{bound_seconds} seconds").groupBy(F.window("clock", "1 hour")).agg(
        F.count(F.lit(1)).alias("txn_count"))
    return counted.select(from_year_0(F.unix_seconds("window.start")).alias("window_start"), "txn_count")


def ticks_beyond_bound(arrivals: DataFrame, bound_seconds: int = BOUND_SECONDS) -> DataFrame:
    """Per partition and clock hour, the ticks that came after the hour was closed, and how overdue they were.

    Takes stored :func:`timed_arrivals`, which are read several times.  What
    decides an hour's closing, the first arrival of each event second, is aggregated
    before anything is ordered, so the one window without partitions runs over
    a row per clock hour.
    """
    hour = F.floor(F.col("at") / 3600)
    step = 3600 * 1000000
    first = arrivals.where(~F.col("dated_ahead")).groupBy("at").agg(F.min("arrived").alias("arrived"))
    closing = first.select((F.floor((F.col("at") - bound_seconds) / 3600) - 1).alias("hour"), "arrived")
    known = arrivals.select(hour.alias("hour"), F.lit(None).cast("bigint").alias("arrived")).distinct()
    by_hour = closing.unionByName(known).groupBy("hour").agg(F.min("arrived").alias("arrived"))
    closed = by_hour.select("hour", F.min("arrived").over(Window.orderBy(F.col("hour").desc())).alias("closed_at"))

    late = F.col("arrived") >= F.col("closed_at")
    hours = arrivals.withColumn("hour", hour).join(closed, "hour").groupBy("source_partition", "hour").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(late).alias("late_ticks"), F.max(F.when(late, F.col("arrived"))).alias("last"))
    hours = hours.where("late_ticks > 0").withColumn("slot", F.floor(F.col("last") / step))

    # The newest time seen by the last late tick: from earlier arrival hours as a whole, and from its own up to it.
    slots = first.withColumn("slot", F.floor(F.col("arrived") / step))
    newest = slots.groupBy("slot").agg(F.max("at").alias("newest")).unionByName(
        hours.select("slot", F.lit(None).cast("bigint").alias("newest")).distinct()).groupBy("slot").agg(F.max("newest").alias("newest"))
    before = newest.select("slot", F.max("newest").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    within = hours.join(slots.withColumnRenamed("arrived", "seen"), "slot").where("seen <= last").groupBy("source_partition", "hour").agg(
        F.max("at").alias("within"))
    found = hours.join(before, "slot").join(within, ["source_partition", "hour"], "left")
    return found.select(
        "source_partition", from_year_0(F.col("hour") * 3600).alias("window_start"), "ticks", "late_ticks",
        (F.greatest("before", "within") - (F.col("hour") + 1) * 3600).alias("overdue_seconds"))


def run_count_history(ticks: DataFrame, unit: str = "hour") -> DataFrame:
    """The live counter's value after every tick, recomputed over a stored log."""
    keyed = ticks.withColumn("_key", counter_key(F.col("event_time"), unit))
    counted = run_count(keyed, ["source_partition"], "seq", "_key")
    return counted.select("source_partition", "seq", "event_time", "counting")


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks older than a tick with a smaller seq in the same partition, with the lag."""
    with_max = prior_max(ticks, ["source_partition"], "seq", "event_time", "_newest_before")
    return with_max.where(F.col("event_time") < F.col("_newest_before")).select(
        "source_partition",
        "seq",
        "event_time",
        F.timestamp_diff("SECOND", F.col("event_time"), F.col("_newest_before")).cast("bigint").alias("lag_seconds"),
    )


def counter_vs_window(counted: DataFrame) -> DataFrame:
    """Per partition and clock hour: the counter's last value there and the true tick count."""
    return counted.groupBy("source_partition", hour_start(F.col("event_time")).alias("window_start")).agg(
        F.max_by("counting", "seq").alias("last_counting"),
        F.count(F.lit(1)).alias("window_count"),
    )


def snapshot_fields(t: Column) -> list[Column]:
    """The snapshot's time parts of a tick: year, month, date, dayofweek, hour, min, sec."""
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("date"),
        day_of_week(t).alias("dayofweek"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("min"),
        F.second(t).alias("sec"),
    ]


SNAPSHOT_KEYS = ("year", "month", "date", "day of week", "hour", "min", "sec", "counting")


def latest_snapshot(counted: DataFrame) -> DataFrame:
    """Per partition, the time parts and counter of the tick with the highest seq."""
    last = F.max_by(F.struct("event_time", "counting"), "seq").alias("_last")
    latest = counted.groupBy("source_partition").agg(last)
    return latest.select(
        "source_partition", *snapshot_fields(F.col("_last.event_time")), F.col("_last.counting").alias("counting")
    )


def snapshot_key_values(snapshot: DataFrame) -> DataFrame:
    """The snapshot as eight ``(source_partition, key, value)`` rows per partition."""
    cols = ["year", "month", "date", "dayofweek", "hour", "min", "sec", "counting"]
    as_long = snapshot.select("source_partition", *[F.col(c).cast("bigint").alias(c) for c in cols])
    return as_long.unpivot("source_partition", cols, "key", "value").select(
        "source_partition",
        F.when(F.col("key") == "dayofweek", "day of week").otherwise(F.col("key")).alias("key"),
        "value",
    )


def live_points(counted: DataFrame) -> DataFrame:
    """Chart points: x seconds since midnight, y the counter, and the JSON point text."""
    x = seconds_since_midnight(F.col("event_time"))
    y = F.col("counting").cast("bigint")
    point = F.format_string('{"x": [%d], "y": [%d]}', x, y)
    return counted.select("source_partition", "seq", x.alias("x"), y.alias("y"), point.alias("point"))
