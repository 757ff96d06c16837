"""The live jobs over the payment topic.

Each ``start_*`` function takes a streaming DataFrame of raw messages
(``sources.topic.read_topic_kafka`` or ``read_topic_files``), an output
folder and a checkpoint folder, and starts a Structured Streaming query.
State, offsets and sink commits live in the checkpoint, so a query stopped
and started again continues without counting a message twice or losing one.
The default trigger fires every second, as the live chart refreshes.

The ``(spark, tables_dir)`` functions run a job over the stored topic log
read as a stream (all available data, then stop) and return its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytally.operators import counts
from paytally.operators.parse import parse_lines, parse_messages
from paytally.operators.parse import ticks as _ticks
from paytally.operators.ticks import (
    BOUND_SECONDS,
    bounded_clock_counts,
    clock_counts,
    latest_snapshot,
    live_points,
    snapshot_key_values,
)
from paytally.plans.inputs import archive_payments, table_path
from paytally.session import run_dir, shared_dir
from paytally.sources.archive import read_lines_text
from paytally.sources.tables import path_exists
from paytally.sources.topic import read_topic_files
from paytally.streaming.counters import count_runs_sink
from paytally.streaming.sinks import (
    LANDED_SCHEMA,
    batch_sink,
    current_table_sink,
    day_files_sink,
    partition_overwrite_sink,
    read_partitioned,
)

EVERY_SECOND = {"processingTime": "1 second"}
EVERY_MINUTE = {"processingTime": "1 minute"}
ALL_AVAILABLE = {"availableNow": True}

SNAPSHOT_SCHEMA = "source_partition INT, year INT, month INT, date INT, dayofweek INT, hour INT, min INT, sec INT, counting BIGINT"
KEY_VALUE_SCHEMA = "source_partition INT, key STRING, value BIGINT"
TALLY_SCHEMA = "source_partition INT, messages BIGINT, ticks BIGINT, rejected BIGINT"
USER_DAY_SCHEMA = "date DATE, user_id BIGINT, sent BIGINT, received BIGINT"
CLOCK_SCHEMA = "window_start TIMESTAMP_NTZ, txn_count BIGINT"
POINT_SCHEMA = "source_partition INT, seq BIGINT, x BIGINT, y BIGINT, point STRING"


# State lives in RocksDB on the executors' disks, with only its changes written at each micro-batch, so it can outgrow their memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict, mode: str, batch_fn) -> StreamingQuery:
    for key, value in STATE_CONF.items():
        df.sparkSession.conf.set(key, value)
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).foreachBatch(batch_fn).start()


# ----------------------------------------------------------- run counters


def start_snapshot(messages: DataFrame, target: str, checkpoint: str, unit: str = "hour",
                   layout: str = "rows", trigger: dict = EVERY_SECOND) -> StreamingQuery:
    """Running counter per partition; publish each partition's latest snapshot.

    ``layout="rows"`` writes one snapshot row per partition,
    ``layout="key_values"`` eight named entries per partition.  Only
    partitions with ticks in a micro-batch are rewritten.
    """
    def to_layout(batch: DataFrame) -> DataFrame:
        snap = latest_snapshot(batch)
        return snapshot_key_values(snap) if layout == "key_values" else snap

    return _start(_ticks(messages), f"{unit}_snapshot_{layout}", checkpoint, trigger, "append",
                  count_runs_sink(checkpoint, unit, partition_overwrite_sink(target, to_layout)))


def start_live_series(messages: DataFrame, target: str, checkpoint: str,
                      trigger: dict = EVERY_SECOND) -> StreamingQuery:
    """One chart point per tick from the hour counter, stored by micro-batch so that none is there twice."""
    store = batch_sink(target)
    return _start(_ticks(messages), "live_series", checkpoint, trigger, "append",
                  count_runs_sink(checkpoint, "hour", lambda counted, batch_id: store(live_points(counted), batch_id)))


# ------------------------------------------------------ clock-window counts


def start_clock_counts(messages: DataFrame, target: str, checkpoint: str, unit: str = "hour",
                       trigger: dict = EVERY_SECOND) -> StreamingQuery:
    """Ticks per clock hour or minute, updated as late ticks arrive.

    No watermark: a late tick counts in its own window however late it is.
    The state is one count per window, which grows with the time span
    covered, not with the message volume.
    """
    counted = clock_counts(_ticks(messages), unit)
    return _start(counted, f"clock_{unit}_counts", checkpoint, trigger, "update",
                  current_table_sink(target, CLOCK_SCHEMA))


def start_bounded_clock_counts(messages: DataFrame, target: str, checkpoint: str, bound_seconds: int = BOUND_SECONDS,
                               trigger: dict = EVERY_SECOND) -> StreamingQuery:
    """Ticks per clock hour on a topic that runs for years: state is kept for open hours only.

    An hour closes ``bound_seconds`` after its end, by the ticks' own time.  Its
    count stays in the output table; ticks that arrive later still may be refused.
    """
    counted = bounded_clock_counts(parse_messages(messages), bound_seconds)
    return _start(counted, "bounded_clock_hour_counts", checkpoint, trigger, "update",
                  current_table_sink(target, CLOCK_SCHEMA))


def history_schema(keys: list[str]) -> str:
    """Columns of the live counts beside a history keyed on ``keys``."""
    return ", ".join(["window_start TIMESTAMP_NTZ", *[f"{k} INT" for k in keys], "txn_count BIGINT", "hist_count BIGINT"])


def start_live_vs_history(messages: DataFrame, history: DataFrame, keys: list[str], target: str,
                          checkpoint: str, trigger: dict = EVERY_SECOND) -> StreamingQuery:
    """Live clock-hour counts joined, batch by batch, to a static history table.

    ``history`` holds ``keys`` plus ``hist_count``, keyed on hour of day or
    on (dayofweek, hour); it has at most 168 rows, a fixed bound, so it is
    read once, kept, and broadcast.
    """
    shared_dir(history.sparkSession)
    hist = F.broadcast(history.checkpoint(eager=True))
    live = clock_counts(_ticks(messages), "hour")

    def with_history(batch: DataFrame) -> DataFrame:
        keyed = batch.select(
            "window_start",
            *[(F.hour("window_start") if k == "hour" else (F.dayofweek("window_start") - 1)).alias(k) for k in keys],
            "txn_count",
        )
        return keyed.join(hist, keys, "left").select("window_start", *keys, "txn_count", "hist_count")

    return _start(live, "live_vs_history", checkpoint, trigger, "update",
                  current_table_sink(target, history_schema(keys), with_history))


# ------------------------------------------------------------ message tally


def start_message_tally(messages: DataFrame, target: str, checkpoint: str,
                        trigger: dict = EVERY_SECOND) -> StreamingQuery:
    """Raw messages and usable ticks per partition; malformed messages only count as rejected.

    Each micro-batch's raw message count is also recorded, before parsing, as
    the observed metric ``raw_messages`` in the query's progress reports.
    """
    raw = messages.observe("raw_messages", F.count(F.lit(1)).alias("messages"))
    parsed = parse_messages(raw)
    tally = parsed.groupBy("source_partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count("event_time").alias("ticks"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("rejected", F.col("messages") - F.col("ticks"))

    return _start(tally, "message_tally", checkpoint, trigger, "update", partition_overwrite_sink(target, finish))


# ---------------------------------------------------------- payment landing


def _with_digest(messages: DataFrame) -> DataFrame:
    """The payments of topic messages; equal texts have equal digests."""
    parsed = parse_lines(messages, ("source_partition", "seq")).where(F.col("reason").isNull())
    return parsed.withColumn("digest", F.unhex(F.sha2("value", 256)))


def start_payments_landing(messages: DataFrame, target: str, checkpoint: str, trigger: dict = EVERY_MINUTE) -> StreamingQuery:
    """Store the topic's payments by year, once each, however often they are redelivered.

    Equal texts of one topic partition are deliveries of one payment; the first
    is kept.  The state holds every payment's digest, so stored payments are
    never read again.  A payment is new in the micro-batch whose start time its
    state began with; a micro-batch that runs again keeps its start time.
    """
    kept = F.min_by(F.struct("seq", "sender_id", "receiver_id", "event_time"), "seq").alias("kept")
    now = F.current_timestamp()
    payments = _with_digest(messages).withColumn("arrived", now).groupBy("source_partition", "digest").agg(kept, F.min("arrived").alias("first"))
    new = payments.where(F.col("first") == now).select("source_partition", "kept.*").withColumn("year", F.year("event_time"))
    return _start(new, "payments_landing", checkpoint, trigger, "update", batch_sink(target, "year"))


def start_quarantine(messages: DataFrame, target: str, checkpoint: str, trigger: dict = EVERY_MINUTE) -> StreamingQuery:
    """Store the topic's messages that are not payments, with the reason."""
    parsed = parse_lines(messages, ("source_partition", "seq"))
    rejected = parsed.where(F.col("reason").isNotNull()).select("source_partition", "seq", "value", "reason")
    return _start(rejected, "quarantine", checkpoint, trigger, "append", batch_sink(target))


def start_user_day_counts(messages: DataFrame, target: str, checkpoint: str, trigger: dict = EVERY_MINUTE) -> StreamingQuery:
    """Payments sent and received per date and user, kept current; a redelivered payment counts once."""
    roles = F.array(
        F.struct(F.col("sender_id").alias("user_id"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
        F.struct(F.col("receiver_id").alias("user_id"), F.lit(0).alias("sent"), F.lit(1).alias("received")))
    once = _with_digest(messages).dropDuplicates(["source_partition", "digest"])
    counted = once.select(F.to_date("event_time").alias("date"), F.inline(roles)).groupBy("date", "user_id").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    return _start(counted, "user_day_counts", checkpoint, trigger, "update",
                  current_table_sink(target, USER_DAY_SCHEMA, keys=("date", "user_id")))


def start_archiving(messages: DataFrame, archive_root: str, checkpoint: str, trigger: dict = EVERY_MINUTE) -> StreamingQuery:
    """Write the topic's messages to daily JSON-lines files, as the payment archive keeps them.

    A message goes to the files of the UTC date on which it arrived, valid
    payment or not; tombstones are left out.  Line breaks inside a text become spaces.
    """
    lines = messages.where(F.col("value").isNotNull()).select(
        F.expr("date_from_unix_date(int(floor(unix_seconds(ingest_time) / 86400)))").alias("day"), "seq",
        F.translate("value", "\n\r", "  ").alias("value"))
    return _start(lines, "topic_archive", checkpoint, trigger, "append", day_files_sink(archive_root))


# --------------------------------------------------- runs over the stored log


def _run(spark: SparkSession, tables_dir: str, name: str, start, table: str = "stream_messages") -> str:
    root = run_dir(spark, name)
    messages = read_topic_files(spark, table_path(tables_dir, table))
    query = start(messages, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return f"{root}/out"


def stream_hour_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream_hour_snapshot",
               lambda m, o, c: start_snapshot(m, o, c, "hour", trigger=ALL_AVAILABLE))
    return read_partitioned(spark, out, SNAPSHOT_SCHEMA)


def stream_minute_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream_minute_snapshot",
               lambda m, o, c: start_snapshot(m, o, c, "minute", trigger=ALL_AVAILABLE))
    return read_partitioned(spark, out, SNAPSHOT_SCHEMA)


def stream_snapshot_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream_snapshot_key_values",
               lambda m, o, c: start_snapshot(m, o, c, "hour", "key_values", ALL_AVAILABLE))
    return read_partitioned(spark, out, KEY_VALUE_SCHEMA)


def stream_live_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream_live_series",
               lambda m, o, c: start_live_series(m, o, c, ALL_AVAILABLE))
    return read_partitioned(spark, out, POINT_SCHEMA)


def stream_clock_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream_clock_hour_counts",
               lambda m, o, c: start_clock_counts(m, o, c, "hour", ALL_AVAILABLE))
    return read_partitioned(spark, out, CLOCK_SCHEMA)


def stream_clock_hour_counts_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock-hour counts of the long topic log with the default lateness bound."""
    out = _run(spark, tables_dir, "stream_clock_hour_counts_bounded",
               lambda m, o, c: start_bounded_clock_counts(m, o, c, trigger=ALL_AVAILABLE), "topic_log")
    return read_partitioned(spark, out, CLOCK_SCHEMA)


def stream_clock_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream_clock_minute_counts",
               lambda m, o, c: start_clock_counts(m, o, c, "minute", ALL_AVAILABLE))
    return read_partitioned(spark, out, CLOCK_SCHEMA)


def stream_message_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream_message_tally",
               lambda m, o, c: start_message_tally(m, o, c, ALL_AVAILABLE))
    return read_partitioned(spark, out, TALLY_SCHEMA)


def stream_payments_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of the long topic log, each stored once; other messages are set aside."""
    _run(spark, tables_dir, "stream_quarantine", lambda m, o, c: start_quarantine(m, o, c, ALL_AVAILABLE), "topic_log")
    out = _run(spark, tables_dir, "stream_payments_landing",
               lambda m, o, c: start_payments_landing(m, o, c, ALL_AVAILABLE), "topic_log")
    return read_partitioned(spark, out, LANDED_SCHEMA)


def stream_user_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments sent and received per date and user of the long topic log."""
    out = _run(spark, tables_dir, "stream_user_day_counts",
               lambda m, o, c: start_user_day_counts(m, o, c, ALL_AVAILABLE), "topic_log")
    return read_partitioned(spark, out, USER_DAY_SCHEMA)


def topic_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long topic log written as archive files, and their lines read back."""
    out = _run(spark, tables_dir, "topic_archive_files", lambda m, o, c: start_archiving(m, o, c, ALL_AVAILABLE), "topic_log")
    if not path_exists(spark, out):
        return spark.createDataFrame([], "file_date DATE, value STRING")
    day = F.regexp_extract("file_path", r"_(\d{4}_\d{2}_\d{2})-", 1)
    return read_lines_text(spark, out).select(F.to_date(day, "yyyy_MM_dd").alias("file_date"), "value")


def hour_history(payments: DataFrame) -> DataFrame:
    """Archive payments per hour of day, as ``(hour, hist_count)``."""
    dh = counts.count_by_dayofweek_hour(counts.count_by_year_dayofweek_hour(payments))
    return counts.count_by_hour(dh).withColumnRenamed("txn_count", "hist_count")


def dayofweek_hour_history(payments: DataFrame) -> DataFrame:
    """Archive payments per (dayofweek Sunday=0, hour), as ``hist_count``."""
    dh = counts.count_by_dayofweek_hour(counts.count_by_year_dayofweek_hour(payments))
    return dh.withColumnRenamed("txn_count", "hist_count")


def stream_live_vs_hour_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = hour_history(archive_payments(spark, tables_dir))
    out = _run(spark, tables_dir, "stream_live_vs_hour_history",
               lambda m, o, c: start_live_vs_history(m, history, ["hour"], o, c, ALL_AVAILABLE))
    return read_partitioned(spark, out, history_schema(["hour"]))


def stream_live_vs_dayofweek_hour_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = dayofweek_hour_history(archive_payments(spark, tables_dir))
    out = _run(spark, tables_dir, "stream_live_vs_dayofweek_hour_history",
               lambda m, o, c: start_live_vs_history(m, history, ["dayofweek", "hour"], o, c, ALL_AVAILABLE))
    return read_partitioned(spark, out, history_schema(["dayofweek", "hour"]))
