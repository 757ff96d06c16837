"""Micro-batch writers for the live jobs (used through ``foreachBatch``).

Each writer is idempotent per micro-batch, so a batch replayed after a
failure rewrites the same files instead of adding to them:

* snapshots are written with dynamic partition overwrite by
  ``source_partition``: only partitions with ticks in the batch are
  replaced, the others keep their last snapshot;
* changing clock counts live in one current table partitioned by date: only
  dates with changed windows are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.sources.archive import day_file_prefix
from paytally.sources.tables import move_files, partition_files, path_exists


def overwrite_partitions(df: DataFrame, target: str, *partition_cols: str) -> None:
    """Replace the partitions present in ``df``; keep all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(target))


def partition_overwrite_sink(target: str, transform: Callable[[DataFrame], DataFrame]):
    """foreachBatch function: transform the batch and overwrite the partitions it touches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(transform(batch), target, "source_partition")

    return write


def batch_sink(target: str, *partition_cols: str):
    """Function of a micro-batch's rows and id: store them under the id, in place of what the same batch wrote before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), target, *partition_cols, "batch_id")

    return write


def current_table_sink(target: str, schema: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                       keys: Sequence[str] = ("window_start",)):
    """foreachBatch function: keep one row per ``keys``, rewriting only the dates that a batch touches.

    The first key is a time or a date.  The new content of the dates is first
    stored beside the table.  A batch that failed while it replaced them finds
    it there when it runs again, so rows that only the old files held are never
    lost.
    """
    pending = f"{target.rstrip('/')}-pending"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        full = f"{schema}, window_date DATE"
        prepared = path_exists(spark, f"{pending}/_SUCCESS") and not spark.read.schema("batch_id BIGINT").parquet(
            pending).where(F.col("batch_id") == batch_id).isEmpty()
        if not prepared:
            rows = (transform(batch) if transform else batch).withColumn("window_date", F.to_date(keys[0])).persist()
            stored = _written(spark, target, full).join(rows.select("window_date").distinct(), "window_date", "left_semi")
            kept = stored.join(rows.select(*keys), list(keys), "left_anti")
            rows.unionByName(kept).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
                "partitionOverwriteMode", "static").parquet(pending)
            rows.unpersist()
        merged = spark.read.schema(f"{full}, batch_id BIGINT").parquet(pending).drop("batch_id")
        overwrite_partitions(merged.repartition("window_date"), target, "window_date")

    return write


def day_files_sink(archive_root: str, file_offsets: int = 1 << 20):
    """foreachBatch function: write ``(day, seq, value)`` as lines of the archive's daily text files, each in order of ``seq``.

    Each micro-batch adds one file for a day, or several of about
    ``file_offsets`` messages if the day has more; how far apart their offsets
    lie does not matter.  Files are written beside the archive and then moved to
    their place, whose name depends on the messages alone: a batch that runs
    again replaces them.
    """
    staging = f"{archive_root.rstrip('/')}-staging"

    def write(batch: DataFrame, batch_id: int) -> None:
        # One row for each day.
        days = batch.groupBy("day").agg(F.ceil(F.count(F.lit(1)) / file_offsets).alias("files"))
        lines = batch.join(F.broadcast(days), "day", "left").withColumn("file", F.format_string("%s-%d", F.col("day").cast("string"), F.expr("pmod(xxhash64(seq), files)")))
        placed = lines.repartition("file").sortWithinPartitions("file", "seq").select("file", "value")
        placed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("file").text(staging)
        moves = []
        for path, file in partition_files(batch.sparkSession, staging, ["file"]):
            day, _, part = file.rpartition("-")
            moves.append((path, f"{archive_root.rstrip('/')}/{day_file_prefix(day)}-{batch_id:08d}{int(part):010d}.json"))
        move_files(batch.sparkSession, moves)

    return write


LANDED_SCHEMA = "source_partition INT, seq BIGINT, sender_id BIGINT, receiver_id BIGINT, event_time TIMESTAMP_NTZ"
# The same with the columns that the files are stored by.
LANDED_FILES_SCHEMA = f"{LANDED_SCHEMA}, year INT, batch_id BIGINT"
QUARANTINE_SCHEMA = "source_partition INT, seq BIGINT, value STRING, reason STRING, batch_id BIGINT"


def join_landed_files(spark: SparkSession, target: str, new_target: str) -> None:
    """Copy the landed payments in ``target`` into few large files.

    Each micro-batch adds small files, which a long-running job should join now
    and then: stop it, join its files, and start it on ``new_target`` with the
    same checkpoint.  The newest batch stays apart, as the restarted job may run
    it again and then replaces it.  The old folder is left as it is.
    """
    rows = _written(spark, target, LANDED_FILES_SCHEMA)
    newest = rows.agg(F.max("batch_id")).first()[0]
    joined = rows.withColumn("batch_id", F.when(F.col("batch_id") == newest, F.col("batch_id")).otherwise(F.lit(-1).cast("bigint")))
    # Ranges of offsets, so that a year of any size is spread over the tasks and read back in order.
    joined.repartitionByRange("year", "batch_id", "source_partition", "seq").write.partitionBy("year", "batch_id").parquet(new_target)


def _written(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """What a sink has written so far; empty before its first batch with rows."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


def read_partitioned(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """A partition-overwritten table with the columns of ``schema``, in its order."""
    return _written(spark, target, schema).select(*[c.split()[0] for c in schema.split(", ")])
