"""Batch jobs over the payment archive: ingest, quarantine, count tables, replay order.

Each ``(spark, tables_dir)`` function reads the tables folder, runs its job
and returns the result as a DataFrame.  Jobs that store tables write them
under a fresh folder inside the session's shared folder and return what
they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators import counts
from paytally.operators.parse import PAYMENT_COLUMNS, parse_lines, parse_messages, rejected_lines, valid_payments
from paytally.operators.quality import duplicate_archive_lines as _duplicates
from paytally.operators.quality import parse_quality_by_file as _quality
from paytally.operators.sequence import ordinal
from paytally.plans.inputs import archive_lines, archive_payments, parsed_archive
from paytally.session import run_dir, shared_dir
from paytally.sources import catalog, tables
from paytally.sources.archive import day_lines, is_day_file, read_lines_text
from paytally.sources.topic import publish

DEFAULT_DAY = "2017-06-15"

PAYMENTS_SCHEMA = ("file_path STRING, line_no BIGINT, sender_id BIGINT, receiver_id BIGINT, "
                   "event_time TIMESTAMP_NTZ, year INT")
QUARANTINE_SCHEMA = "file_path STRING, line_no BIGINT, value STRING, reason STRING"

# Schemas of the six stored count tables.
COUNT_TABLE_SCHEMAS = {
    "year_dayofweek_hour": "year INT, dayofweek INT, hour INT, txn_count BIGINT",
    "dayofweek_hour": "dayofweek INT, hour INT, txn_count BIGINT",
    "hour": "hour INT, txn_count BIGINT",
    "year_sender": "year INT, sender_id BIGINT, txn_count BIGINT",
    "year_receiver": "year INT, receiver_id BIGINT, txn_count BIGINT",
    "year_user": "year INT, user_id BIGINT, txn_count BIGINT",
}


def _with_year(payments: DataFrame) -> DataFrame:
    return payments.withColumn("year", F.year("event_time"))


# ---------------------------------------------------------------- ingest


def ingest_archive(lines: DataFrame, payments_root: str, quarantine_root: str) -> dict[str, str]:
    """Parse the archive once; store valid payments by year and quarantine the rest.

    Each table is written as a new snapshot, so a rerun over the same
    archive stores the same content again.  Returns the snapshot folders.
    """
    # Only rejected lines need their text after the parse.
    text = F.when(F.col("reason").isNotNull(), F.col("value"))
    parsed = parse_lines(lines).withColumn("value", text).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = tables.write_snapshot(_with_year(valid_payments(parsed)), payments_root, ["year"])
        quarantined = tables.write_snapshot(rejected_lines(parsed), quarantine_root)
    finally:
        parsed.unpersist()
    return {"payments": stored, "quarantine": quarantined}


def ingest_day(lines: DataFrame, day: str | dt.date, payments_root: str) -> dict[str, int]:
    """Append the valid payments of one day's files to the stored payments table.

    Only the day's files are read.  Keys ``(file_path, line_no)`` already
    stored are skipped, so loading a day twice adds nothing.
    """
    spark = lines.sparkSession
    tables.ensure_table(spark, payments_root, PAYMENTS_SCHEMA, ["year"])
    fresh = _with_year(valid_payments(parse_lines(day_lines(lines, day))))
    # All keys lie in the day's own files, so no other stored payment is compared.
    return tables.insert_ignore(fresh, payments_root, ["file_path", "line_no"], ["year"], PAYMENTS_SCHEMA,
                                among=is_day_file(F.col("file_path"), day))


def ingest_day_text(spark: SparkSession, archive_root: str, day: str | dt.date, payments_root: str) -> dict[str, int]:
    """Append one day's payments from JSON-lines text files; only that day's files are read.

    Text lines have no number, so a file is loaded as a whole: files that have
    stored payments already are skipped.
    """
    tables.ensure_table(spark, payments_root, PAYMENTS_SCHEMA, ["year"])
    fresh = _with_year(valid_payments(parse_lines(read_lines_text(spark, archive_root, day))))
    return tables.insert_ignore(fresh, payments_root, ["file_path"], ["year"], PAYMENTS_SCHEMA,
                                among=is_day_file(F.col("file_path"), day))


def read_payments(spark: SparkSession, payments_root: str) -> DataFrame:
    return tables.read_table(spark, payments_root, PAYMENTS_SCHEMA).select(*PAYMENT_COLUMNS)


def payments_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole archive and return the stored payments."""
    root = run_dir(spark, "payments_ingest")
    ingest_archive(archive_lines(spark, tables_dir), f"{root}/payments", f"{root}/quarantine")
    return read_payments(spark, f"{root}/payments")


def archive_rejects_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole archive and return the quarantined lines."""
    root = run_dir(spark, "archive_rejects_quarantine")
    ingest_archive(archive_lines(spark, tables_dir), f"{root}/payments", f"{root}/quarantine")
    return tables.read_table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def day_file_ingest(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Load one day's files into a payments table and return that day's stored payments."""
    root = f"{run_dir(spark, 'day_file_ingest')}/payments"
    ingest_day(archive_lines(spark, tables_dir), day, root)
    return read_payments(spark, root)


# ----------------------------------------------------------- count tables


def load_count_tables(payments: DataFrame, tables_by_name: dict[str, str]) -> dict[str, dict[str, int]]:
    """The batch job: six count tables, created when missing and filled with insert-ignore.

    ``tables_by_name`` maps the names of ``COUNT_TABLE_SCHEMAS`` to tables of
    the catalog.  All six are counted in one pass over the payments.  Tables
    created here are bucketed by their keys, so a rerun shuffles the fresh
    counts alone, not what is stored.
    """
    spark = payments.sparkSession
    shared_dir(spark)
    for name, table in tables_by_name.items():
        catalog.ensure_bucketed(spark, table, COUNT_TABLE_SCHEMAS[name], counts.COUNT_TABLE_KEYS[name])
    counted = counts.count_all_tables(payments).checkpoint(eager=True)

    def load(item: tuple[str, str]) -> tuple[str, dict[str, int]]:
        name, table = item
        return name, catalog.insert_unseen(counts.one_count_table(counted, name), table, counts.COUNT_TABLE_KEYS[name])

    # The six writes are independent jobs; submitting them together lets the
    # scheduler overlap their stages.  Any failure is raised here.
    with ThreadPoolExecutor(max_workers=6) as pool:
        return dict(pool.map(load, tables_by_name.items()))


def count_table_summary(spark: SparkSession, tables_by_name: dict[str, str]) -> DataFrame:
    """One row per stored count table: its key count and the sum of its counts."""
    return reduce(DataFrame.unionByName, [
        spark.table(table).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("txn_count"), F.lit(0)).cast("bigint").alias("txn_total"),
        )
        for name, table in tables_by_name.items()
    ])


def archive_count_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the count-table job into an empty target and summarize the six tables."""
    stored = {}
    for name, schema in COUNT_TABLE_SCHEMAS.items():
        stored[name], path = catalog.new_table(spark, f"counts_{name}")
        catalog.ensure_bucketed(spark, stored[name], schema, counts.COUNT_TABLE_KEYS[name], path=path)
    load_count_tables(archive_payments(spark, tables_dir), stored)
    return count_table_summary(spark, stored)


def merge_insert_ignore(fresh: DataFrame, stored_root: str, keys: list[str], schema: str) -> dict[str, int]:
    """Merge fresh counts into a stored count table, adding only unseen keys."""
    return tables.insert_ignore(fresh, stored_root, keys, schema=schema)


def merge_upsert(fresh: DataFrame, stored_root: str, keys: list[str], schema: str) -> str:
    """Replace stored counts with fresh ones, keeping stored keys that have no fresh count."""
    return tables.upsert(fresh, stored_root, keys, schema=schema)


# ---------------------------------------------------------- replay order


def chronological(payments: DataFrame) -> DataFrame:
    """Valid payments oldest first with a gap-free position ``ord``."""
    order = [F.col("event_time").asc(), F.col("file_path").asc(), F.col("line_no").asc()]
    return ordinal(payments, order, "ord").select("ord", *PAYMENT_COLUMNS)


def chronological_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chronological(archive_payments(spark, tables_dir))


def backfill_order(day_lines_df: DataFrame) -> DataFrame:
    """A day's lines in publish order: valid created_time ascending, other lines last."""
    timed = parse_messages(day_lines_df.select("file_path", "line_no", "value"))
    order = [F.col("event_time").asc_nulls_last(), F.col("file_path").asc(), F.col("line_no").asc()]
    return ordinal(timed, order, "ord").select("ord", "value")


def backfill_day(lines: DataFrame, day: str | dt.date, target: str, fmt: str = "parquet", **options: str) -> None:
    """Publish one day's lines as keyless messages, oldest payment first."""
    ordered = backfill_order(day_lines(lines, day))
    publish(ordered.sortWithinPartitions("ord"), target, fmt, **options)


def topic_backfill_from_archive(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Backfill one day into a message folder and return what was published."""
    target = f"{run_dir(spark, 'topic_backfill_from_archive')}/messages"
    backfill_day(archive_lines(spark, tables_dir), day, target)
    return spark.read.parquet(target).select("ord", "value")


# ------------------------------------------------------------ line checks


def parse_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quality(parsed_archive(spark, tables_dir))


def duplicate_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _duplicates(archive_lines(spark, tables_dir))
