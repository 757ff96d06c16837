"""Payments stored together with their records, for reports on fields that the count tables don't have.

A record is kept as a VARIANT, whose usual fields Spark stores as columns of
their own.  So the JSON text is parsed once, when it is loaded, and a report reads
the fields that it names and no others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators import forecast, habits
from paytally.operators.parse import PAYMENT_COLUMNS, parse_lines
from paytally.plans.inputs import archive_lines, archive_payments
from paytally.session import run_dir
from paytally.sources import tables

RECORDS_SCHEMA = "file_path STRING, line_no BIGINT, sender_id BIGINT, receiver_id BIGINT, event_time TIMESTAMP_NTZ, record VARIANT, year INT"


def ingest_records(lines: DataFrame, root: str) -> str:
    """Store the valid payments of archive lines by year, each with its ``record``; returns the snapshot's folder."""
    parsed = parse_lines(lines, record=True).where(F.col("reason").isNull())
    return tables.write_snapshot(parsed.select(*PAYMENT_COLUMNS, "record", F.year("event_time").alias("year")), root, ["year"])


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored payments with their ``record``; every report on payments takes them."""
    return tables.read_table(spark, root, RECORDS_SCHEMA)


def text_field(path: str) -> Column:
    """The string at ``path`` of a record; null if there is none or it is of another type."""
    value = F.try_variant_get("record", path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("record", path, "string"))


def message_terms_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words and emoji of payment messages per year, from stored records."""
    root = f"{run_dir(spark, 'message_terms_per_year')}/records"
    ingest_records(archive_lines(spark, tables_dir), root)
    return habits.message_terms(read_records(spark, root).withColumn("message", text_field("$.message")))


def sender_payment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return habits.sender_payment_gaps(archive_payments(spark, tables_dir))


def connected_users_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return habits.connected_users(archive_payments(spark, tables_dir))


def hourly_payment_forecast(spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2017, 12, 4)) -> DataFrame:
    return forecast.hourly_forecast(archive_payments(spark, tables_dir), start)
