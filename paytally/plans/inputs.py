"""Locating the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.operators.parse import parse_lines, payments
from paytally.sources.archive import read_lines_table
from paytally.sources.topic import read_topic_log


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines_table(spark, table_path(tables_dir, "archive_lines"))


def parsed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(archive_lines(spark, tables_dir))


def archive_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments(archive_lines(spark, tables_dir))


def stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_log(spark, table_path(tables_dir, "stream_messages"))
