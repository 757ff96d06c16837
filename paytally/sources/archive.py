"""Reading the payment archive.

The archive is daily JSON-lines files under ``YYYY_MM/`` folders, named
``pay_YYYY_MM_DD-NN.json`` (a day may have several numbered shards).  It is
read either as a table of lines ``(file_path, line_no, value)`` or straight
from the text files.  Lines are always read as plain text; no schema is
inferred.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_PREFIX = "pay"


def read_lines_table(spark: SparkSession, path: str, num_partitions: int | None = None) -> DataFrame:
    """Archive lines stored as a table ``(file_path, line_no, value)``.

    A table of one file with one row group is read by one task.  Pass
    ``num_partitions`` to deal such a table out before it is parsed; that
    costs a shuffle of the raw text.
    """
    lines = spark.read.parquet(path).select("file_path", "line_no", "value")
    return lines if num_partitions is None else lines.repartition(num_partitions, "file_path", "line_no")


def read_lines_text(spark: SparkSession, root: str, day: str | dt.date | None = None) -> DataFrame:
    """Archive lines straight from the JSON-lines files under ``root``, of one ``day`` if given.

    Gives ``(file_path, line_no, value)`` with ``file_path`` relative to the
    root, as in the lines table.  Text files are split across tasks, so lines
    have no number: ``line_no`` is null, and rows are known by their file.
    Only the chosen day's files are listed and read.
    """
    files = f"{root.rstrip('/')}/*/{ARCHIVE_PREFIX}_*.json" if day is None else day_file_glob(root, day)
    return spark.read.schema("value STRING").text(files).select(
        F.regexp_extract(F.col("_metadata.file_path"), "([^/]+/[^/]+)$", 1).alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"), "value")


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def day_file_prefix(day: str | dt.date, prefix: str = ARCHIVE_PREFIX) -> str:
    """``YYYY_MM/pay_YYYY_MM_DD`` for a calendar day."""
    d = _as_date(day)
    return f"{d:%Y_%m}/{prefix}_{d:%Y_%m_%d}"


def day_file_glob(root: str, day: str | dt.date, prefix: str = ARCHIVE_PREFIX) -> str:
    """Glob of one day's shard files under an archive root; lists no other day."""
    return f"{root.rstrip('/')}/{day_file_prefix(day, prefix)}-*.json"


def is_day_file(file_path: Column, day: str | dt.date, prefix: str = ARCHIVE_PREFIX) -> Column:
    """True for the shard files of one day, matched on the path relative to the archive root.

    The ``startswith`` part is pushed into the Parquet scan, so row groups of
    other days are skipped; the pattern then checks the shard suffix.
    """
    head = day_file_prefix(day, prefix)
    pattern = "^" + head.replace(".", r"\.") + r"-[0-9]+\.json$"
    return file_path.startswith(head + "-") & file_path.rlike(pattern)


def day_lines(lines: DataFrame, day: str | dt.date, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """The lines of one day's files from a lines table."""
    return lines.where(is_day_file(F.col("file_path"), day, prefix))


def lines_since(lines: DataFrame, day: str | dt.date, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """The lines of all files dated ``day`` or later from a lines table.

    Paths sort by date, so the comparison is pushed into the scan and row
    groups of older files are skipped; the pattern then checks the name.
    """
    path = F.col("file_path")
    name = rf"^([0-9]{{4}}_[0-9]{{2}})/{prefix}_\1_[0-9]{{2}}-[0-9]+\.json$"
    return lines.where((path >= day_file_prefix(day, prefix)) & path.rlike(name))
