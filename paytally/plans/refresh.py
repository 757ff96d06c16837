"""Keeping stored count tables up to date from newly archived files alone."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators import counts
from paytally.operators.parse import payments
from paytally.sources import tables
from paytally.sources.archive import lines_since

# How the payments of new files are counted for each table.
REFRESHED = {
    "year_dayofweek_hour": counts.count_by_year_dayofweek_hour,
    "year_sender": counts.count_by_year_sender,
    "year_receiver": counts.count_by_year_receiver,
}


def refresh_count_tables(lines: DataFrame, since: str | dt.date, roots: dict[str, str]) -> dict[str, tuple[str, str]]:
    """Add the payments of files dated ``since`` or later to stored count tables.

    ``roots`` says where each table of ``REFRESHED`` to be updated is stored.
    A stored count grows by its key's new payments, a null count stays null,
    and unseen keys are added.  Older files are not read.  Each table
    remembers the files it has counted, so applying a file again changes
    nothing, also after a run that updated only some of the tables.  A file is
    counted as a whole: refresh once the day's files are complete.

    Returns each table's snapshot folders before and after; they are equal
    where there was nothing to add.
    """
    spark = lines.sparkSession
    recent = lines_since(lines, since)
    files = recent.select("file_path").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    fresh = payments(recent).persist(StorageLevel.MEMORY_AND_DISK)
    changes = {}
    try:
        for name, root in roots.items():
            before = after = tables.current_path(spark, root)
            known = tables.added_files(spark, root)
            new_files = files.join(known, "file_path", "left_anti")
            if not new_files.isEmpty():
                more = REFRESHED[name](fresh.join(known, "file_path", "left_anti"))
                total = counts.added_counts(spark.read.parquet(before), more, counts.COUNT_TABLE_KEYS[name])
                after = tables.write_snapshot(total, root, files=new_files)
            changes[name] = (before, after)
    finally:
        fresh.unpersist()
        files.unpersist()
    return changes


def refresh_summary(spark: SparkSession, changes: dict[str, tuple[str, str]]) -> DataFrame:
    """Per refreshed table and year: its keys, how many of them are new, and the sum of its counts."""
    parts = []
    for name, (before, after) in changes.items():
        stored = spark.read.parquet(before).groupBy("year").agg(F.count(F.lit(1)).alias("stored"))
        now = spark.read.parquet(after).groupBy("year").agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("txn_count"), F.lit(0)).cast("bigint").alias("txn_total"))
        # A refresh never takes keys away.
        new_rows = F.col("rows") - F.coalesce("stored", F.lit(0))
        parts.append(now.join(stored, "year", "left").select(
            F.lit(name).alias("table_name"), "year", "rows", new_rows.alias("new_rows"), "txn_total"))
    return reduce(DataFrame.unionByName, parts)
