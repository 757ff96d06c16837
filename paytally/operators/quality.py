"""Checks on the raw archive: parse quality and repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_quality_by_file(parsed: DataFrame) -> DataFrame:
    """Per archive file: lines, valid payments and rejected lines (from ``parse_lines``)."""
    valid = F.col("reason").isNull().cast("bigint")
    return parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(valid).alias("valid")
    ).select("file_path", "lines", "valid", (F.col("lines") - F.col("valid")).alias("rejected"))


def duplicate_archive_lines(lines: DataFrame) -> DataFrame:
    """Exact line texts found on two or more rows, with copies and distinct files.

    Repeated hashes are found first, so only lines that may repeat have their
    text shuffled and compared.  The distinct-file count is planned in two steps, first on
    (value, file_path), so one very common text is spread over many tasks
    before its final count.
    """
    hashed = lines.withColumn("_hash", F.xxhash64("value"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_path").alias("files"))
        .where(F.col("copies") >= 2)
    )
