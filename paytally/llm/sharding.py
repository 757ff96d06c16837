"""Dealing a corpus into shards that each hold the same mixture of sources.

Rows are put in seeded random order within their source.  A row's rank divided
by its source's row count says how far along its source it stands, and sorting
all rows by that fraction interleaves the sources in proportion.  Cutting the
sorted sequence into equal pieces gives shards whose row counts differ by at
most one and whose mixture follows the corpus, from any row to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.llm.storage import read_table, stored

N_SHARDS = 8
# Rows that are ranked together in one task, on average.
BUCKET_ROWS = 1 << 14


def source_key(source: str | Column = "source") -> Column:
    """The source as a string that is never null; null sorts last and differs from every text."""
    source = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def numbered(df: DataFrame, group: str, share: str, ties: Sequence[str], buckets: int) -> DataFrame:
    """Add ``rank`` (1-based, by ``share`` and then ``ties``, within ``group``) and ``of``, the group's row count.

    ``share`` is spread evenly over [0, 1).  It cuts each group into
    ``buckets`` ranges that are ranked apart; the row counts of the ranges
    before give each range its offset.
    """
    df = df.withColumn("_bucket", F.least(F.floor(F.col(share) * buckets), F.lit(buckets - 1)))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("of"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(share, *ties))
    return df.withColumn("rank", place).join(counts, [group, "_bucket"]).withColumn("rank", F.col("rank") + F.col("_before")).drop("_bucket", "_before")


def interleave(rows: DataFrame, key: str = "doc_id", n_shards: int = N_SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (0-based place in the shard) to ``rows``, which have a ``source``.

    Row counts of shards differ by at most one.  The same rows and seed always
    give the same result.  Rows without a source are a source of their own.
    Rows that are equal in every column are interchangeable.  ``rows`` should
    be narrow and cheap to read twice; columns named ``rank`` or ``of`` or
    starting with an underscore are not allowed.
    """
    total = rows.count()
    buckets = total // BUCKET_ROWS + 1
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))
    ties = [c for c in rows.columns if c != key]
    ranked = numbered(rows.withColumn("_source", source_key()).withColumn("_chance", chance), "_source", "_chance", [key, *ties], buckets)
    # Each source starts at its own place within a step, so that sources of few rows spread over the whole sequence.
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "_source"), 11) / F.lit(float(1 << 53))
    mixed = ranked.withColumn("_share", (F.col("rank") - 1 + start) / F.col("of")).withColumn("_all", F.lit(0)).drop("rank", "of")
    placed = numbered(stored(mixed, "shard-order"), "_all", "_share", ["_source", "_chance", key, *ties], buckets)
    shard = F.expr(f"(rank - 1) * {n_shards} div of")
    # The first place of shard k is k * rows / n_shards, rounded up.
    slot = F.expr(f"rank - 1 - (shard * of + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("shard", shard).withColumn("slot", slot).select(*rows.columns, F.col("shard").cast("int").alias("shard"), "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in shards of equal row counts, with each text's size and checksum."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("bigint"), "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(stored(rows, "shard-rows")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
