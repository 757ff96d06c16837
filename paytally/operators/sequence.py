"""Order-dependent operators that stay distributed.

A running value over an ordered sequence (a position number, a counter that
restarts when a key changes, the largest earlier value) is naturally written
as a window over the whole sequence.  Such a window puts the whole sequence
(one topic partition, one year, the whole archive) into a single task.  The
operators here cut the sequence into bounded blocks instead:

1. each block is processed with ordinary window functions, in parallel;
2. a one-row-per-block summary carries what a block needs from the blocks
   before it (row counts, the last key, the last run start, a maximum);
3. the summary, far smaller than the data, is joined back.

``ordinal`` makes blocks by range partitioning on the sort key, so a hot key
value is split across tasks.  The run counter and the prior maximum use
blocks of ``block_rows`` consecutive sequence numbers, which bounds each
block's size because a sequence number occurs once per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.session import shared_dir

# Consecutive sequence numbers per block for the run counter and prior maximum.
DEFAULT_BLOCK_ROWS = 1 << 20

_ALL_BEFORE = (Window.unboundedPreceding, -1)
_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint per-row block results once, so the rows and the per-block
    summary come from one evaluation of the input and of the window."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def ordinal(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "ord",
    partition_cols: Sequence[str] = (),
    num_blocks: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, per ``partition_cols``.

    ``order`` must be a total order (unique per partition) for the positions
    to be deterministic.  The rows are range partitioned on
    ``partition_cols + order`` into contiguous blocks and sorted within each;
    a row's position is the number of its partition's rows in earlier blocks
    plus its place in its own block.  Nothing is collected, no task holds
    more than one block, and a hot key value is split over several blocks.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_cols] + list(order)
    # Range partitioning samples its input first, so the rows are stored before
    # it and the input is computed once.  The blocks are stored too: their
    # counts and rows then come from the same range bounds.
    blocks = (
        _materialize(df).repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_blk", F.spark_partition_id())
        # Row index inside the block: the id's low 33 bits count rows in
        # partition order, which the sort above fixes.
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    segments = blocks.groupBy("_blk", *partition_cols).agg(
        F.min("_idx").alias("_first"), F.max("_idx").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    # An index that ran out of its 33 bits starts again at 0, so the block's places no longer follow each other.
    fits = F.col("_last") - F.col("_first") + 1 == F.col("_n")
    segments = segments.withColumn("_n", F.when(fits, F.col("_n")).otherwise(
        F.raise_error(F.lit("a block has over 2^33 rows: raise num_blocks or spark.sql.shuffle.partitions"))))
    before = Window.partitionBy(*partition_cols).orderBy("_blk").rowsBetween(*_ALL_BEFORE)
    segments = segments.select(
        "_blk", *partition_cols, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    if not partition_cols:
        # One row per block: its size is bounded by the block count.
        segments = F.broadcast(segments)
    joined = blocks.alias("_d").join(segments.alias("_s"), _null_safe_on("_d", "_s", ["_blk", *partition_cols]))
    out_cols = [F.col(f"_d.{c}") for c in df.columns]
    position = (F.col("_s._before") + F.col("_d._idx") - F.col("_s._first") + 1).cast("bigint")
    return joined.select(*out_cols, position.alias(name))


def run_count(
    df: DataFrame,
    partition_cols: Sequence[str],
    seq_col: str,
    key_col: str,
    name: str = "counting",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    carry: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = _materialize,
) -> DataFrame:
    """Add ``name``: a counter that restarts at 1 whenever ``key_col`` changes.

    Within each partition, rows are taken in ``seq_col`` order.  The first
    row gets 1; a later row gets the previous value plus 1 when its key
    equals the key of the row just before it, else 1.  ``seq_col`` must be
    unique per partition.

    ``carry`` goes on from an earlier call: ``partition_cols``, ``last_key`` and
    ``last_count`` say how it ended.  The rows are used twice; ``keep`` holds
    them in between.
    """
    blk = F.expr(f"`{seq_col}` div {int(block_rows)}").alias("_blk")
    part = [*partition_cols, "_blk"]
    w = Window.partitionBy(*part).orderBy(seq_col)
    rows = (
        df.select("*", blk)
        .withColumn("_i", F.row_number().over(w))
        .withColumn("_prev", F.lag(key_col).over(w))
        .withColumn("_brk", F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(key_col)), F.col("_i")))
        .withColumn("_last_brk", F.max("_brk").over(w.rowsBetween(*_UP_TO_HERE)))
    )
    rows = keep(rows)
    summary = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(key_col, seq_col).alias("_first_key"),
        F.max_by(key_col, seq_col).alias("_last_key"),
        F.max("_brk").alias("_blk_brk"),
    )
    if carry is None:
        summary = summary.withColumns({"last_key": F.lit(None).cast("int"), "last_count": F.lit(None).cast("bigint")})
    else:
        summary = summary.join(carry, list(partition_cols), "left")
    ws = Window.partitionBy(*partition_cols).orderBy("_blk")
    summary = (
        summary.withColumn("_off", F.coalesce(F.sum("_n").over(ws.rowsBetween(*_ALL_BEFORE)), F.lit(0)))
        .withColumn("_prev_last", F.coalesce(F.lag("_last_key").over(ws), "last_key"))
        .withColumn("_starts", F.col("_prev_last").isNull() | (F.col("_prev_last") != F.col("_first_key")))
        # Position (in the whole partition) of the last run start in this block.
        .withColumn("_blk_start", F.col("_off") + F.coalesce("_blk_brk", F.when(F.col("_starts"), F.lit(1))))
        # A run that goes on from the earlier call started before position 1.
        .withColumn("_carry", F.coalesce(F.max("_blk_start").over(ws.rowsBetween(*_ALL_BEFORE)), 1 - F.col("last_count")))
        .select(*part, "_off", "_starts", "_carry")
    )
    joined = rows.join(summary, part)
    run_start = (
        F.when(F.col("_last_brk").isNotNull(), F.col("_off") + F.col("_last_brk"))
        .when(F.col("_starts"), F.col("_off") + 1)
        .otherwise(F.col("_carry"))
    )
    counting = (F.col("_off") + F.col("_i") - run_start + 1).cast("bigint")
    return joined.select(*df.columns, counting.alias(name))


def prior_max(
    df: DataFrame,
    partition_cols: Sequence[str],
    seq_col: str,
    value_col: str,
    name: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``name``: the largest ``value_col`` among rows with a smaller ``seq_col``.

    Null for the first row of each partition.
    """
    blk = F.expr(f"`{seq_col}` div {int(block_rows)}").alias("_blk")
    part = [*partition_cols, "_blk"]
    w = Window.partitionBy(*part).orderBy(seq_col).rowsBetween(*_ALL_BEFORE)
    rows = _materialize(df.select("*", blk).withColumn("_local", F.max(value_col).over(w)))
    summary = rows.groupBy(*part).agg(F.max(value_col).alias("_bmax"))
    ws = Window.partitionBy(*partition_cols).orderBy("_blk").rowsBetween(*_ALL_BEFORE)
    summary = summary.select(*part, F.max("_bmax").over(ws).alias("_carry"))
    joined = rows.join(summary, part)
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(name))
