"""The live run counter: a running count that goes on from one micro-batch to the next.

Within a micro-batch the counter is the blocked batch operator
``run_count``, so a topic partition's ticks may fill any number of tasks.
What a later micro-batch needs is one row for each topic partition: the last
tick's key (hour of day or minute of the hour) and the counter after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.sequence import run_count
from paytally.operators.ticks import counter_key
from paytally.streaming.sinks import read_partitioned

CARRY_SCHEMA = "source_partition INT, last_key INT, last_count BIGINT"


def count_runs_sink(checkpoint: str, unit: str, publish: Callable[[DataFrame, int], None]):
    """foreachBatch function for ticks: add ``counting``, the counter after each tick, and hand them to ``publish``.

    The counters after a micro-batch are kept beside the query's own state in
    ``checkpoint``, in two places in turn.  A micro-batch that runs again finds
    the counters as they were before it, so it gives the same values.
    """
    if unit not in ("hour", "minute"):
        raise ValueError("unit must be 'hour' or 'minute'")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        places = [f"{checkpoint.rstrip('/')}/counters/{i}" for i in (0, 1)]
        before = read_partitioned(spark, places[(batch_id - 1) % 2], CARRY_SCHEMA) if batch_id else spark.createDataFrame([], CARRY_SCHEMA)
        held = []

        def hold(rows: DataFrame) -> DataFrame:
            held.append(rows.persist())
            return held[0]

        keyed = batch.withColumn("_key", counter_key(F.col("event_time"), unit))
        counted = run_count(keyed, ["source_partition"], "seq", "_key", carry=before, keep=hold)
        publish(counted.select("source_partition", "seq", "event_time", "counting"), batch_id)
        last = F.max_by(F.struct(F.col("_key").alias("last_key"), F.col("counting").alias("last_count")), "seq").alias("last")
        now = counted.groupBy("source_partition").agg(last).select("source_partition", "last.*")
        after = now.unionByName(before.join(now, "source_partition", "left_anti"))
        after.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(places[batch_id % 2])
        held[0].unpersist()

    return write
