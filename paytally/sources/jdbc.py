"""Count tables in a relational database, through Spark's JDBC source.

The same create-if-missing and insert-ignore rules as the Parquet tables in
``paytally.sources.tables``, for teams that serve reports from a database.
Writes run on the executors in parallel, in batches; no row passes through
the driver.  An anti-join is not a key constraint: give the table a primary
key on ``keys`` and run one writer per table at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytally.session import shared_dir


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table, split into ``num_partitions`` ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def ensure_table_jdbc(spark: SparkSession, url: str, table: str, schema: StructType | str,
                      properties: dict | None = None) -> None:
    """Create an empty table unless it exists (``ignore`` mode leaves an existing one alone)."""
    spark.createDataFrame([], schema).write.mode("ignore").jdbc(url, table, properties=dict(properties or {}))


def insert_ignore_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                       properties: dict | None = None, batch_size: int = 10000,
                       num_partitions: int | None = None, partition_column: str | None = None,
                       lower_bound: int | None = None, upper_bound: int | None = None) -> dict[str, int]:
    """Append the rows of ``df`` whose key the table lacks; stored keys keep their values.

    The stored keys are read in ``num_partitions`` ranges of ``partition_column``
    when it is given, else through one connection.
    New rows are checkpointed before the append, so the write never reads
    the table it changes.  Returns how many rows were offered and inserted.
    """
    spark = df.sparkSession
    shared_dir(spark)
    props = dict(properties or {})
    offered, inserted = Observation("offered"), Observation("inserted")
    stored = read_table_jdbc(spark, url, table, props, partition_column, lower_bound, upper_bound, num_partitions).select(*keys)
    new_rows = (df.observe(offered, F.count(F.lit(1)).alias("rows"))
                .join(stored, list(keys), "left_anti").checkpoint(eager=True))
    writer = new_rows.observe(inserted, F.count(F.lit(1)).alias("rows")).write.mode("append")
    writer = writer.option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=props)
    return {"offered": int(offered.get.get("rows", 0)), "inserted": int(inserted.get.get("rows", 0))}
