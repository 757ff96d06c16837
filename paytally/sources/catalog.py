"""Bucketed tables of the session's catalog, for keys that are merged again and again.

A bucketed table is stored already hashed and sorted by its key.  A merge or
join on that key shuffles only the new rows: the stored side is read bucket by
bucket, however large it has grown.  The catalog remembers the buckets, so on
a cluster it should be one that outlives the session, such as a metastore.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paytally.session import run_dir


def new_table(spark: SparkSession, name: str) -> tuple[str, str]:
    """A table name that is not taken yet and a fresh folder for it, inside the session's shared folder."""
    path = run_dir(spark, name)
    return re.sub(r"\W", "_", path.rpartition("/")[2]), path


def ensure_bucketed(spark: SparkSession, table: str, schema: str, keys: Sequence[str], buckets: int | None = None,
                    path: str | None = None) -> bool:
    """Create an empty table bucketed by ``keys`` unless it exists.  Returns True when it was created.

    ``buckets`` is fixed from then on; the default is the session's number of
    shuffle partitions.  Without ``path`` the table lies in the warehouse.
    """
    if spark.catalog.tableExists(table):
        return False
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = ", ".join(f"`{k}`" for k in keys)
    where = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {n} BUCKETS{where}")
    return True


def unseen(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key the bucketed table doesn't have."""
    return df.join(df.sparkSession.table(table).select(*keys), list(keys), "left_anti")


def insert_unseen(df: DataFrame, table: str, keys: Sequence[str]) -> dict[str, int]:
    """Append the rows of ``df`` whose key is not stored yet; stored keys keep their values.

    Keys of ``df`` must not repeat.  The rows appear together when the write is
    committed, so a run that failed can simply be repeated.  Returns how many
    rows were offered and how many were inserted.
    """
    spark = df.sparkSession
    offered, inserted = Observation("offered"), Observation("inserted")
    new_rows = unseen(df.observe(offered, F.count(F.lit(1)).alias("rows")), table, keys)
    new_rows = new_rows.observe(inserted, F.count(F.lit(1)).alias("rows"))
    new_rows.select(*spark.table(table).columns).write.insertInto(table)
    return {"offered": int(offered.get.get("rows", 0)), "inserted": int(inserted.get.get("rows", 0))}
