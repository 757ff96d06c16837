"""The six count tables and their union.

Coarse tables are summed from finer ones instead of re-reading payments, and
per-role counts are unioned after aggregation, never before: every shuffle
carries pre-aggregated rows, and partial aggregation absorbs heavy users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.calendar import day_of_week


def _year():
    return F.year("event_time").alias("year")


def count_by_year_dayofweek_hour(payments: DataFrame) -> DataFrame:
    """Payments per (year, dayofweek Sunday=0, hour)."""
    return payments.groupBy(
        _year(),
        day_of_week(F.col("event_time")).alias("dayofweek"),
        F.hour("event_time").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("txn_count"))


def count_by_dayofweek_hour(year_dayofweek_hour: DataFrame) -> DataFrame:
    """Sum the year away from the base time table."""
    return year_dayofweek_hour.groupBy("dayofweek", "hour").agg(F.sum("txn_count").alias("txn_count"))


def count_by_hour(dayofweek_hour: DataFrame) -> DataFrame:
    """Sum the weekday away."""
    return dayofweek_hour.groupBy("hour").agg(F.sum("txn_count").alias("txn_count"))


def count_by_year_sender(payments: DataFrame) -> DataFrame:
    """Payments sent per (year, sender_id)."""
    return payments.groupBy(_year(), "sender_id").agg(F.count(F.lit(1)).alias("txn_count"))


def count_by_year_receiver(payments: DataFrame) -> DataFrame:
    """Payments received per (year, receiver_id), first recipient only."""
    return payments.groupBy(_year(), "receiver_id").agg(F.count(F.lit(1)).alias("txn_count"))


def count_by_year_role(payments: DataFrame) -> DataFrame:
    """Payments per (year, role, user_id), role ``sent`` or ``received``, in one aggregation.

    Jobs that need both the sender and the receiver table derive them from
    this one aggregate, so the archive is parsed and shuffled once; Spark
    reuses the single exchange for every branch that reads it.
    """
    roles = F.array(
        F.struct(F.lit("sent").alias("role"), F.col("sender_id").alias("user_id")),
        F.struct(F.lit("received").alias("role"), F.col("receiver_id").alias("user_id")),
    )
    return (
        payments.select(_year(), F.inline(roles))
        .groupBy("year", "role", "user_id")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def role_tables(year_role: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sender and receiver count tables of :func:`count_by_year_role`."""
    senders = year_role.where(F.col("role") == "sent").select(
        "year", F.col("user_id").alias("sender_id"), "txn_count")
    receivers = year_role.where(F.col("role") == "received").select(
        "year", F.col("user_id").alias("receiver_id"), "txn_count")
    return senders, receivers


def union_roles(year_sender: DataFrame, year_receiver: DataFrame) -> DataFrame:
    """Sender counts then receiver counts as ``(year, user_id, txn_count)``; equal rows both stay."""
    return year_sender.withColumnRenamed("sender_id", "user_id").unionByName(
        year_receiver.withColumnRenamed("receiver_id", "user_id")
    )


def count_by_year_user(year_sender: DataFrame, year_receiver: DataFrame) -> DataFrame:
    """Payments a user took part in per year; a self-payment counts twice."""
    return union_roles(year_sender, year_receiver).groupBy("year", "user_id").agg(
        F.sum("txn_count").alias("txn_count")
    )


def count_by_hour_sender(payments: DataFrame, year: int = 2015) -> DataFrame:
    """Payments sent per (hour of day, sender_id) within one year."""
    return (
        payments.where(F.year("event_time") == year)
        .groupBy(F.hour("event_time").alias("hour"), "sender_id")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


# Key columns of each stored count table.
COUNT_TABLE_KEYS = {
    "year_dayofweek_hour": ("year", "dayofweek", "hour"),
    "dayofweek_hour": ("dayofweek", "hour"),
    "hour": ("hour",),
    "year_sender": ("year", "sender_id"),
    "year_receiver": ("year", "receiver_id"),
    "year_user": ("year", "user_id"),
}


def count_all_tables(payments: DataFrame) -> DataFrame:
    """The rows of all six count tables, from one pass over the payments and one shuffle.

    Each row holds the keys of its own table, named in ``table_name``; the other
    keys are null.  A payment has a row for its sender and one for its receiver,
    so the time tables count senders' rows only.
    """
    roles = F.array(
        F.struct(F.lit("sender").alias("role"), F.col("sender_id").alias("user_id")),
        F.struct(F.lit("receiver").alias("role"), F.col("receiver_id").alias("user_id")),
    )
    rows = payments.select(
        _year(), day_of_week(F.col("event_time")).alias("dayofweek"), F.hour("event_time").alias("hour"), F.inline(roles))
    keys = ["year", "dayofweek", "hour", "role", "user_id"]
    sets = [["year", "dayofweek", "hour"], ["dayofweek", "hour"], ["hour"], ["year", "role", "user_id"], ["year", "user_id"]]
    sent = F.col("sent")
    # No key of a valid payment is null, so a null says that the key is not part of the set.
    name = (
        F.when(F.col("user_id").isNull(), F.when(F.col("year").isNotNull(), "year_dayofweek_hour")
               .when(F.col("dayofweek").isNotNull(), "dayofweek_hour").otherwise("hour"))
        .otherwise(F.concat(F.lit("year_"), F.coalesce("role", F.lit("user"))))
    )
    counted = rows.withColumn("is_sent", F.col("role") == "sender").groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_sent").alias("sent"))
    return counted.select(
        name.alias("table_name"), "year", "dayofweek", "hour", "user_id",
        F.when(F.col("user_id").isNull(), sent).otherwise(F.col("rows")).alias("txn_count"))


def one_count_table(counted: DataFrame, name: str) -> DataFrame:
    """The table ``name`` out of :func:`count_all_tables`."""
    keys = [F.col("user_id").alias(k) if k.endswith("_id") else F.col(k) for k in COUNT_TABLE_KEYS[name]]
    return counted.where(F.col("table_name") == name).select(*keys, "txn_count")


def count_drift(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose stored count is null or differs from the fresh one; no fresh count means 0."""
    both = stored.select(*keys, F.col("txn_count").alias("stored_count"), F.lit(True).alias("is_stored")).join(
        fresh.select(*keys, F.col("txn_count").alias("fresh_count")), keys, "full")
    rows = both.select(
        *keys, F.coalesce("is_stored", F.lit(False)).alias("is_stored"), "stored_count",
        F.coalesce("fresh_count", F.lit(0)).cast("bigint").alias("fresh_count"))
    return rows.where(~F.col("stored_count").eqNullSafe(F.col("fresh_count")))


def added_counts(stored: DataFrame, more: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored counts plus the counts of further payments; a null stored count stays null."""
    both = stored.select(*keys, "txn_count", F.lit(True).alias("_stored")).join(
        more.select(*keys, F.col("txn_count").alias("_more")), list(keys), "full")
    total = F.when(F.col("_stored"), F.col("txn_count") + F.coalesce("_more", F.lit(0))).otherwise(F.col("_more"))
    return both.select(*keys, total.alias("txn_count"))
