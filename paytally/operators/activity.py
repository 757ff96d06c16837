"""Per-payment and per-user activity measures beyond the count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.calendar import (
    day_of_week,
    seconds_since_midnight,
    seconds_since_origin,
    weekday,
)

# DataSketches HLL precision: 2^16 buckets, about 0.4% relative standard error.
HLL_LG_K = 16
# Items tracked by the frequent-items sketch; its error stays below N / 4096.
TOP_K_TRACKED = 10000


def payment_time_parts(payments: DataFrame) -> DataFrame:
    """Calendar parts of every payment's local time, both weekday numberings and chart seconds."""
    t = F.col("event_time")
    return payments.select(
        "file_path",
        "line_no",
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("date"),
        day_of_week(t).alias("dayofweek"),
        weekday(t).alias("weekday"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
        F.second(t).alias("second"),
        seconds_since_midnight(t).alias("secs_since_midnight"),
        seconds_since_origin(t).alias("secs_since_origin"),
    )


def self_payments_per_year(payments: DataFrame) -> DataFrame:
    """Payments whose sender is also the receiver, per year."""
    return (
        payments.where(F.col("sender_id") == F.col("receiver_id"))
        .groupBy(F.year("event_time").alias("year"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def active_users_per_year(year_sender: DataFrame, year_receiver: DataFrame, year_user: DataFrame) -> DataFrame:
    """Distinct senders, receivers and users per year.

    Each count table already has one row per distinct (year, id), so the
    distinct counts are row counts of pre-aggregated tables: no
    distinct-aggregate expansion of the payments.
    """
    def per_year(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("year").agg(F.count(F.lit(1)).alias(name))

    return (
        per_year(year_user, "users")
        .join(per_year(year_sender, "senders"), "year", "left")
        .join(per_year(year_receiver, "receivers"), "year", "left")
        .select(
            "year",
            F.coalesce("senders", F.lit(0)).alias("senders"),
            F.coalesce("receivers", F.lit(0)).alias("receivers"),
            "users",
        )
    )


# Parts of a year whose sketches are merged apart.
SKETCH_PARTS = 64


def approx_active_users_per_year(payments: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct senders, receivers and users per year from mergeable HLL sketches.

    Sketches are merged in two steps, first by year and part of the payments,
    so that the tasks' sketches of a year do not all meet in one task.  The
    users estimate is the union of the two role sketches, so the payments
    are read once.
    """
    part = F.pmod(F.xxhash64("sender_id", "receiver_id"), F.lit(SKETCH_PARTS))
    parts = payments.groupBy(F.year("event_time").alias("year"), part.alias("_part")).agg(
        F.hll_sketch_agg("sender_id", lg_k).alias("_s"),
        F.hll_sketch_agg("receiver_id", lg_k).alias("_r"),
    )
    sketches = parts.groupBy("year").agg(F.hll_union_agg("_s").alias("_s"), F.hll_union_agg("_r").alias("_r"))
    return sketches.select(
        "year",
        F.hll_sketch_estimate("_s").cast("double").alias("senders"),
        F.hll_sketch_estimate("_r").cast("double").alias("receivers"),
        F.hll_sketch_estimate(F.hll_union("_s", "_r")).cast("double").alias("users"),
    )


def approx_top_senders(payments: DataFrame, k: int = 100, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Estimated top-k senders of each year and their counts, in bounded memory.

    Frequent-items sketches are merged in two steps, first by year and part
    of the payments; memory depends on ``tracked``, not on the number of senders.
    """
    part = F.pmod(F.xxhash64("receiver_id", "event_time"), F.lit(SKETCH_PARTS))
    parts = payments.groupBy(F.year("event_time").alias("year"), part.alias("_part")).agg(
        F.expr(f"approx_top_k_accumulate(sender_id, {int(tracked)})").alias("_s"))
    top = parts.groupBy("year").agg(F.expr(f"approx_top_k_combine(_s, {int(tracked)})").alias("_s")).select(
        "year", F.expr(f"approx_top_k_estimate(_s, {int(k)})").alias("_top"))
    return top.select("year", F.explode("_top").alias("_e")).select(
        "year",
        F.col("_e.item").cast("bigint").alias("sender_id"),
        F.col("_e.count").cast("bigint").alias("est_count"),
    )


def first_payment_per_user(payments: DataFrame) -> DataFrame:
    """When each user first sent or received a payment, and the year of it."""
    both = payments.select(F.explode(F.array("sender_id", "receiver_id")).alias("user_id"), "event_time")
    first = both.groupBy("user_id").agg(F.min("event_time").alias("first_time"))
    return first.withColumn("join_year", F.year("first_time"))


def sender_receiver_pairs_per_year(payments: DataFrame) -> DataFrame:
    """Per year, its payments, its distinct sender-receiver pairs, and how much pairs with several payments carry."""
    pairs = payments.groupBy(F.year("event_time").alias("year"), "sender_id", "receiver_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = F.col("n") >= 2
    total = F.sum("n")
    return pairs.groupBy("year").agg(
        total.alias("txn_count"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(repeated).alias("repeated_pairs"),
        (F.sum(F.when(repeated, F.col("n")).otherwise(0)) / total).alias("repeated_share"),
    )


def cohort_activity_by_year(year_user: DataFrame) -> DataFrame:
    """Users by the year they joined, followed through later years.

    Works on the counts per (year, user): a user joined in the first year
    with a count, and has at most one row a year, so no group is large.
    """
    joined = F.min("year").over(Window.partitionBy("user_id"))
    active = year_user.withColumn("join_year", joined).groupBy("join_year", "year").agg(
        F.count(F.lit(1)).alias("users"), F.sum("txn_count").alias("txn_count"))
    # Everyone is active in the year of joining; that row holds the cohort's size.
    size = F.max(F.when(F.col("year") == F.col("join_year"), F.col("users"))).over(Window.partitionBy("join_year"))
    return active.withColumn("active_share", F.col("users") / size)
