"""Leaderboards: top senders, receivers and users, and their overlap.

Top-k per year uses ``row_number`` filtered to k, which Spark plans as a
group limit applied before the shuffle, so each task sends at most k rows
per year.  Ties are broken by id ascending, so results do not depend on how
the data is partitioned.  The full ranking of every sender uses
``paytally.operators.sequence.ordinal``, which never puts a whole year in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.operators.sequence import ordinal


def top_per_year(counts: DataFrame, id_col: str, k: int | None = 100, year: int | None = None) -> DataFrame:
    """First ``k`` ids of each year by ``txn_count`` desc, id asc, with a 1-based ``rank``."""
    if year is not None:
        counts = counts.where(F.col("year") == year)
    order = Window.partitionBy("year").orderBy(F.col("txn_count").desc(), F.col(id_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("year", id_col, "txn_count", F.col("rank").cast("int").alias("rank"))


def top_senders(year_sender: DataFrame, year: int | None = 2012, k: int | None = 100) -> DataFrame:
    """Top senders of a year (every year when ``year`` is None)."""
    return top_per_year(year_sender, "sender_id", k, year)


def top_receivers(year_receiver: DataFrame, year: int | None = 2012, k: int | None = 100) -> DataFrame:
    """Top receivers of a year (every year when ``year`` is None)."""
    return top_per_year(year_receiver, "receiver_id", k, year)


def top_users_per_year(year_user: DataFrame, k: int = 100) -> DataFrame:
    """Most active users of every year, sent plus received."""
    return top_per_year(year_user, "user_id", k)


def user_balance(year_sender: DataFrame, year_receiver: DataFrame, k: int = 100) -> DataFrame:
    """Users in both the top-k senders and the top-k receivers of a year."""
    senders = top_senders(year_sender, None, k).select(
        "year", F.col("sender_id").alias("user_id"), F.col("txn_count").alias("sent"))
    receivers = top_receivers(year_receiver, None, k).select(
        "year", F.col("receiver_id").alias("user_id"), F.col("txn_count").alias("received"))
    return senders.join(receivers, ["year", "user_id"], "inner").select("year", "user_id", "sent", "received")


def user_balance_all_users(year_sender: DataFrame, year_receiver: DataFrame) -> DataFrame:
    """Sent and received counts of every (year, user), 0 for a missing role.

    Done as a union plus aggregation of the two pre-aggregated tables rather
    than a full outer join: one shuffle, with partial aggregation.
    """
    sent = year_sender.select("year", F.col("sender_id").alias("user_id"),
                              F.col("txn_count").alias("sent"), F.lit(0).cast("bigint").alias("received"))
    received = year_receiver.select("year", F.col("receiver_id").alias("user_id"),
                                    F.lit(0).cast("bigint").alias("sent"), F.col("txn_count").alias("received"))
    return sent.unionByName(received).groupBy("year", "user_id").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received"))


def top_overlap_pct(year_sender: DataFrame, year_receiver: DataFrame, k: int = 100) -> DataFrame:
    """Per year, how many top-k senders are also top-k receivers, and that as a percent of k."""
    # Every year with payments has at least one top sender.
    years = top_senders(year_sender, None, k).select("year").distinct()
    overlap = user_balance(year_sender, year_receiver, k).groupBy("year").agg(F.count(F.lit(1)).alias("overlap"))
    return years.join(overlap, "year", "left").select(
        "year",
        F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap"),
        (F.coalesce("overlap", F.lit(0)) * 100.0 / k).cast("double").alias("overlap_pct"),
    )


def leaderboard_users(year_sender: DataFrame, year_receiver: DataFrame, k: int = 100) -> DataFrame:
    """Users among the top k senders or receivers of a year, with both 0-based positions and counts.

    A position is null beyond k, and a count where none is stored.  Users
    whose stored count is null have no position.
    """
    key = ["year", "user_id"]

    def side(counts: DataFrame, id_col: str, position: str) -> tuple[DataFrame, DataFrame]:
        top = top_per_year(counts.where(F.col("txn_count").isNotNull()), id_col, k)
        return (top.select("year", F.col(id_col).alias("user_id"), (F.col("rank") - 1).alias(position)),
                counts.select("year", F.col(id_col).alias("user_id"), "txn_count"))

    senders, sent = side(year_sender, "sender_id", "sender_position")
    receivers, received = side(year_receiver, "receiver_id", "receiver_position")
    users = senders.join(receivers, key, "full")
    # The stored tables are cut down to the listed users before the outer joins.
    for counts, name in ((sent, "sent"), (received, "received")):
        listed = counts.join(users.select(*key), key, "left_semi").withColumnRenamed("txn_count", name)
        users = users.join(listed, key, "left")
    return users.select(*key, "sender_position", "sent", "receiver_position", "received")


def _top_rows(df: DataFrame, order: list, k: int) -> DataFrame:
    # ``limit`` after ``orderBy`` is planned as a single take-ordered step;
    # the numbering window then runs over at most k rows.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_hour_senders(hour_sender: DataFrame, k: int = 30) -> DataFrame:
    """Busiest (hour, sender) pairs: count desc, hour asc, sender asc."""
    order = [F.col("txn_count").desc(), F.col("hour").asc(), F.col("sender_id").asc()]
    return _top_rows(hour_sender, order, k).select("hour", "sender_id", "txn_count", "rank")


def top_senders_at_hour(hour_sender: DataFrame, hour: int = 0, k: int = 20) -> DataFrame:
    """Busiest senders within one hour of the day."""
    order = [F.col("txn_count").desc(), F.col("sender_id").asc()]
    return _top_rows(hour_sender.where(F.col("hour") == hour), order, k).select("sender_id", "txn_count", "rank")


def sender_rank_within_year(year_sender: DataFrame) -> DataFrame:
    """Every sender with its 0-based leaderboard position within its year."""
    ranked = ordinal(
        year_sender, [F.col("txn_count").desc(), F.col("sender_id").asc()], "position", partition_cols=["year"]
    )
    return ranked.select("year", "sender_id", "txn_count", (F.col("position") - 1).cast("int").alias("position"))

