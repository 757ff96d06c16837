"""How users pay: who is connected to whom, how regularly they pay, and what for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.operators.components import connected_components
from paytally.sources.tables import stored

# A sender's payment times are put in order in blocks of about a month.
BLOCK_SECONDS = 30 * 86_400
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\\t-\\r \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"


def connected_users(payments: DataFrame) -> DataFrame:
    """``(year, user_id, group_id, group_users)``: the groups of users whom a year's payments connect.

    ``group_id`` is the smallest user_id that a user can reach, its own included.
    """
    def user(name: str, alias: str):
        return F.struct(F.year("event_time").alias("year"), F.col(name).alias("user_id")).alias(alias)

    links = stored(payments.select(user("sender_id", "a"), user("receiver_id", "b")).distinct(), "user-links")
    # Users who only paid themselves have no link to another user.
    users = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = users.join(connected_components(links), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    groups = stored(groups, "user-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_users"))
    # One group can hold most users; adaptive execution splits its rows in this join.
    return groups.join(stored(sizes, "group-sizes"), "component").select(
        "node.year", "node.user_id", F.col("component.user_id").alias("group_id"), "group_users")


def sender_payment_gaps(payments: DataFrame) -> DataFrame:
    """Per sender, how many different payment times there are, the gaps between them, and the silence since the last.

    Times are ordered within blocks of about a month, so a sender with a large
    part of all payments is spread over the tasks; gaps between blocks come from
    each block's first and last time.  Different gaps of one sender are few, as
    they add up to no more than the time covered, so their counts fit in memory.
    """
    at = F.expr(f"timestampdiff(SECOND, {EPOCH}, event_time)")
    times = payments.select("sender_id", at.alias("at")).distinct().withColumn("block", F.floor(F.col("at") / BLOCK_SECONDS))
    within = Window.partitionBy("sender_id", "block").orderBy("at")
    gaps = times.withColumn("gap", F.col("at") - F.lag("at").over(within)).groupBy("sender_id", "block", "gap").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    gaps = stored(gaps, "payment-gaps")
    blocks = gaps.groupBy("sender_id", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(Window.partitionBy("sender_id").orderBy("block"))
    between = blocks.select("sender_id", (F.col("first") - before).alias("gap"), F.lit(1).alias("n"), F.lit(0).alias("times"), "last")
    every = gaps.select("sender_id", "gap", "n", F.col("n").alias("times"), "last").unionByName(between)
    newest = gaps.agg(F.max("last")).first()[0] or 0
    return every.groupBy("sender_id").agg(
        F.sum("times").alias("payment_times"), F.max("last").alias("last"),
        F.percentile("gap", 0.5, F.col("n")).alias("median_gap_seconds"), F.max("gap").alias("longest_gap_seconds"),
    ).select(
        "sender_id", "payment_times", F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, last)").alias("last_time"),
        "median_gap_seconds", "longest_gap_seconds", (F.lit(newest) - F.col("last")).alias("silent_seconds"))


def message_terms(records: DataFrame) -> DataFrame:
    """``(year, term, txn_count, senders, txn_share)`` from payments with their ``message``.

    Terms are what stands between white space, in lower case, each once per
    payment.  ``txn_share`` is out of all payments of the year.
    """
    terms = F.array_distinct(F.filter(F.split(F.lower(F.coalesce("message", F.lit(""))), f"[{WHITE_SPACE}]+"), lambda t: t != ""))
    # Each payment also counts once under the null term, which makes the year's total.
    rows = records.select(F.year("event_time").alias("year"), "sender_id", F.explode(F.array_append(terms, F.lit(None))).alias("term"))
    by_sender = rows.groupBy("year", "term", "sender_id").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(by_sender.groupBy("year", "term").agg(F.sum("n").alias("txn_count"), F.count(F.lit(1)).alias("senders")), "message-terms")
    totals = F.broadcast(counted.where("term IS NULL").select("year", F.col("txn_count").alias("total")))
    return counted.where("term IS NOT NULL").join(totals, "year").select(
        "year", "term", "txn_count", "senders", (F.col("txn_count") / F.col("total")).alias("txn_share"))
