"""Per-user jobs from the archive: user counts, leaderboards, overlap and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import activity, counts, leaderboards
from paytally.plans.inputs import archive_payments, table_path
from paytally.session import shared_dir
from paytally.sources.tables import read_count_table


def _senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_by_year_sender(archive_payments(spark, tables_dir))


def _receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_by_year_receiver(archive_payments(spark, tables_dir))


def _both_roles(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sender and receiver tables from one parse and one shuffle of the archive.

    The per-role aggregate is checkpointed to the shared folder: the jobs
    below read it from several branches, and column pruning would otherwise
    give each branch its own plan and its own parse of the archive.
    """
    shared_dir(spark)
    year_role = counts.count_by_year_role(archive_payments(spark, tables_dir)).checkpoint(eager=True)
    return counts.role_tables(year_role)


def count_by_year_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _senders(spark, tables_dir)


def count_by_year_receiver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _receivers(spark, tables_dir)


def union_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.union_roles(*_both_roles(spark, tables_dir))


def count_by_year_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_by_year_user(*_both_roles(spark, tables_dir))


def count_by_hour_sender(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    return counts.count_by_hour_sender(archive_payments(spark, tables_dir), year)


def top_senders(spark: SparkSession, tables_dir: str, year: int | None = 2012, k: int = 100) -> DataFrame:
    return leaderboards.top_senders(_senders(spark, tables_dir), year, k)


def top_receivers(spark: SparkSession, tables_dir: str, year: int | None = 2012, k: int = 100) -> DataFrame:
    return leaderboards.top_receivers(_receivers(spark, tables_dir), year, k)


def user_balance(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return leaderboards.user_balance(*_both_roles(spark, tables_dir), k)


def user_balance_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboards.user_balance_all_users(*_both_roles(spark, tables_dir))


def top_overlap_pct(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return leaderboards.top_overlap_pct(*_both_roles(spark, tables_dir), k)


def top_hour_senders(spark: SparkSession, tables_dir: str, year: int = 2015, k: int = 30) -> DataFrame:
    return leaderboards.top_hour_senders(counts.count_by_hour_sender(archive_payments(spark, tables_dir), year), k)


def top_senders_at_hour(spark: SparkSession, tables_dir: str, year: int = 2015, hour: int = 0,
                        k: int = 20) -> DataFrame:
    hour_sender = counts.count_by_hour_sender(archive_payments(spark, tables_dir), year)
    return leaderboards.top_senders_at_hour(hour_sender, hour, k)


def sender_rank_within_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboards.sender_rank_within_year(_senders(spark, tables_dir))


def top_users_per_year(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    year_user = counts.count_by_year_user(*_both_roles(spark, tables_dir))
    return leaderboards.top_users_per_year(year_user, k)


def active_users_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    senders, receivers = _both_roles(spark, tables_dir)
    return activity.active_users_per_year(senders, receivers, counts.count_by_year_user(senders, receivers))


def approx_active_users_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_active_users_per_year(archive_payments(spark, tables_dir))


def approx_top_senders(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return activity.approx_top_senders(archive_payments(spark, tables_dir), k)


def first_payment_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.first_payment_per_user(archive_payments(spark, tables_dir))


def sender_receiver_pairs_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sender_receiver_pairs_per_year(archive_payments(spark, tables_dir))


def cohort_activity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.cohort_activity_by_year(counts.count_by_year_user(*_both_roles(spark, tables_dir)))


def stored_user_reports(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The yearly leaderboards from the stored sender and receiver counts alone."""
    stored = [read_count_table(spark, table_path(tables_dir, f"prior_{role}_counts")) for role in ("sender", "receiver")]
    return leaderboards.leaderboard_users(*stored, k)
