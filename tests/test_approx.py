"""The sketch-based estimates stay within their stated error of the exact values."""

from conftest import tables_dir
from pyspark.sql import functions as F

from paytally.operators import activity, counts
from paytally.plans.inputs import archive_payments


def test_distinct_users_within_two_percent(spark):
    pays = archive_payments(spark, tables_dir("sf0.1")).cache()
    ys, yr = counts.count_by_year_sender(pays), counts.count_by_year_receiver(pays)
    exact = {r.year: r for r in activity.active_users_per_year(ys, yr, counts.count_by_year_user(ys, yr)).collect()}
    for est in activity.approx_active_users_per_year(pays).collect():
        ex = exact[est.year]
        for col in ("senders", "receivers", "users"):
            assert abs(est[col] - ex[col]) <= 0.02 * ex[col]


def test_heavy_senders_within_error(spark):
    pays = archive_payments(spark, tables_dir("sf0.1")).cache()
    k = 100
    per_year = {r.year: r.n for r in pays.groupBy(F.year("event_time").alias("year")).agg(F.count("*").alias("n")).collect()}
    exact = {}
    for r in counts.count_by_year_sender(pays).collect():
        exact.setdefault(r.year, {})[r.sender_id] = r.txn_count
    est = {}
    for r in activity.approx_top_senders(pays, k).collect():
        est.setdefault(r.year, {})[r.sender_id] = r.est_count
    for year, n in per_year.items():
        got = est.get(year, {})
        assert len(got) <= k
        ranked = sorted(exact[year].values(), reverse=True)
        t = ranked[min(k, len(ranked)) - 1]
        for sender, c in got.items():
            assert abs(c - exact[year][sender]) <= 0.001 * n
            assert exact[year][sender] >= t - 0.002 * n
        for sender, c in exact[year].items():
            if c >= t + 0.002 * n:
                assert sender in got
