"""Count tables, reports and leaderboards on a small made-up archive."""

import pytest
from helpers import lines_df, record

from paytally.operators import counts, leaderboards, reports
from paytally.operators.parse import payments

# (sender, receiver, created_time): a made-up week of payments.
GOLDEN = [
    ("1", "2", "2015-01-01T10:00:05Z"),   # Thursday
    ("1", "2", "2015-01-01T10:00:05Z"),   # an exact duplicate counts
    ("2", "1", "2015-01-04T23:59:59Z"),   # Sunday is 0
    ("3", "3", "2015-01-08T10:30:00Z"),   # self-payment
    ("2", "3", "2016-01-07T10:15:00Z"),   # same weekday and hour, another year
    ("1", "3", "2016-02-29T00:00:00Z"),   # leap day
    ("4", "1", "2017-01-01T23:30:00-08:00"),  # offset ignored
]


@pytest.fixture(scope="module")
def golden(spark):
    lines = lines_df(spark, [record(s, r, t) for s, r, t in GOLDEN])
    return payments(lines).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_time_tables(golden):
    a1 = counts.count_by_year_dayofweek_hour(golden)
    assert rows(a1, "year", "dayofweek", "hour", "txn_count") == [
        (2015, 0, 23, 1), (2015, 4, 10, 3), (2016, 1, 0, 1), (2016, 4, 10, 1), (2017, 0, 23, 1)]
    a2 = counts.count_by_dayofweek_hour(a1)
    assert rows(a2, "dayofweek", "hour", "txn_count") == [(0, 23, 2), (1, 0, 1), (4, 10, 4)]
    assert rows(counts.count_by_hour(a2), "hour", "txn_count") == [(0, 1), (10, 4), (23, 2)]
    assert rows(reports.yearly_totals(a1), "year", "txn_count") == [(2015, 4), (2016, 2)]


def test_user_tables(golden):
    a4 = counts.count_by_year_sender(golden)
    a5 = counts.count_by_year_receiver(golden)
    assert rows(a4, "year", "sender_id", "txn_count") == [
        (2015, 1, 2), (2015, 2, 1), (2015, 3, 1), (2016, 1, 1), (2016, 2, 1), (2017, 4, 1)]
    assert rows(a5, "year", "receiver_id", "txn_count") == [
        (2015, 1, 1), (2015, 2, 2), (2015, 3, 1), (2016, 3, 2), (2017, 1, 1)]
    a6 = counts.count_by_year_user(a4, a5)
    assert rows(a6, "year", "user_id", "txn_count") == [
        (2015, 1, 3), (2015, 2, 3), (2015, 3, 2), (2016, 1, 1), (2016, 2, 1), (2016, 3, 2), (2017, 1, 1), (2017, 4, 1)]
    union = counts.union_roles(a4, a5)
    assert union.count() == a4.count() + a5.count()
    assert rows(union.where("year = 2015 AND user_id = 3"), "txn_count") == [(1,), (1,)]


def test_overlap_with_small_k(golden):
    a4 = counts.count_by_year_sender(golden)
    a5 = counts.count_by_year_receiver(golden)
    assert rows(leaderboards.user_balance(a4, a5, k=2), "year", "user_id", "sent", "received") == [
        (2015, 1, 2, 1), (2015, 2, 1, 2)]
    assert rows(leaderboards.top_overlap_pct(a4, a5, k=2), "year", "overlap", "overlap_pct") == [
        (2015, 2, 100.0), (2016, 0, 0.0), (2017, 0, 0.0)]


def test_weekday_average_uses_calendar_days(golden):
    a11 = reports.hour_weekday_profile(counts.count_by_year_dayofweek_hour(golden), 2015)
    avg = {(r.weekday, r.hour): r.avg_count for r in reports.weekday_hour_average(a11, 2015).collect()}
    assert avg[(3, 10)] == pytest.approx(3 / 53)
    assert avg[(6, 23)] == pytest.approx(1 / 52)


def test_weekday_labels_and_slices(golden):
    a11 = reports.hour_weekday_profile(counts.count_by_year_dayofweek_hour(golden), 2015)
    assert rows(reports.weekday_totals(a11), "weekday", "label", "txn_count") == [(3, "Thursday", 3), (6, "Sunday", 1)]
    assert rows(reports.slice_by_hour(a11, 10), "weekday", "label", "txn_count") == [(3, "Thursday", 3)]
    assert rows(reports.slice_by_weekday(a11, 6), "hour", "txn_count") == [(23, 1)]
    same = reports.compare_weekdays(reports.weekday_hour_average(a11, 2015), 3, 3).collect()
    assert all(r.avg_a == r.avg_b for r in same)


def test_leap_year_divisors(spark):
    from pyspark.sql import functions as F

    from paytally.functions.calendar import weekday_days_in_year

    df = spark.range(7).select(F.col("id").cast("int").alias("wd"))
    got = {r.wd: r.n for r in df.select("wd", weekday_days_in_year(F.lit(2016), F.col("wd")).alias("n")).collect()}
    # 2016 starts on a Friday (weekday 4) and is a leap year: Friday and Saturday occur 53 times.
    assert got == {0: 52, 1: 52, 2: 52, 3: 52, 4: 53, 5: 53, 6: 52}


def test_count_laws_on_archive(spark):
    from conftest import tables_dir

    from paytally.plans.inputs import archive_payments

    pays = archive_payments(spark, tables_dir("sf0.01")).cache()
    n = pays.count()
    counted = counts.count_all_tables(pays)
    tables = {name: counts.one_count_table(counted, name) for name in counts.COUNT_TABLE_KEYS}
    for name in ("year_dayofweek_hour", "dayofweek_hour", "hour", "year_sender", "year_receiver"):
        assert tables[name].agg({"txn_count": "sum"}).first()[0] == n
    assert tables["year_user"].agg({"txn_count": "sum"}).first()[0] == 2 * n
