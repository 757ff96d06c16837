"""Bucketed catalog tables and the one-pass load of the six count tables."""

import pytest
from conftest import tables_dir
from test_plans import plan

from paytally.operators import counts
from paytally.plans import archive
from paytally.plans.inputs import archive_payments
from paytally.sources import catalog

SCHEMA, KEYS = "year INT, user_id BIGINT, txn_count BIGINT", ["year", "user_id"]


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are where no side is small."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def table(spark, *rows):
    name, path = catalog.new_table(spark, "user-counts")
    assert catalog.ensure_bucketed(spark, name, SCHEMA, KEYS, path=path)
    assert not catalog.ensure_bucketed(spark, name, SCHEMA, KEYS, path=path)
    if rows:
        spark.createDataFrame(rows, SCHEMA).write.insertInto(name)
    return name


def content(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def test_stored_keys_keep_their_counts(spark):
    name = table(spark, (2015, 1, 4), (2015, 2, None))
    fresh = spark.createDataFrame([(9, 2015, 1), (8, 2015, 2), (7, 2016, 1)], "txn_count BIGINT, year INT, user_id BIGINT")
    assert catalog.insert_unseen(fresh, name, KEYS) == {"offered": 3, "inserted": 1}
    assert catalog.insert_unseen(fresh, name, KEYS) == {"offered": 3, "inserted": 0}
    assert spark.table(name).where("year = 2016").count() == 1 and spark.table(name).count() == 3


def test_a_failed_merge_adds_nothing(spark):
    name = table(spark, (2015, 1, 4))
    broken = spark.range(2, 60).selectExpr("2015 AS year", "id AS user_id", "if(id = 40, raise_error('made-up failure'), 1L) AS txn_count")
    with pytest.raises(Exception, match="made-up failure"):
        catalog.insert_unseen(broken, name, KEYS)
    assert content(spark, name) == [(2015, 1, 4)]


def test_the_stored_side_is_not_shuffled(spark, no_broadcast):
    name = table(spark, (2015, 1, 4))
    text = plan(catalog.unseen(spark.range(9).selectExpr("int(2015 + id % 2) AS year", "id AS user_id", "1L AS txn_count"), name, KEYS))
    # The one exchange is that of the new rows, which are the join's left side.
    new_rows, _, stored = text.partition("Range (0, 9")
    assert new_rows.count("Exchange") == 1 and "Bucketed: true" in stored and "Exchange" not in stored


def test_six_tables_from_one_shuffle(spark):
    payments = archive_payments(spark, tables_dir("sf0.001"))
    text = plan(counts.count_all_tables(payments))
    assert text.count("FileScan") == 1 and text.count("Exchange") == 1 and "InMemoryRelation" not in text
    counted = counts.count_all_tables(payments).cache()
    sent, received = counts.count_by_year_sender(payments), counts.count_by_year_receiver(payments)
    time = counts.count_by_year_dayofweek_hour(payments)
    expected = {
        "year_dayofweek_hour": time, "dayofweek_hour": counts.count_by_dayofweek_hour(time), "year_sender": sent,
        "hour": counts.count_by_hour(counts.count_by_dayofweek_hour(time)), "year_receiver": received,
        "year_user": counts.count_by_year_user(sent, received)}
    for name, want in expected.items():
        got = counts.one_count_table(counted, name)
        assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect()), name


def test_loading_the_count_tables_twice_changes_nothing(spark):
    payments = archive_payments(spark, tables_dir("sf0.001"))
    stored = {}
    for name in archive.COUNT_TABLE_SCHEMAS:
        stored[name], path = catalog.new_table(spark, name)
        catalog.ensure_bucketed(spark, stored[name], archive.COUNT_TABLE_SCHEMAS[name], counts.COUNT_TABLE_KEYS[name], path=path)
    first = archive.load_count_tables(payments, stored)
    assert all(r["inserted"] == r["offered"] > 0 for r in first.values())
    before = archive.count_table_summary(spark, stored).collect()
    assert all(r["inserted"] == 0 for r in archive.load_count_tables(payments, stored).values())
    assert archive.count_table_summary(spark, stored).collect() == before
