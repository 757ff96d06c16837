"""Stored records, connected users and the hourly forecast."""

import datetime as dt
import random

import pytest
from conftest import tables_dir
from helpers import lines_df, record
from test_plans import plan

from paytally.operators.counts import count_by_year_sender
from paytally.operators.forecast import hourly_forecast
from paytally.operators.habits import connected_users
from paytally.plans import records
from paytally.plans.inputs import archive_lines, archive_payments

PAYMENTS = "sender_id BIGINT, receiver_id BIGINT, event_time TIMESTAMP_NTZ"


def test_reports_read_only_their_fields_of_stored_records(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    records.ingest_records(archive_lines(spark, folder), scratch_dir)
    stored = records.read_records(spark, scratch_dir)
    text = plan(stored.select(records.text_field("$.message")))
    assert "parseJson" not in text and "username" not in text and "ReadSchema: struct<record:struct<" in text
    report = count_by_year_sender(stored)
    assert "ReadSchema: struct<sender_id:bigint,event_time:timestamp_ntz>" in plan(report)
    assert sorted(report.collect()) == sorted(count_by_year_sender(archive_payments(spark, folder)).collect())


def test_messages_of_other_types_have_no_terms(spark, scratch_dir):
    from paytally.operators.habits import message_terms

    values = [record(message=m) for m in ("Pizza　pizza  ÉTÉ", 5, None, ["a"], "", "pizza!")] + [record("9", message="PIZZA"), record(message="x", created="2016-01-01T00:00:00Z")]
    records.ingest_records(lines_df(spark, values), scratch_dir)
    got = message_terms(records.read_records(spark, scratch_dir).withColumn("message", records.text_field("$.message"))).collect()
    assert sorted((r.year, r.term, r.txn_count, r.senders, round(r.txn_share * 7, 6)) for r in got) == [
        (2015, "pizza", 2, 2, 2), (2015, "pizza!", 1, 1, 1), (2015, "été", 1, 1, 1), (2016, "x", 1, 1, 7)]


def test_groups_are_the_users_that_payments_connect(spark):
    rng = random.Random(4)
    # Made-up payments: sparse links, one busy user, a long chain and self-payments.
    pairs = [(y, rng.randrange(400), rng.randrange(400)) for y in (2014, 2015) for _ in range(150)]
    pairs += [(2015, 7, rng.randrange(500, 560)) for _ in range(200)] + [(2014, i, i + 1) for i in range(1000, 1090)] + [(2014, 5000, 5000), (2015, 5001, 5001)]
    expected = {}
    for year in (2014, 2015):
        group = {}
        for _, a, b in (p for p in pairs if p[0] == year):
            joined = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(joined, joined))
        expected.update({(year, user): (min(users), len(users)) for user, users in group.items()})
    rows = spark.createDataFrame([(a, b, dt.datetime(y, 3, 1)) for y, a, b in pairs], PAYMENTS)
    got = connected_users(rows).collect()
    assert {(r.year, r.user_id): (r.group_id, r.group_users) for r in got} == expected and len(got) == len(expected)
    assert connected_users(rows.limit(0)).count() == 0


@pytest.mark.parametrize("odd_day", [False, True])
def test_forecast_beats_repeating_the_last_week(spark, odd_day):
    rng = random.Random(6)
    start = dt.datetime(2015, 6, 1)
    counts = {}
    for h in range(-100 * 24, 28 * 24):
        t = start + dt.timedelta(hours=h)
        rate = 6 + 4 * (8 <= t.hour < 22) + 5 * (t.weekday() > 4)
        counts[t] = sum(rng.random() < rate / 40 for _ in range(40)) * (30 if odd_day and t.date() == dt.date(2015, 5, 28) else 1)
    rows = spark.createDataFrame([(1, 2, t) for t, n in counts.items() for _ in range(n)], PAYMENTS)
    got = hourly_forecast(rows, start).orderBy("hour_start").collect()
    assert [(r.hour_start, r.actual) for r in got] == [(t, n) for t, n in counts.items() if t >= start]
    error = sum((r.forecast - r.actual) ** 2 for r in got)
    assert error < sum((counts[start + dt.timedelta(hours=i % 168 - 168)] - r.actual) ** 2 for i, r in enumerate(got))
    # The week before has the odd day too, so the forecast is also held against a level without it.
    assert error < 672 * 15
    early = hourly_forecast(rows.where("event_time < TIMESTAMP_NTZ'2015-06-01 00:00:00'"), start).orderBy("hour_start").collect()
    assert [r.forecast for r in early] == [r.forecast for r in got] and not any(r.actual for r in early)
    assert {r.forecast for r in hourly_forecast(rows.limit(0), start).collect()} == {0.0}


def test_forecast_beats_repeating_the_last_week_on_the_archive(spark):
    start = dt.datetime(2017, 12, 4)
    payments = archive_payments(spark, tables_dir("sf0.1")).cache()
    got = hourly_forecast(payments, start).orderBy("hour_start").collect()
    week = {r[0]: r[1] for r in payments.where("event_time >= TIMESTAMP_NTZ'2017-11-27 00:00:00' AND event_time < TIMESTAMP_NTZ'2017-12-04 00:00:00'")
            .selectExpr("timestampdiff(HOUR, TIMESTAMP_NTZ'2017-11-27 00:00:00', event_time) AS h").groupBy("h").count().collect()}
    assert len(got) == 672
    assert sum((r.forecast - r.actual) ** 2 for r in got) < sum((week.get(i % 168, 0) - r.actual) ** 2 for i, r in enumerate(got))
    payments.unpersist()
