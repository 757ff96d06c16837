"""Parsing archive lines into payments, one changed field at a time."""

import datetime as dt
import json

import pytest
from helpers import lines_df, record
from pyspark.sql import functions as F

from paytally.operators.parse import parse_lines, parse_messages, payments

BASE = json.loads(record())


def variant(**changes):
    body = json.loads(json.dumps(BASE))
    for key, value in changes.items():
        if value is KeyError:
            body.pop(key, None)
        else:
            body[key] = value
    return json.dumps(body)


# (line text, expected (sender, receiver, event_time) or None when dropped).
# All lines are made up for the tests; several are deliberately corrupted.
CASES = {
    "plain": (record(), (1, 2, dt.datetime(2015, 1, 1, 10, 0, 5))),
    "numeric ids": (record(sender=1, receiver=2), (1, 2, dt.datetime(2015, 1, 1, 10, 0, 5))),
    "padded string id": (record(sender=" 7 "), (7, 2, dt.datetime(2015, 1, 1, 10, 0, 5))),
    "number with fraction": (record(sender=1.9), (1, 2, dt.datetime(2015, 1, 1, 10, 0, 5))),
    "big number with fraction": ('{"actor": {"id": 2000000000000000403.0}, "transactions": [{"target": {"id": "5"}}], '
                                 '"created_time": "2015-01-01T10:00:05Z"}', (2000000000000000403, 5,
                                                                               dt.datetime(2015, 1, 1, 10, 0, 5))),
    "string with fraction": (record(sender="1.9"), None),
    "boolean id": (record(sender=True), None),
    "id beyond 64 bits": (record(sender="99999999999999999999"), None),
    "missing actor": (variant(actor=KeyError), None),
    "empty transactions": (variant(transactions=[]), None),
    "string target": (variant(transactions=[{"target": "+1-555-0100"}]), None),
    "second recipient ignored": (variant(transactions=[{"target": {"id": "2"}}, {"target": "x"}]),
                                 (1, 2, dt.datetime(2015, 1, 1, 10, 0, 5))),
    "offset ignored": (record(created="2015-01-01T23:30:00-08:00"), (1, 2, dt.datetime(2015, 1, 1, 23, 30))),
    "fraction of second": (record(created="2015-01-01T23:30:00.123Z"), (1, 2, dt.datetime(2015, 1, 1, 23, 30))),
    "impossible date": (record(created="2015-02-30T10:00:00Z"), None),
    "date only": (record(created="2015-01-01"), None),
    "hour 25": (record(created="2015-01-01T25:00:00Z"), None),
    "cut after hour": (record(created="2015-01-01T10"), None),
    "second 60": (record(created="2015-06-30T23:59:60Z"), None),
    "year 0": (record(created="0000-01-01T10:00:00Z"), None),
    "time as number": (variant(created_time=20150101100005), None),
    "truncated line": (record()[:60], None),
    "single quotes": (record().replace('"', "'"), None),
    "text after object": (record() + ' {"id": "x"}', (1, 2, dt.datetime(2015, 1, 1, 10, 0, 5))),
    "actor twice": (record().replace('"actor":', '"actor": {"id": "9"}, "actor":', 1), None),
    "blank": ("   ", None),
    "not an object": ("[1, 2, 3]", None),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_parse_case(spark, case):
    text, expected = CASES[case]
    got = payments(lines_df(spark, [text])).collect()
    if expected is None:
        assert got == []
    else:
        assert [(r.sender_id, r.receiver_id, r.event_time) for r in got] == [expected]


def test_every_line_is_payment_or_reject(spark):
    parsed = parse_lines(lines_df(spark, [text for text, _ in CASES.values()])).collect()
    valid = [r for r in parsed if r.reason is None]
    assert len(parsed) == len(CASES)
    assert len(valid) == sum(1 for _, e in CASES.values() if e is not None)
    assert all(r.reason for r in parsed if r not in valid)


def test_repeated_lines_count_each_time(spark):
    assert payments(lines_df(spark, [record(), record()])).count() == 2


def test_ticks_read_only_the_time(spark):
    msgs = spark.createDataFrame(
        [(0, 1, variant(actor=KeyError)), (0, 2, None), (0, 3, "not json"), (0, 4, record(created="2015-01-01"))],
        "source_partition INT, seq BIGINT, value STRING",
    )
    got = {r.seq: r.event_time for r in parse_messages(msgs).collect()}
    assert got == {1: dt.datetime(2015, 1, 1, 10, 0, 5), 2: None, 3: None, 4: None}


def test_long_numeric_ids_keep_all_digits(spark):
    from helpers import lines_df, record

    from paytally.operators.parse import payments

    ids = ["1.234567890123456789e18", "2000000000000000403." + "0" * 22]
    lines = [record(sender="S", receiver="S").replace('"S"', i) for i in ids]
    got = [(r.sender_id, r.receiver_id) for r in payments(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == [(1234567890123456789,) * 2, (2000000000000000403,) * 2]


def test_numbers_are_cut_at_the_point_from_their_exact_value(spark):
    from decimal import ROUND_DOWN, Decimal

    from paytally.functions.records import whole_part

    numbers = ["7." + "9" * 40, "-7." + "9" * 40, "9223372036854775808.0e0", "9223372036854775807.9e0", "-9223372036854775808.0", "1e400", "0e9",
               "1e-99", "0.0000123e7", "2000009990001000017.0E+0", "12e3", "120000e-3", "0.5e1", "1" + "0" * 50 + "e-50", "-0.0", "3"]
    lines = ['{"actor": {"id": %s}, "transactions": [{"target": {"id": %s}}, 5], "created_time": "2015-01-01T10:00:05Z"}' % (n, n) for n in numbers]
    wide = {n: int(Decimal(n).to_integral_value(ROUND_DOWN)) for n in numbers}
    fits = {n: w if -2**63 <= w < 2**63 else None for n, w in wide.items()}
    got = spark.createDataFrame([(n,) for n in numbers], "n STRING").select(whole_part(F.col("n"))).collect()
    assert [r[0] for r in got] == list(fits.values())
    # In a record, a later transaction of any form changes nothing.
    rows = parse_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [(r.sender_id, r.receiver_id) for r in rows] == [(f, f) for f in fits.values()]
