"""Every batch and live query against its DuckDB expected-result SQL."""

import duckdb
import pytest
from conftest import tables_dir
from helpers import rows_of

from paytally.plans import archive, records, reports, topic, users
from paytally.plans.expected_sql import available, expected_sql
from paytally.streaming import jobs as live

TABLES = ("archive_lines", "stream_messages", "topic_log", "prior_time_counts", "prior_sender_counts", "prior_receiver_counts")


def job(name):
    for module in (archive, records, reports, users, topic, live):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_expected_result(spark, name, scale):
    folder = tables_dir(scale)
    got = job(name)(spark, folder)
    assert rows_of(got.collect()) == duck_rows(folder, expected_sql(name))
