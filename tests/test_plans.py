"""Physical plans: no Python in batch paths, pushdown and pruning reach the scan."""

import pytest
from conftest import tables_dir

from paytally.plans import archive, reports, topic, users


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def whole_plans(spark, monkeypatch):
    """Plans from the scan on: a checkpoint would hide all that comes before it."""
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: df)


def test_batch_counts_run_without_python(spark, whole_plans):
    folder = tables_dir("sf0.001")
    for df in (reports.count_by_year_dayofweek_hour(spark, folder), users.count_by_year_user(spark, folder),
               users.top_senders(spark, folder), topic.run_count_history_hour(spark, folder)):
        text = plan(df)
        assert "FileScan" in text and "Python" not in text and "ArrowEval" not in text


def test_json_parsed_once_per_line(spark):
    text = plan(reports.count_by_hour(spark, tables_dir("sf0.001")))
    assert text.count("parseJson") == 1


def test_day_filter_pushed_to_scan(spark):
    from paytally.plans.inputs import archive_lines
    from paytally.sources.archive import day_lines

    text = plan(day_lines(archive_lines(spark, tables_dir("sf0.001")), "2017-06-15"))
    assert "PushedFilters" in text and "StringStartsWith(file_path,2017_06/pay_2017_06_15-)" in text


def test_stored_tables_prune_columns(spark, scratch_dir):
    from paytally.plans.inputs import archive_lines
    from paytally.sources import tables

    folder = tables_dir("sf0.001")
    root = f"{scratch_dir}/p"
    archive.ingest_archive(archive_lines(spark, folder), root, f"{scratch_dir}/q")
    df = tables.read_table(spark, root).select("sender_id").where("year = 2015")
    text = plan(df)
    assert "ReadSchema: struct<sender_id:bigint>" in text
    assert "PartitionFilters: [isnotnull(year" in text


def test_run_counter_has_no_unpartitioned_window(spark, whole_plans):
    text = plan(topic.run_count_history_hour(spark, tables_dir("sf0.001")))
    assert "Window" in text and "SinglePartition" not in text


def test_top_k_limits_before_the_shuffle(spark):
    df = users.top_senders(spark, tables_dir("sf0.001"), year=None, k=10)
    text = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text + final
    assert "Partial" in final.split("WindowGroupLimit", 2)[-1] or "Partial" in text
