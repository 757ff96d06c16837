"""Stored tables: create-if-missing, insert-ignore, upsert and reruns."""

import pytest

from paytally.sources import tables

SCHEMA = "hour INT, txn_count BIGINT"


def content(spark, root):
    return sorted(tuple(r) for r in tables.read_table(spark, root, SCHEMA).collect())


def test_insert_ignore_keeps_stored_counts(spark, scratch_dir):
    root = f"{scratch_dir}/hour"
    assert tables.ensure_table(spark, root, SCHEMA)
    assert not tables.ensure_table(spark, root, SCHEMA)
    tables.insert_ignore(spark.createDataFrame([(10, 4)], SCHEMA), root, ["hour"], schema=SCHEMA)
    fresh = spark.createDataFrame([(10, 9), (11, 1)], SCHEMA)
    report = tables.insert_ignore(fresh, root, ["hour"], schema=SCHEMA)
    assert report == {"offered": 2, "inserted": 1}
    assert content(spark, root) == [(10, 4), (11, 1)]
    again = tables.insert_ignore(fresh, root, ["hour"], schema=SCHEMA)
    assert again["inserted"] == 0
    assert content(spark, root) == [(10, 4), (11, 1)]


def test_upsert_replaces_fresh_keys_and_keeps_others(spark, scratch_dir):
    root = f"{scratch_dir}/hour"
    tables.write_snapshot(spark.createDataFrame([(10, 4), (12, None)], SCHEMA), root)
    fresh = spark.createDataFrame([(10, 9), (11, 1)], SCHEMA)
    first = tables.upsert(fresh, root, ["hour"], schema=SCHEMA)
    assert content(spark, root) == [(10, 9), (11, 1), (12, None)]
    second = tables.upsert(fresh, root, ["hour"], schema=SCHEMA)
    assert second != first
    assert content(spark, root) == [(10, 9), (11, 1), (12, None)]


def test_snapshot_write_errors_are_raised(spark, scratch_dir):
    from pyspark.sql import functions as F

    root = f"{scratch_dir}/t"
    tables.write_snapshot(spark.createDataFrame([(1, 1)], SCHEMA), root)
    broken = spark.createDataFrame([(2, 2)], SCHEMA).withColumn("txn_count", F.raise_error(F.lit("made-up failure")).cast("bigint"))
    with pytest.raises(Exception, match="made-up failure"):
        tables.write_snapshot(broken, root)
    assert content(spark, root) == [(1, 1)]
    tables.write_snapshot(spark.createDataFrame([(3, 3)], SCHEMA), root)
    assert content(spark, root) == [(3, 3)]


def test_payments_ingest_rerun_stores_same_content(spark, scratch_dir):
    from conftest import tables_dir

    from paytally.plans.archive import ingest_archive, ingest_day, read_payments
    from paytally.plans.inputs import archive_lines

    lines = archive_lines(spark, tables_dir("sf0.001"))
    ingest_archive(lines, f"{scratch_dir}/p", f"{scratch_dir}/q")
    first = sorted(read_payments(spark, f"{scratch_dir}/p").collect())
    ingest_archive(lines, f"{scratch_dir}/p", f"{scratch_dir}/q")
    assert sorted(read_payments(spark, f"{scratch_dir}/p").collect()) == first
    quarantined = tables.read_table(spark, f"{scratch_dir}/q").count()
    assert len(first) + quarantined == lines.count()

    day_root = f"{scratch_dir}/day"
    one = ingest_day(lines, "2017-06-15", day_root)
    two = ingest_day(lines, "2017-06-15", day_root)
    assert one["inserted"] > 0 and two["inserted"] == 0


def test_a_half_written_snapshot_does_not_block_the_table(spark, scratch_dir):
    import os

    root, schema = f"{scratch_dir}/t", "k INT, v INT"
    os.makedirs(f"{root}/v000001")
    assert not tables.table_exists(spark, root)
    assert tables.ensure_table(spark, root, schema)
    assert tables.read_table(spark, root, schema).count() == 0
    os.makedirs(f"{root}/v000003")
    assert tables.read_table(spark, root, schema).count() == 0
    tables.write_snapshot(spark.createDataFrame([(1, 2)], schema), root)
    assert [tuple(r) for r in tables.read_table(spark, root, schema).collect()] == [(1, 2)]


def test_payments_load_from_text_files(spark, scratch_dir):
    import os

    from helpers import record

    from paytally.operators.parse import payments
    from paytally.plans.archive import ingest_day_text, read_payments
    from paytally.sources.archive import read_lines_text

    root = f"{scratch_dir}/archive"
    os.makedirs(f"{root}/2015_01")
    for day, senders in (("01-00", "12"), ("01-01", "3"), ("02-00", "45")):
        with open(f"{root}/2015_01/pay_2015_01_{day}.json", "w") as file:
            file.write("\n".join([*(record(sender=s) for s in senders), "broken", ""]))
    everything = payments(read_lines_text(spark, root)).collect()
    assert sorted((r.file_path, r.sender_id) for r in everything)[-1] == ("2015_01/pay_2015_01_02-00.json", 5) and len(everything) == 5
    assert len(read_lines_text(spark, root, "2015-01-01").inputFiles()) == 2
    assert ingest_day_text(spark, root, "2015-01-01", f"{root}/p")["inserted"] == 3
    assert ingest_day_text(spark, root, "2015-01-01", f"{root}/p")["inserted"] == 0
    assert sorted(r.sender_id for r in read_payments(spark, f"{root}/p").collect()) == [1, 2, 3]


def test_refresh_adds_only_new_files_and_each_once(spark, scratch_dir):
    from helpers import lines_df, record

    from paytally.plans.archive import COUNT_TABLE_SCHEMAS
    from paytally.plans.refresh import refresh_count_tables, refresh_summary

    schema, root = COUNT_TABLE_SCHEMAS["year_sender"], f"{scratch_dir}/senders"
    tables.write_snapshot(spark.createDataFrame([(2015, 1, 5), (2015, 2, None), (2014, 1, 3)], schema), root)

    def stored():
        return {(r.year, r.sender_id): r.txn_count for r in tables.read_table(spark, root, schema).collect()}

    def day(number, *senders):
        return lines_df(spark, [record(sender=s) for s in senders], f"2015_01/pay_2015_01_{number}-00.json")

    lines = day("01", "1", "9").union(day("02", "1", "1", "2", "3", "x"))
    changes = refresh_count_tables(lines, "2015-01-02", {"year_sender": root})
    assert stored() == {(2015, 1): 7, (2015, 2): None, (2015, 3): 1, (2014, 1): 3}
    summary = {r.year: tuple(r)[2:] for r in refresh_summary(spark, changes).collect()}
    assert summary == {2015: (3, 1, 8), 2014: (1, 0, 3)}

    before, after = refresh_count_tables(lines, "2015-01-02", {"year_sender": root})["year_sender"]
    assert before == after

    # A list whose snapshot was never finished does not count.
    day("03", "3").select("file_path").write.parquet(f"{root}/f000003")
    refresh_count_tables(lines.union(day("03", "3")), "2015-01-02", {"year_sender": root})
    assert stored() == {(2015, 1): 7, (2015, 2): None, (2015, 3): 2, (2014, 1): 3}
