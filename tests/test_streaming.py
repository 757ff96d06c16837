"""Live jobs over a made-up topic, fed one delivery file per micro-batch."""

import datetime as dt
import os

import pytest
from helpers import record

from paytally.sources.topic import MESSAGE_SCHEMA, read_topic_files
from paytally.streaming import jobs
from paytally.streaming.sinks import join_landed_files, read_partitioned

# seq, created_time: one topic partition, made up for the tests.
TIMES = [
    "2015-01-01T10:00:05", "2015-01-01T10:00:40", "2015-01-01T10:01:10", "2015-01-01T11:00:00",
    "2015-01-01T11:30:00", "2015-01-01T11:30:30", "2015-01-01T10:59:59", "2015-01-02T10:15:00",
    "2015-01-02T11:15:30",
]
HOUR_COUNTER = [1, 2, 3, 1, 2, 3, 1, 2, 1]
MINUTE_COUNTER = [1, 2, 1, 1, 1, 2, 1, 1, 2]
X = [36005, 36040, 36070, 39600, 41400, 41430, 39599, 36900, 40530]


def messages(extra=()):
    base = dt.datetime(2015, 1, 1, 10)
    rows = [(0, seq, base + dt.timedelta(seconds=seq), record(created=t + "Z")) for seq, t in enumerate(TIMES)]
    return rows + list(extra)


def write_deliveries(spark, folder, rows, cuts):
    """Write rows as numbered delivery files split at ``cuts``, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    bounds = [0, *cuts, len(rows)]
    existing = len([n for n in os.listdir(folder) if n.endswith(".parquet")])
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        if lo == hi:
            continue
        pdf = spark.createDataFrame(rows[lo:hi], MESSAGE_SCHEMA).toPandas()
        path = os.path.join(folder, f"delivery-{existing + i:04d}.parquet")
        pdf["ingest_time"] = pdf["ingest_time"].dt.tz_localize("UTC")
        pdf.to_parquet(path, index=False, coerce_timestamps="us")
        stamp = 1_700_000_000 + existing + i
        os.utime(path, (stamp, stamp))


def run(spark, start, source, out, checkpoint, **kwargs):
    query = start(read_topic_files(spark, source, max_files_per_trigger=1), out, checkpoint,
                  trigger=jobs.ALL_AVAILABLE, **kwargs)
    query.awaitTermination()
    return query


@pytest.mark.parametrize("cuts", [[], [1, 2, 3, 4, 5, 6, 7, 8], [4], [2, 7]])
def test_hour_snapshot_any_batch_split(spark, scratch_dir, cuts):
    write_deliveries(spark, f"{scratch_dir}/in", messages(), cuts)
    run(spark, jobs.start_snapshot, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", unit="hour")
    snap = read_partitioned(spark, f"{scratch_dir}/out", jobs.SNAPSHOT_SCHEMA).collect()
    assert [tuple(r) for r in snap] == [(0, 2015, 1, 2, 5, 11, 15, 30, 1)]


def test_minute_snapshot(spark, scratch_dir):
    write_deliveries(spark, f"{scratch_dir}/in", messages(), [3, 6])
    run(spark, jobs.start_snapshot, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", unit="minute")
    snap = spark.read.parquet(f"{scratch_dir}/out").select("counting").first()
    assert snap.counting == MINUTE_COUNTER[-1]


def test_live_series_points(spark, scratch_dir):
    write_deliveries(spark, f"{scratch_dir}/in", messages(), [5])
    run(spark, jobs.start_live_series, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = sorted(spark.read.parquet(f"{scratch_dir}/out").collect(), key=lambda r: r.seq)
    assert [r.y for r in got] == HOUR_COUNTER
    assert [r.x for r in got] == X
    assert got[0].point == '{"x": [36005], "y": [1]}'


def test_restart_neither_loses_nor_repeats(spark, scratch_dir):
    rows = messages()
    write_deliveries(spark, f"{scratch_dir}/in", rows[:5], [2])
    run(spark, jobs.start_live_series, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    write_deliveries(spark, f"{scratch_dir}/in", rows[5:], [2])
    run(spark, jobs.start_live_series, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = sorted(spark.read.parquet(f"{scratch_dir}/out").collect(), key=lambda r: r.seq)
    assert [r.seq for r in got] == list(range(len(TIMES)))
    assert [r.y for r in got] == HOUR_COUNTER


def test_clock_counts_keep_late_ticks(spark, scratch_dir):
    write_deliveries(spark, f"{scratch_dir}/in", messages(), [1, 2, 3, 4, 5, 6, 7, 8])
    run(spark, jobs.start_clock_counts, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", unit="hour")
    got = {r.window_start: r.txn_count for r in
           read_partitioned(spark, f"{scratch_dir}/out", jobs.CLOCK_SCHEMA).collect()}
    assert got == {dt.datetime(2015, 1, 1, 10): 4, dt.datetime(2015, 1, 1, 11): 3,
                   dt.datetime(2015, 1, 2, 10): 1, dt.datetime(2015, 1, 2, 11): 1}


def test_tally_counts_rejected_messages(spark, scratch_dir):
    # a tombstone, text that is not JSON and a date-only time: made-up broken messages
    extra = [(0, 100, dt.datetime(2015, 1, 3), None), (0, 101, dt.datetime(2015, 1, 3), "{not json"),
             (1, 5, dt.datetime(2015, 1, 3), record(created="2015-01-03"))]
    write_deliveries(spark, f"{scratch_dir}/in", messages(extra), [4])
    query = run(spark, jobs.start_message_tally, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = {tuple(r) for r in read_partitioned(spark, f"{scratch_dir}/out", jobs.TALLY_SCHEMA).collect()}
    assert got == {(0, 11, 9, 2), (1, 1, 0, 1)}
    per_batch = [p.observedMetrics["raw_messages"]["messages"] for p in query.recentProgress
                 if "raw_messages" in p.observedMetrics]
    assert sum(per_batch) == 12 and len(per_batch) == 2


def test_partitions_without_ticks_keep_snapshot(spark, scratch_dir):
    other = [(1, 50, dt.datetime(2015, 1, 1, 9), record(created="2015-01-01T09:00:00Z"))]
    write_deliveries(spark, f"{scratch_dir}/in", other, [])
    run(spark, jobs.start_snapshot, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", unit="hour")
    write_deliveries(spark, f"{scratch_dir}/in", messages(), [3])
    run(spark, jobs.start_snapshot, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", unit="hour")
    snap = {r.source_partition: r.hour for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert snap == {0: 11, 1: 9}


@pytest.mark.parametrize("pieces", [1, 3, 7])
def test_stream_counter_equals_batch_history(spark, scratch_dir, pieces):
    """The live counter over a topic log cut into deliveries equals the batch recomputation."""
    from conftest import tables_dir

    from paytally.operators.parse import ticks
    from paytally.operators.ticks import run_count_history
    from paytally.sources.topic import read_topic_log

    log_path = f"{tables_dir('sf0.001')}/stream_messages.parquet"
    log = read_topic_log(spark, log_path)
    # arrival order: ingest time never decreases with the offset inside a partition
    rows = [tuple(r) for r in log.orderBy("ingest_time", "source_partition", "seq").collect()]
    step = -(-len(rows) // pieces)
    write_deliveries(spark, f"{scratch_dir}/in", rows, list(range(step, len(rows), step)))
    run(spark, jobs.start_live_series, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    live = {(r.source_partition, r.seq): r.y for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    batch = {(r.source_partition, r.seq): r.counting for r in run_count_history(ticks(log), "hour").collect()}
    assert live == batch


def test_far_off_years_do_not_stop_the_counter(spark, scratch_dir):
    years = ["0201", "9999", "9999", "2017"]
    rows = [(0, i, dt.datetime(2017, 6, 11), record(created=f"{y}-03-04T05:06:07Z")) for i, y in enumerate(years)]
    write_deliveries(spark, f"{scratch_dir}/in", rows, [2])
    run(spark, jobs.start_live_series, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert [r.y for r in spark.read.parquet(f"{scratch_dir}/out").orderBy("seq").collect()] == [1, 2, 3, 4]


def test_a_counted_batch_that_runs_again_gives_the_same_values(spark, scratch_dir):
    from paytally.streaming.counters import count_runs_sink

    seen = []
    write = count_runs_sink(f"{scratch_dir}/ck", "hour", lambda counted, batch_id: seen.append([r.counting for r in counted.orderBy("source_partition", "seq").collect()]))
    times = [(0, 1, 10), (0, 2, 10), (1, 5, 9)], [(0, 3, 10), (0, 4, 11)], [(1, 6, 9), (0, 5, 11), (0, 6, 11)]
    for batch_id in (0, 1, 1, 2, 2):
        rows = [(p, seq, dt.datetime(2015, 1, 1, hour)) for p, seq, hour in times[batch_id]]
        write(spark.createDataFrame(rows, "source_partition INT, seq BIGINT, event_time TIMESTAMP_NTZ"), batch_id)
    assert seen == [[1, 2, 1], [3, 1], [3, 1], [2, 3, 2], [2, 3, 2]]


def test_state_outlives_a_restart_in_rocksdb(spark, scratch_dir):
    """Late ticks after a restart add to counts that only the state store holds."""
    rows = messages()
    for part in (rows[:4], rows[4:]):
        write_deliveries(spark, f"{scratch_dir}/in", part, [2])
        query = run(spark, jobs.start_clock_counts, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    got = {r.window_start: r.txn_count for r in read_partitioned(spark, f"{scratch_dir}/out", jobs.CLOCK_SCHEMA).collect()}
    assert sum(got.values()) == len(TIMES) and got[dt.datetime(2015, 1, 1, 10)] == 4


def test_topic_without_ticks_gives_no_rows(spark, scratch_dir):
    from paytally.streaming import jobs

    folder = f"{scratch_dir}/tables"
    spark.createDataFrame([(0, 1, dt.datetime(2017, 6, 11), "not json")], MESSAGE_SCHEMA).write.parquet(f"{folder}/stream_messages.parquet")
    for job in (jobs.stream_hour_snapshot, jobs.stream_clock_hour_counts, jobs.stream_live_series):
        assert job(spark, folder).count() == 0


def test_closed_hours_keep_their_count_and_are_forgotten(spark, scratch_dir):
    # Made-up arrivals. The one of 11:10 closes the hour from 10:00, which takes effect one micro-batch later.
    times = ["0999-01-01T10:00:00", "2015-01-01T10:00:05", "2015-01-01T11:09:59", "2015-01-01T10:30:00", "2035-01-01T00:00:00",
             "2015-01-01T10:31:00", "2015-01-01T11:10:00", "2015-01-01T10:32:00", "2015-01-01T11:20:00", "2015-01-01T10:33:00"]
    start = dt.datetime(2015, 1, 1, 12)
    rows = [(0, i, start + dt.timedelta(minutes=i), record(created=t)) for i, t in enumerate(times)]
    for part in (rows[:5], rows[5:]):
        write_deliveries(spark, f"{scratch_dir}/in", part, range(1, len(part)))
        query = run(spark, jobs.start_bounded_clock_counts, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = {r.window_start: r.txn_count for r in read_partitioned(spark, f"{scratch_dir}/out", jobs.CLOCK_SCHEMA).collect()}
    assert got == {dt.datetime(999, 1, 1, 10): 1, dt.datetime(2015, 1, 1, 10): 4, dt.datetime(2015, 1, 1, 11): 3}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_current_table_survives_a_failed_replacement(spark, scratch_dir):
    from paytally.streaming.sinks import current_table_sink, overwrite_partitions

    def counts(*rows):
        return spark.createDataFrame([(dt.datetime(2015, 1, 1, h), n) for h, n in rows], jobs.CLOCK_SCHEMA)

    out = f"{scratch_dir}/out"
    write = current_table_sink(out, jobs.CLOCK_SCHEMA)
    write(counts((1, 5), (2, 6)), 0)
    write(counts((2, 7)), 1)
    # The date's files are gone when the second batch runs again.
    overwrite_partitions(counts((3, 1)).selectExpr("*", "DATE'2015-01-01' AS window_date"), out, "window_date")
    write(counts((2, 7)), 1)
    got = read_partitioned(spark, out, jobs.CLOCK_SCHEMA).collect()
    assert {(r.window_start.hour, r.txn_count) for r in got} == {(1, 5), (2, 7)}


@pytest.mark.parametrize("bound", [0, 600, 7200])
def test_ticks_beyond_bound_equal_brute_force(spark, bound):
    from conftest import tables_dir

    from paytally.operators.parse import parse_messages
    from paytally.operators.ticks import timed_arrivals
    from paytally.plans.inputs import table_path
    from paytally.plans.topic import late_ticks_beyond_bound
    from paytally.sources.topic import read_topic_log

    folder = tables_dir("odd")
    ticks = timed_arrivals(parse_messages(read_topic_log(spark, table_path(folder, "topic_log")))).collect()
    want, newest = {}, {}
    top = -1
    for r in sorted(ticks, key=lambda r: r.arrived):
        top = newest[r.arrived] = max(top, -1 if r.dated_ahead else r.at)
    for r in ticks:
        end = (r.at // 3600 + 1) * 3600
        n, late, overdue = want.get((r.source_partition, end), (0, 0, 0))
        closed = newest[r.arrived] >= end + bound
        want[r.source_partition, end] = (n + 1, late + closed, max(overdue, newest[r.arrived] - end) if closed else overdue)
    got = late_ticks_beyond_bound(spark, folder, bound).collect()
    assert sorted((r.ticks, r.late_ticks, r.overdue_seconds) for r in got) == sorted(v for v in want.values() if v[1])


@pytest.mark.parametrize("joined", [False, True])
def test_redelivered_payments_land_once(spark, scratch_dir, joined):
    # Made-up deliveries: repeats within and across micro-batches, on another partition, and unusable messages.
    at = dt.datetime(2017, 6, 11)
    a, b, c = record("1"), record("2", created="0201-01-01T00:00:00Z"), record("3", created="9999-12-31T23:59:59Z")
    rows = [(0, 1, at, a), (0, 2, at, a), (1, 3, at, a), (0, 4, at, None), (0, 5, at, b), (0, 6, at, a), (0, 7, at, a[:20]),
            (0, 8, at, b), (0, 9, at, c), (0, 10, at, a + " "), (0, 11, at, c)]
    out = f"{scratch_dir}/out"
    for part, cuts in ((rows[:5], [2]), (rows[5:], [3, 5])):
        write_deliveries(spark, f"{scratch_dir}/in", part, cuts)
        run(spark, jobs.start_payments_landing, f"{scratch_dir}/in", out, f"{scratch_dir}/ck")
        run(spark, jobs.start_quarantine, f"{scratch_dir}/in", f"{scratch_dir}/quarantine", f"{scratch_dir}/ck-quarantine")
        if joined:
            join_landed_files(spark, out, f"{out}-joined")
            out = f"{out}-joined"
    got = read_partitioned(spark, out, jobs.LANDED_SCHEMA).select("source_partition", "seq", "sender_id").collect()
    assert {tuple(r) for r in got} == {(0, 1, 1), (1, 3, 1), (0, 5, 2), (0, 9, 3), (0, 10, 1)} and len(got) == 5
    assert {r.seq for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()} == {4, 7}


def test_landing_takes_each_text_of_a_partition_once(spark):
    from conftest import tables_dir

    from paytally.operators.parse import parse_lines
    from paytally.sources.topic import read_topic_log

    folder = tables_dir("odd")
    parsed = parse_lines(read_topic_log(spark, f"{folder}/topic_log.parquet"), ("source_partition", "seq")).where("reason IS NULL")
    first = {}
    for r in parsed.collect():
        first[r.source_partition, r.value] = min(r.seq, first.get((r.source_partition, r.value), r.seq))
    got = jobs.stream_payments_landing(spark, folder).select("source_partition", "seq").collect()
    assert sorted(map(tuple, got)) == sorted((p, seq) for (p, _), seq in first.items())


@pytest.mark.parametrize("cuts", [[], [3, 7]])
def test_user_days_count_redelivered_payments_once(spark, scratch_dir, cuts):
    at = dt.datetime(2017, 6, 11)
    a, b = record("1", "2"), record("2", "2", created="9999-12-31T23:59:59Z")
    rows = [(0, i, at, v) for i, v in enumerate([a, a, b, None, record("1", "3"), a, "{broken", b, record("3", "1", created="2015-01-02T00:00:00Z")])]
    for part in (rows[:5], rows[5:]):
        write_deliveries(spark, f"{scratch_dir}/in", part, [c for c in cuts if c < len(part)])
        run(spark, jobs.start_user_day_counts, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = read_partitioned(spark, f"{scratch_dir}/out", jobs.USER_DAY_SCHEMA).selectExpr("year(date) * 10000 + month(date) * 100 + day(date)", "user_id", "sent", "received")
    assert sorted(map(tuple, got.collect())) == [
        (20150101, 1, 2, 0), (20150101, 2, 0, 1), (20150101, 3, 0, 1), (20150102, 1, 0, 1), (20150102, 3, 1, 0), (99991231, 2, 1, 1)]


def test_topic_becomes_daily_archive_files(spark, scratch_dir):
    from paytally.sources.archive import read_lines_text

    late = dt.datetime(2015, 1, 1, 23, 59, 59)
    rows = [(0, 1, late, "a\r\nb"), (0, 2, late, None), (1, 3, late, "é x"), (0, 4, late + dt.timedelta(seconds=1), ""), (0, 5, late + dt.timedelta(days=1), "a\r\nb")]
    for part in (rows[:3], rows[3:]):
        write_deliveries(spark, f"{scratch_dir}/in", part, [1])
        run(spark, jobs.start_archiving, f"{scratch_dir}/in", f"{scratch_dir}/archive", f"{scratch_dir}/ck")
    got = [(r.file_path[:22], r.value) for r in read_lines_text(spark, f"{scratch_dir}/archive").collect()]
    assert sorted(got) == [("2015_01/pay_2015_01_01", "a  b"), ("2015_01/pay_2015_01_01", "é x"), ("2015_01/pay_2015_01_02", ""), ("2015_01/pay_2015_01_02", "a  b")]
    assert read_lines_text(spark, f"{scratch_dir}/archive", "2015-01-02").count() == 2


def test_archive_files_are_replaced_when_a_batch_runs_again(spark, scratch_dir):
    from paytally.sources.archive import read_lines_text
    from paytally.streaming.sinks import day_files_sink

    write = day_files_sink(f"{scratch_dir}/archive", file_offsets=4)
    rows = spark.createDataFrame([(dt.date(2015, 1, 1), i, str(i)) for i in range(15)], "day DATE, seq BIGINT, value STRING")
    write(rows, 4)
    write(rows.repartition(7), 4)
    assert read_lines_text(spark, f"{scratch_dir}/archive").count() == 15


def test_number_of_archive_files_follows_the_messages_and_not_their_offsets(spark, scratch_dir):
    from paytally.sources.archive import read_lines_text
    from paytally.streaming.sinks import day_files_sink

    rows = spark.createDataFrame([(dt.date(2015, 1, 1 + i % 2), i << 30, str(i)) for i in range(60)], "day DATE, seq BIGINT, value STRING")
    day_files_sink(f"{scratch_dir}/few")(rows, 0)
    day_files_sink(f"{scratch_dir}/many", file_offsets=10)(rows, 0)
    few, many = (read_lines_text(spark, f"{scratch_dir}/{name}") for name in ("few", "many"))
    assert len(few.inputFiles()) == 2 < len(many.inputFiles()) <= 6
    for lines in (few, many):
        got = [(r.file_path[:22], r.value) for r in lines.collect()]
        assert sorted(got) == sorted((f"2015_01/pay_2015_01_0{1 + i % 2}", str(i)) for i in range(60))


def test_user_days_add_up_to_the_landed_payments(spark):
    from conftest import tables_dir
    from pyspark.sql import functions as F

    folder = tables_dir("odd")
    landed = jobs.stream_payments_landing(spark, folder).withColumn("date", F.to_date("event_time")).cache()
    parts = [landed.groupBy("date", F.col(f"{role}_id").alias("user_id")).count().withColumnRenamed("count", name)
             for role, name in (("sender", "sent"), ("receiver", "received"))]
    want = parts[0].join(parts[1], ["date", "user_id"], "full").select(F.col("date").cast("string"), "user_id", F.coalesce("sent", F.lit(0)), F.coalesce("received", F.lit(0)))
    got = jobs.stream_user_day_counts(spark, folder).withColumn("date", F.col("date").cast("string"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
