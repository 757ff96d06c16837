"""The blocked order operators against straightforward Python versions."""

import random

import pytest

from paytally.operators.sequence import ordinal, prior_max, run_count


def brute_run_count(rows):
    out, last = {}, {}
    for part, seq, key in sorted(rows):
        prev = last.get(part)
        count = prev[1] + 1 if prev is not None and prev[0] == key else 1
        last[part] = (key, count)
        out[(part, seq)] = count
    return out


def brute_prior_max(rows):
    out, best = {}, {}
    for part, seq, value in sorted(rows):
        out[(part, seq)] = best.get(part)
        best[part] = value if best.get(part) is None else max(best[part], value)
    return out


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_run_count_matches_sequential_counter(spark, block_rows):
    rng = random.Random(block_rows)
    rows = []
    for part in range(3):
        seqs = sorted(rng.sample(range(5, 200), 60))  # gaps between seqs, as after dropped messages
        # part 2 is one long run of a single key, crossing every block
        rows += [(part, s, 7 if part == 2 else rng.choice([0, 0, 1, 2])) for s in seqs]
    df = spark.createDataFrame(rows, "p INT, seq BIGINT, k INT")
    got = {(r.p, r.seq): r.counting for r in run_count(df, ["p"], "seq", "k", block_rows=block_rows).collect()}
    assert got == brute_run_count(rows)


@pytest.mark.parametrize("block_rows", [1, 4, 1000])
def test_prior_max_matches_scan(spark, block_rows):
    rng = random.Random(7)
    rows = [(p, s, rng.randint(0, 50)) for p in range(2) for s in sorted(rng.sample(range(100), 40))]
    df = spark.createDataFrame(rows, "p INT, seq BIGINT, v INT")
    got = {(r.p, r.seq): r.m for r in prior_max(df, ["p"], "seq", "v", "m", block_rows=block_rows).collect()}
    assert got == brute_prior_max(rows)


@pytest.mark.parametrize("blocks", [1, 3, 8])
def test_ordinal_is_gap_free_and_ordered(spark, blocks):
    from pyspark.sql import functions as F

    rng = random.Random(blocks)
    # a hot value holds a third of the rows; ids make the order total
    rows = [(i, 5 if i % 3 == 0 else rng.randint(0, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, "id INT, v INT")
    got = ordinal(df, [F.col("v").desc(), F.col("id").asc()], "pos", num_blocks=blocks).collect()
    expected = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert {r.id: r.pos for r in got} == expected


def test_ordinal_per_partition(spark):
    from pyspark.sql import functions as F

    rows = [(g, i, (i * 7) % 11) for g in (1, 2, 3) for i in range(40 * g)]
    df = spark.createDataFrame(rows, "g INT, id INT, v INT")
    got = ordinal(df, [F.col("v").asc(), F.col("id").asc()], "pos", partition_cols=["g"], num_blocks=5).collect()
    for g in (1, 2, 3):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        expected = {r[1]: i + 1 for i, r in enumerate(mine)}
        assert {r.id: r.pos for r in got if r.g == g} == expected
