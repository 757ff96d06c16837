"""Sharding, mixing and the quality classifier."""

from collections import Counter

import numpy as np
from llm_rows import docs, odd_texts, prose

from paytally.llm import mixing, pii, quality, sharding, simhash


def test_shards_have_equal_counts_and_follow_the_mixture(spark):
    sources = ["a"] * 400 + ["b"] * 160 + [None] * 80
    rows = docs(spark, ["t"] * 640, sources).select("doc_id", "source")
    got = sharding.interleave(rows, n_shards=8).collect()
    assert sorted(got) == sorted(sharding.interleave(rows.repartition(5), n_shards=8).collect())
    for shard in range(8):
        mine = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(80))
        assert all(abs(n - want) <= 1 for n, want in zip((Counter(r.source for r in mine)[s] for s in ("a", "b", None)), (50, 20, 10), strict=True))
    assert sharding.interleave(rows.limit(0)).count() == 0
    few = sharding.interleave(rows.limit(3).union(rows.limit(3)), n_shards=4).collect()
    assert sorted(Counter(r.shard for r in few).values()) == [1, 1, 2, 2]


def test_sources_of_one_row_spread_over_all_shards(spark):
    rows = docs(spark, ["t"] * 1600, [f"site{i}" if i % 2 else "large" for i in range(1600)]).select("doc_id", "source")
    small = Counter(r.shard for r in sharding.interleave(rows, n_shards=8).collect() if r.source != "large")
    assert all(60 <= small[shard] <= 140 for shard in range(8))


def test_numbering_is_the_same_for_any_number_of_buckets(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS g", "(id * 37 % 500) / 500.0D AS share")
    results = [sorted(sharding.numbered(df, "g", "share", ["id"], n).collect()) for n in (1, 7)]
    assert results[0] == results[1]
    assert sorted(r["rank"] for r in results[0] if r.g == 1) == list(range(1, 168))


def test_targets_stop_at_the_limit_and_the_rest_is_shared(spark):
    sizes = {"0a": 10, "0b": 500, "0c": 200, "0d": 5, "1": 300}
    got = {r["_source"]: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "_source STRING, size BIGINT")).collect()}
    weights, left, open_sources, expected = dict(zip(sorted(sizes), (5, 2, 1, 5, 2), strict=True)), 1015.0, set(sizes), {}
    while True:
        share = {s: left * weights[s] / sum(weights[t] for t in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * sizes[s]}
        if not full:
            break
        expected |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full
    assert all(abs(got[s] - v) < 1e-6 for s, v in (expected | share | expected).items())


def test_mix_meets_targets_and_repeats_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 50)
    texts = [prose(5 + i % 40, i) for i in range(600)] + odd_texts()[:5]
    sources = [("a", "b", None)[i % 7 % 3] for i in range(605)]
    table = docs(spark, texts, sources)
    plan = mixing.copies_to_take(table).collect()
    assert sorted(plan) == sorted(mixing.copies_to_take(table.repartition(3)).collect())
    for source in {r["_source"] for r in plan}:
        mine = [r for r in plan if r["_source"] == source]
        assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) <= 45
        assert max(r.copies for r in mine) - min(r.copies for r in mine) <= 1
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    counts = Counter(r.doc_id for r in mixed.collect())
    assert all(counts[r.doc_id] == r.copies for r in plan)
    assert mixing.mix(table.limit(0)).count() == 0
    named = table.selectExpr("*", "doc_id AS _size", "1 AS copies", "'s' AS size", "0 AS col", "2 AS row")
    assert sorted(r._size for r in mixing.mix(named).collect()) == sorted(counts.elements())


def test_documents_without_an_id_pass_all_stages(spark):
    texts = [prose(60, i) if i % 4 else prose(60, i).replace(" ", "$$ ").upper() for i in range(200)] + [prose(61, 901), prose(62, 902)]
    ids = [2**60 + i for i in range(200)] + [None, None]
    table = docs(spark, texts, ids=ids)
    labels = spark.createDataFrame([(2**60 + i, int(i % 4 > 0)) for i in range(200)], "doc_id BIGINT, quality INT")
    for stage in (lambda t: quality.keep_good(t, labels), simhash.keep_one_of_each, pii.mask, mixing.mix):
        table = stage(table).checkpoint()
        rows = table.collect()
        assert {r.text for r in rows if r.doc_id is None} == set(texts[200:])
        assert {r.doc_id for r in rows} <= set(ids) and len(rows) > 140


def test_pivotal_keeps_the_sum_and_the_chances():
    sizes, chance = np.array([3, 5, 2, 8, 1, 6]), np.array([0.3, 0.3, 0.5, 0.7, 0.2, 0.9])
    runs = np.array([mixing.pivotal(chance, sizes, np.random.default_rng(i)) for i in range(4000)])
    assert np.allclose(runs @ sizes, chance @ sizes)
    assert (((runs > 1e-9) & (runs < 1 - 1e-9)).sum(axis=1) <= 1).all()
    assert np.abs(runs.mean(axis=0) - chance).max() < 0.04


def test_quality_is_learned_from_labels_and_holds_on_unseen_rows(spark):
    texts = [prose(60, i) if i % 4 else prose(60, i).replace(" ", "$$ ").upper() for i in range(400)] + odd_texts()
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)] + [(1, None, None), (9999, 1, 0)], "doc_id BIGINT, quality INT, toxic INT")
    model = quality.train(table, labels)
    got = quality.scores(table, model).withColumn("held", quality.held_out()).collect()
    unseen = [r for r in got if r.held and r.doc_id < 400]
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)
    assert len(unseen) > 50 and np.mean([(r.score >= 0.7) == (r.doc_id % 4 > 0) for r in unseen]) > 0.97
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns and kept.filter("doc_id < 400 AND doc_id % 4 = 0").count() < 5
    # Without labels, or with one class only, there is nothing to reject.
    assert quality.keep_good(table, labels.limit(0)).count() == len(texts)
    assert quality.keep_good(table.limit(0), labels).count() == 0
