"""Substring, SimHash and embedding near-duplicates against brute force."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from llm_rows import docs, odd_texts, prose

from paytally.llm import components, embedding_dedup, simhash, substring_dedup


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    linked = linked | np.eye(len(ids), dtype=bool)
    label = ids.copy()
    for _ in range(len(ids)):
        label = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)
    return label


def test_windows_of_earlier_documents_are_removed(spark):
    shared = prose(90, 7)
    texts = [*odd_texts(), prose(30, 8) + " " + shared, shared + " " + prose(60, 9), "w " * 130, prose(5, 3) + " w" * 70, shared[:300]]
    got = {r.doc_id: r for r in substring_dedup.without_repeats(docs(spark, texts), 20).collect()}
    seen: dict = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        windows = [tuple(words[k:k + 20]) for k in range(len(words) - 19)]
        for k, w in enumerate(windows):
            if seen.get(w, i) < i:
                keep[k:k + 20] = [False] * 20
        for w in windows:
            seen.setdefault(w, i)
        kept = b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), keep.count(False), kept), i


def test_long_words_with_equal_polynomials_differ(spark):
    # Made-up words of 1,024 letters: the Thue-Morse sequence and its complement.
    x, y = ("".join(pair[i.bit_count() & 1] for i in range(1024)) for pair in ("ab", "ba"))
    texts = [f"p q {x} r s", f"p q {y} r s", f"p q {x} r s"]
    got = sorted(substring_dedup.without_repeats(docs(spark, texts), 5).collect())
    assert [r.n_removed for r in got] == [0, 0, 5]


def test_equal_texts_get_equal_symbols_inside():
    rng = np.random.default_rng(0)
    common = rng.integers(1, 9, 200).astype(np.uint64)
    a, b = (np.concatenate([[0], rng.integers(1, 9, n), common, rng.integers(1, 9, n), [0]]).astype(np.uint64) for n in (13, 31))
    first, second = (substring_dedup.names_of_windows(x, 50)[1 + n:1 + n + 151] for x, n in ((a, 13), (b, 31)))
    assert (first == second).all() and (first != np.uint64(2**64 - 1)).all()


def test_fingerprints_follow_their_definition():
    for text in odd_texts():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected


def test_fingerprints_within_two_bits_are_one_group(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 30)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), replace=False)) for c in centres for _ in range(20)}
    values = np.array(sorted(prints | {0, 3, 12}), np.int64)
    ids = np.arange(len(values)) * 7
    points = spark.createDataFrame(list(zip(values.tolist(), ids.tolist(), strict=True)), "fingerprint BIGINT, doc_id BIGINT")
    found = {r.node: r.component for r in components.connected_components(simhash.near_links(points)).collect()}
    expected = smallest_reachable(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2, ids)
    assert [found.get(i, i) for i in ids.tolist()] == expected.tolist()


def test_one_of_each_group_stays(spark):
    texts = odd_texts()
    table = docs(spark, texts)
    kept = simhash.keep_one_of_each(table)
    assert kept.columns == table.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and not {1, 2, 7, 11} & ids
    assert simhash.keep_one_of_each(table.limit(0)).count() == 0


def test_vectors_are_linked_by_exact_cosine(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 8))
    rows = [(base[i % 12] + rng.normal(scale=0.12, size=8)).astype(np.float32).tolist() for i in range(150)]
    rows += [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, rows[3], rows[3], [2 * x for x in rows[3]], [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate(rows)], "vec_id BIGINT, embedding ARRAY<FLOAT>, copies INT")
    got = sorted(embedding_dedup.near_vectors(table).collect())
    usable = [v is not None and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in rows]
    unit = np.array([np.float64(v) / np.linalg.norm(np.float64(v)) if ok else np.zeros(8) for v, ok in zip(rows, usable, strict=True)])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = smallest_reachable(linked, np.arange(len(rows)))
    assert [(r.n_links, r.component_id, r.kept) for r in got] == [(int(n), int(c), bool(i == c)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), label, strict=True))]
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_vectors_without_an_id_and_in_double_precision(spark):
    big = 2 ** 53 + 1
    cosine = 0.9499999997
    rows = [(big, [1.0, 0.0]), (big + 2, [0.99, 0.01]), (None, [0.0, 1.0]), (None, [1.0, 0.0]), (5, [-1.0, 0.0]), (6, [-cosine, (1 - cosine ** 2) ** 0.5])]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")).collect()
    assert Counter(map(tuple, got)) == Counter([
        (big, 2, big, True), (big + 2, 2, big, False), (None, 0, None, True), (None, 2, big, False), (5, 0, 5, True), (6, 0, 6, True)])


def test_lower_thresholds_link_vectors_of_different_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 4)
    rng = np.random.default_rng(3)
    # Two tight clusters with a cosine of 0.85 between them.
    centres = np.array([[1.0, 0.0, 0.0], [0.85, (1 - 0.85**2) ** 0.5, 0.0]])
    rows = [(i, (centres[i % 2] + rng.normal(scale=0.001, size=3)).tolist()) for i in range(40)]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"), 0.8).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(39, 0)}


def test_columns_named_like_the_keys_keep_their_values(spark):
    table = docs(spark, [prose(40, 1), prose(40, 2), prose(40, 1)]).selectExpr("*", "doc_id * 2 AS hash", "'u' AS unnamed", "7 AS id", "0 AS _text_hash")
    kept = simhash.keep_one_of_each(table)
    assert kept.columns == table.columns and sorted(kept.collect()) == sorted(table.filter("doc_id < 2").collect())
    # The texts move once: the join and the removal of repeats share one exchange.
    assert kept._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(unnamed") <= 2


def test_different_texts_that_share_an_id_stay(spark):
    a, b, c = (prose(80, i) for i in (1, 2, 3))
    kept = simhash.keep_one_of_each(docs(spark, [a, a, b, c, c, b], ids=[1, 2, 2, 2, 2, 7]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, a), (2, b), (2, c)])


def test_empty_and_repeated_documents(spark):
    table = docs(spark, ["a b c", "a b c", None], ids=[5, 5, 5])
    assert substring_dedup.without_repeats(table.limit(0)).count() == 0
    assert simhash.near_duplicates(table.limit(0)).count() == 0
    assert [r.n_removed for r in substring_dedup.without_repeats(table, 2).collect()] == [0, 0, 0]
    assert {r.component_id for r in simhash.near_duplicates(table).collect()} == {5}


@pytest.mark.parametrize(("clusters", "spread"), [(1, 0.2), (20, 0.02), (300, 0.02), (300, 0.2)])
@pytest.mark.parametrize("min_cosine", [0.95, 0.3])
def test_tree_walk_finds_the_pairs_of_a_full_comparison(clusters, spread, min_cosine):
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, 8))
    x, y = (embedding_dedup._unit(centres[rng.integers(0, clusters, n)] + spread * rng.normal(size=(n, 8))) for n in (900, 400))
    i, j = embedding_dedup.close_pairs(x, y, embedding_dedup.cover_levels(x), embedding_dedup.cover_levels(y), min_cosine)
    assert sorted(zip(i.tolist(), j.tolist())) == list(zip(*(at.tolist() for at in np.nonzero(x @ y.T >= min_cosine))))
