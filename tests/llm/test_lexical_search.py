"""Ranked search against the score of every document for every item."""

import math
import re
from collections import Counter

from llm_rows import docs, odd_texts, prose

from paytally.llm import lexical_search
from paytally.llm.lexical_search import search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in found]


def best(texts, item, top=10):
    bags = [Counter(terms(t)) for t in texts]
    n_docs, n_words = sum(map(bool, bags)), sum(b.total() for b in bags)
    scores = []
    for doc_id, bag in enumerate(bags):
        m = 100 - 75 + 75 * bag.total() * n_docs // max(n_words, 1)
        score = 0
        for t in terms(item):
            df = sum(t in b for b in bags)
            score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
        scores.append((-score, doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score < 0]


def test_the_best_documents_are_found_in_order(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CLASS_ROWS", 7)
    texts = [*odd_texts(), *(prose(20 + i % 50, i % 90) for i in range(150)), "ÉA Éa éa x_1-b", *["lorem ipsum"] * 15]
    items = [prose(12, 500), "Lorem, IPSUM lorem!", "éa ÉA a_b", "nothing-of-this1 kind2", "", None, "\u0085x 日本語", " ".join(texts[20:30])]
    table = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    expected = sorted((i, *row) for i, item in enumerate(items) for row in best(texts, item))
    got = search(docs(spark, texts), table)
    assert [f.name for f in got.schema] == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 40
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 900)
    assert sorted(map(tuple, search(docs(spark, texts), table).collect())) == expected


def test_empty_and_repeated_rows(spark):
    table = docs(spark, ["a b", "a b", "c", "a"], ids=[5, 5, None, 2])
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b")], "item_id BIGINT, text STRING")
    got = [(r.item_id, r["rank"], r.doc_id) for r in search(table, items).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 5), (1, 2, 5), (1, 3, 2), (None, 1, 5), (None, 2, 5)], key=str)
    assert search(table.limit(0), items).count() == 0 and search(table, items.limit(0)).count() == 0
