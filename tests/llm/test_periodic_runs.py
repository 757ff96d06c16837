"""Periodic runs against a search that tries every start and period."""

import hashlib
import random
from fractions import Fraction

import numpy as np
from llm_rows import docs, odd_texts, prose

from paytally.llm.periodic_runs import find_runs, periodic_runs, run_report


def every_run(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                part = words[start:start + length]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    while len(words) < rng.randrange(1, 120):
        unit = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
        words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 60)]
    return words


def test_runs_equal_those_of_a_full_search():
    rng = random.Random(1)
    for _ in range(3000):
        words = repetitive(rng)
        got = find_runs(np.unique(words, return_inverse=True)[1].astype(np.int64))
        assert list(zip(*(x.tolist() for x in got), strict=True)) == every_run(words), words


def test_documents_report_and_collapse_their_runs(spark):
    rng = random.Random(2)
    texts = [*odd_texts(), "w " * 5, "w " * 6, "a b " * 3, "a b " * 4, prose(30, 1) + " go" * 300 + " " + prose(30, 2), *(" ".join(repetitive(rng)) for _ in range(200))]
    table = docs(spark, texts)
    got = sorted(run_report(periodic_runs(table)).collect())
    for row, text in zip(got, texts, strict=True):
        words = (text or "").encode().split()
        runs = every_run(words) if len(words) < 3000 else []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        digests = ["".join(f"{s},{n},{p}\n" for s, n, p in runs).encode(), b" ".join(w for i, w in enumerate(words) if i not in dropped)]
        expected = (len(runs), *(best or [None] * 3), 1000 * best[1] // best[2] if best else None, *(hashlib.sha256(d).hexdigest() for d in digests))
        assert tuple(row)[1:] == expected, text
    assert periodic_runs(table.limit(0)).count() == 0
    assert [r.n_words for r in periodic_runs(docs(spark, ["a b", "a b"], ids=[3, 3])).collect()] == [2, 2]
