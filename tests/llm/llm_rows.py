"""Small document tables for the tests; all texts are made up, some deliberately odd."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, _bucket STRING, fingerprint STRING, rank INT"


def docs(spark: SparkSession, texts: list, sources: list | None = None, ids: list | None = None) -> DataFrame:
    """A documents table with extra columns named like the operators' own."""
    rows = [
        ((ids or range(len(texts)))[i], t, None if i % 3 else "en", (sources or ["a"] * len(texts))[i], None if t is None else len(t), "x", None, i)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of lorem ipsum dolor sit amet éa non ut sed".split()) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(n_words))


def odd_texts() -> list:
    """Null, empty, blank, one word, repeats, control characters, other scripts and a long text."""
    long = prose(4000, 1)
    return [None, "", " \t\n ", "one", "a b", "a a a a " * 40, long, long, "x" * 30000, "日本語 テキスト 😀", prose(120, 2), prose(120, 2), "tab\there\x0bthere"]
