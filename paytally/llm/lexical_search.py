"""Ranked lexical search: the documents that best match each of a set of texts, such as benchmark items.

Words count more the fewer documents hold them, and more often in shorter documents,
as in BM25; all scores are whole numbers.  The searched-for texts fix a
vocabulary, and outside it documents need not be told apart:

1. Each document is reduced to how often it holds each word of the vocabulary.
2. Documents equal in that and in their length factor form a class, however many they are.
3. Each class is scored once.  Every task keeps only its best classes for each item.
4. The classes that win are expanded into their documents, smallest doc_id first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.llm.storage import read_table, stored
from paytally.session import ship_package

TOP = 10
# Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 1 << 22
# Classes scored at a time in a task.
CLASS_ROWS = 256

# Letters, digits and everything beyond ASCII form words; A to Z are lower-cased.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_BAG_SCHEMA = "doc_id BIGINT, n BIGINT, words ARRAY<INT>, times ARRAY<INT>"


def words_of(text: str | bytes | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; null has none."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_WORD_BYTES).split()


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, words, times)``: a document's length in words, and how often it holds each word of the vocabulary."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                words = words_of(text.as_py())
                held = sorted(Counter(vocabulary[w] for w in words if w in vocabulary).items())
                rows.append((len(words), [w for w, _ in held], [t for _, t in held]))
            ints = pa.list_(pa.int32())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), ints, ints), strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "words", "times"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _BAG_SCHEMA)


class Scorer:
    """The best classes of documents for each item, from classes that are added bit by bit.

    ``items`` has how often each item holds each word, ``weights`` the words'
    weights.
    """

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, top: int):
        self.n_items, self.top = len(items), top
        entries = sorted((w, i, n) for i, item in enumerate(items) for w, n in item.items())
        word, self.item, times = (np.array(x, np.int64) for x in zip(*entries, strict=True)) if entries else (np.zeros(0, np.int64),) * 3
        self.value = times * weights[word]
        self.first = np.searchsorted(word, np.arange(len(weights) + 1))
        self.best = tuple(np.zeros(0, np.int64) for _ in range(3))
        # An item's classes below its lowest of ``top`` scores so far need no look.
        self.floor = np.ones(self.n_items, np.int64)

    def add(self, doc_id: np.ndarray, m: np.ndarray, ends: np.ndarray, words: np.ndarray, times: np.ndarray) -> None:
        """Score classes known by their smallest ``doc_id``; ``ends`` cuts ``words`` and ``times`` into classes."""
        row = np.repeat(np.arange(len(doc_id)), np.diff(ends))
        times = times.astype(np.int64)
        held = 10**9 * times // (1000 * times + 8 * m[row])
        n = self.first[words + 1] - self.first[words]
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - self.first[words], n)
        score = np.zeros(len(doc_id) * self.n_items, np.int64)
        np.add.at(score, np.repeat(row * self.n_items, n) + self.item[entry], np.repeat(held, n) * self.value[entry])
        at, item = np.nonzero((score := score.reshape(-1, self.n_items)) >= self.floor)
        item, score, doc_id = (np.concatenate(x) for x in zip(self.best, (item, score[at, item], doc_id[at]), strict=True))
        order = np.lexsort((doc_id, -score, item))
        item, score, doc_id = item[order], score[order], doc_id[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.top - 1
        self.floor[item[last]] = score[last]
        self.best = tuple(x[rank < self.top] for x in (item, score, doc_id))


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents for some items, given as rows of ``(item_id, text)``."""
    spark = docs.sparkSession
    texts = [Counter(words_of(r.text)) for r in items]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*texts)))}
    counted = stored(bags(docs, vocabulary), "word-counts")
    n_docs, n_words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for word, df in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    # Grouping compares the whole vectors, not only their hashes.
    vector = ["words", "times", "m"]
    m = F.expr(f"25 + (75 * n * {n_docs}L) div {max(n_words, 1)}L").alias("m")
    rows = counted.where("size(words) > 0 AND doc_id IS NOT NULL").select("doc_id", "words", "times", m)
    classes = rows.groupBy(*vector).agg(F.min("doc_id").alias("doc_id"))
    in_items = [{vocabulary[w]: n for w, n in text.items()} for text in texts]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(in_items, weights, top)
        for batch in batches:
            for at in range(0, batch.num_rows, CLASS_ROWS):
                part = batch.slice(at, CLASS_ROWS)
                ends = np.concatenate([[0], np.cumsum(part.column("words").value_lengths().to_numpy())])
                scorer.add(part.column("doc_id").to_numpy(), part.column("m").to_numpy(), ends,
                           part.column("words").flatten().to_numpy(), part.column("times").flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in scorer.best], ["item", "score", "class"])

    ship_package(spark)
    scored = classes.select("doc_id", *vector).mapInArrow(score, "item BIGINT, score BIGINT, class BIGINT")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "class")
    winners = stored(scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).drop("rank"), "best-classes")
    # At most ``top`` classes for each item, so they fit into every task.
    vectors = F.broadcast(stored(classes.withColumnRenamed("doc_id", "class").join(F.broadcast(winners.select("class").distinct()), "class"), "best-vectors"))
    by_id = Window.partitionBy("class").orderBy("doc_id")
    members = rows.join(vectors, vector).select("class", "doc_id").withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= top)
    ranked = winners.join(members, "class").withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "place")))
    ids = F.broadcast(spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], "item BIGINT, item_id BIGINT"))
    return ranked.where(F.col("rank") <= top).join(ids, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each of ``items (item_id, text)``, best first.

    Only scores above 0 count, so an item can have fewer documents, or none;
    null and empty texts have none.  Equal scores are in order of doc_id.  Rows
    that share an item_id are one item with all their words.  Repeated documents
    are each ranked; those without a doc_id only count for the words' weights.
    Other columns are ignored.
    """
    block_of = F.lit(0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + chars // BLOCK_CHARS
    if n_blocks > 1:
        block_of = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    whole = items.groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    blocks = (whole.where(block_of == b).collect() for b in range(n_blocks))
    return reduce(DataFrame.unionByName, [_search_block(docs, block, top) for block in blocks])


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
