"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint is the bitwise majority of its text's shingle hashes.  Pairs of
fingerprints within the bit budget are found by a self-join of the binary
trie of all fingerprints: pairs of nodes are walked down together, the bits in
which their paths differ are added up, and a pair over the budget is dropped
with everything below it.

To spread the trie over a cluster, the 64 bits are cut into blocks.  Two
fingerprints within a budget of *d* bits agree on all but at most *d* blocks,
so for each choice of *d* blocks the trie is read with the other blocks first.
Those top levels must then agree exactly, and each subtree below them is
walked by one task.  With six blocks and two bits a subtree has 22 levels, so
it never holds more than 2**22 leaves, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.components import connected_components, local_roots
from paytally.llm.storage import read_table, stored
from paytally.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# (first bit, number of bits) of the blocks that a fingerprint is cut into.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: bit i is set if over half the shingle hashes have it.

    ASCII letters are lower-cased.  A text of fewer words than a shingle is
    one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in zip(starts, (ends[last:] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``(doc_id, fingerprint BIGINT)`` of every row of ``docs (doc_id, text)``; ``keys`` are the whole-number columns to keep."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.array(values.view(np.int64))], [*keys, "fingerprint"])

    return docs.select(*(F.col(k).cast("bigint") for k in keys), "text").mapInArrow(run, ", ".join(f"{k} BIGINT" for k in (*keys, "fingerprint")))


def trie_links(low: np.ndarray, tree: np.ndarray, levels: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in the same tree whose ``low`` bits differ in at most ``max_bits`` bits.

    ``(tree, low)`` must be sorted and free of repeats.  All trees are walked
    level by level at once; a node is a range of positions.
    """
    leaves = (tree.astype(np.int64) << levels) | low.astype(np.int64)
    roots = np.unique(tree.astype(np.int64)) << levels
    a, b, differ = roots, roots, np.zeros(len(roots), np.int64)
    for level in range(levels - 1, -1, -1):
        bit = 1 << level
        a, b, differ = (np.concatenate(x) for x in (
            (a, a | bit, a, a | bit), (b, b | bit, b | bit, b), (differ, differ, differ + 1, differ + 1)))
        keep = (differ <= max_bits) & (a <= b)
        a, b, differ = a[keep], b[keep], differ[keep]
        a_from, a_to = np.searchsorted(leaves, a), np.searchsorted(leaves, a + bit)
        b_from, b_to = np.searchsorted(leaves, b), np.searchsorted(leaves, b + bit)
        # A node paired with itself holds a pair only if it has two leaves; each mixed pair comes once, as a < b.
        keep = (a_from < a_to) & (b_from < b_to) & ((a != b) | (a_to - a_from > 1))
        a, b, differ = a[keep], b[keep], differ[keep]
    return np.searchsorted(leaves, a), np.searchsorted(leaves, b)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of sorted rows, in pieces that end where a subtree ends."""
    held: list[np.ndarray] = []
    for batch in batches:
        new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("choice", "top", "fingerprint", "doc_id")]
        held = [np.concatenate(x) for x in zip(held, new)] if held else new
        cut = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1])) if len(held[0]) else []
        if len(cut):
            yield tuple(x[:cut[-1] + 1] for x in held)
            held = [x[cut[-1] + 1:] for x in held]
    if held and len(held[0]):
        yield tuple(held)


def near_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` of doc_ids that join all ``points (fingerprint, doc_id)`` within ``max_bits``.

    ``points`` holds each fingerprint once.  Of the links found in one subtree
    only a spanning set is returned, so the edges stay in proportion to the
    fingerprints even where thousands lie close together.  ``max_bits`` is 4
    at most: beyond that a subtree would be too deep for one task.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    ship_package(points.sparkSession)
    choices = list(combinations(range(len(BLOCKS)), max_bits))
    free = [sum(((1 << BLOCKS[i][1]) - 1) << BLOCKS[i][0] for i in choice) for choice in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in free]
    tops = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(~m)).alias("top")) for i, m in enumerate(signed)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for choice, top, prints, ids in _subtrees(batches):
            new = np.ones(len(top), bool)
            new[1:] = (top[1:] != top[:-1]) | (choice[1:] != choice[:-1])
            tree = np.cumsum(new) - 1
            many = np.bincount(tree)[tree] > 1
            for c in np.unique(choice[many]):
                at = np.flatnonzero(many & (choice == c))
                bits, low, levels = prints[at].view(np.uint64), np.zeros(len(at), np.uint64), 0
                for i in choices[c]:
                    first, n = BLOCKS[i]
                    low |= ((bits >> np.uint64(first)) & np.uint64((1 << n) - 1)) << np.uint64(levels)
                    levels += n
                at = at[(order := np.lexsort((low, tree[at])))]
                _, packed = np.unique(tree[at], return_inverse=True)
                a, b = trie_links(low[order], packed, levels, max_bits)
                root = local_roots(len(at), a, b)
                rest = np.flatnonzero(root != np.arange(len(at)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[at[rest]]), pa.array(ids[at[root[rest]]])], ["a", "b"])

    spread = points.select("fingerprint", "doc_id", F.inline(tops)).repartition("choice", "top")
    return spread.sortWithinPartitions("choice", "top").mapInArrow(run, "a BIGINT, b BIGINT")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over pairs of
    fingerprints that differ in at most ``max_bits`` bits, the row's own
    included.  Null, empty and blank texts have fingerprint 0 and are linked
    like any other.  Rows that repeat a doc_id each get a result row.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprint-classes")
    groups = connected_components(near_links(points, max_bits))
    classes = stored(
        points.join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")),
        "fingerprint-components",
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest doc_id, null last.

    Texts are grouped by their fingerprints alone, so different texts that
    share a doc_id each stay.  Of near-duplicates that share the smallest
    doc_id, the text with the smallest hash stays.  Columns may have any name.
    """
    # The same keys, never null, serve the join and the removal of repeats, so whole texts are shuffled once.
    keys = ["unnamed", "id", "hash"]
    rows = docs.select(
        F.col("doc_id").isNull().cast("bigint").alias("unnamed"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("hash"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # Fingerprints stand for themselves here, as a doc_id can have several.
    prints = fingerprints(rows.select(*keys, "row.text"), keys=tuple(keys))
    points = prints.groupBy("fingerprint").agg(F.min(F.struct(*keys)).alias("first")).withColumn("doc_id", F.col("fingerprint"))
    points = stored(points, "fingerprint-classes")
    groups = connected_components(near_links(points))
    kept = points.join(groups, F.col("fingerprint") == F.col("node"), "left").groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.*"), keys, "left_semi").dropDuplicates(keys).select("row.*")
