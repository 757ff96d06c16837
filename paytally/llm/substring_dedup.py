"""Removing long passages that an earlier document has too, by recompression.

Recompression rewrites a text in rounds.  A round first gives each run of one
symbol a name of its own, then sorts the symbols into left and right ones, and
names every left symbol followed by a right one as a pair.  Names are hashes of
what they stand for, so all tasks give equal things equal names without
talking to each other.  Whether symbols are joined depends only on themselves
and their neighbours.  Equal passages therefore get equal symbols everywhere
except near their ends.

Each symbol keeps track of the words that its name and place depend on.  A
window of words is filed under the longest symbol that depends on nothing
outside the window, as a long symbol is rarely shared by chance.  Equal windows are filed under equal names,
whatever surrounds them, and neighbouring windows mostly share one.  So a text
falls into short stretches, about one for every dozen words, and only those are
exchanged:

1. Names that occur in one document alone are dropped.  That is most of a corpus.
2. A stretch whose whole word sequence an earlier document has is removed.
3. Stretches that share a name but differ hold windows at the edge of a
   repeat.  Only these are compared window by window.

Equality is decided by 64-bit hashes of words and two 64-bit hashes of their sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.storage import read_table, stored
from paytally.llm.wordhash import Powers, mix, slices, word_hashes
from paytally.session import ship_package

WINDOW_WORDS = 50
ROUNDS = 4

_U = np.uint64
_NONE = _U(0xFFFFFFFFFFFFFFFF)
_SEQUENCE_POWERS = (Powers(0xA0761D6478BD642F), Powers(0xE7037ED1A0B428DB))


def recompress(words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(name, length, first, end)`` of the symbols after some rounds; each depends on words ``first`` to ``end - 1``.

    ``words`` holds word hashes with a 0 before, between and after texts.  The
    0 never joins anything, and what depends on a text's edge depends on it.
    """
    name, first = words, np.arange(len(words))
    at, end = first, first + 1
    for k in range(rounds):
        # Runs of one symbol: a run ends where the neighbours differ, and so depends on both.
        heads = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
        length = np.diff(np.append(heads, len(name)))
        tails = heads + length - 1
        at = at[heads]
        name, first, end = (
            np.where(length > 1, mix(name[heads] + length.astype(_U) * _U(0x9E3779B97F4A7C15)), name[heads]),
            first[np.maximum(heads - 1, 0)], end[np.minimum(tails + 1, len(end) - 1)])
        # Pairs: a left symbol joins a right one after it.
        side = (mix(name + _U(k + 1)) & _U(1)).astype(bool)
        left, right = side & (name != 0), ~side & (name != 0)
        joins = np.append(left[:-1] & right[1:], False)
        heads = np.flatnonzero(~np.concatenate([[False], joins[:-1]]))
        tails = heads + joins[heads]
        # A left symbol never joins the one before it, nor a right one the one after, whatever these are.
        first = np.where(left[heads], first[heads], first[np.maximum(heads - 1, 0)])
        end = np.where(right[tails], end[tails], end[np.minimum(tails + 1, len(end) - 1)])
        name, at = np.where(joins[heads], mix(name[heads] * _U(3) + mix(name[tails])), name[heads]), at[heads]
    return name, np.diff(np.append(at, len(words))), first, end


def sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each word sequence ``words[start:end]``."""
    out = []
    for k, powers in enumerate(_SEQUENCE_POWERS):
        up, down = powers.get(len(words) + 1)
        total = np.concatenate([np.zeros(1, _U), np.cumsum(mix(words + _U(k)) * up[:len(words)], dtype=_U)])
        out.append(mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(_U)).view(np.int64))
    return out[0], out[1]


def names_of_windows(words: np.ndarray, window: int, rounds: int = ROUNDS) -> np.ndarray:
    """For each place in ``words``, the longest symbol that depends only on the window that starts there.

    Of equally long ones the smallest name counts.  The result's upper bits
    hold the length, counted down, and the others the name.
    """
    name, length, first, end = recompress(words, rounds)
    # A symbol belongs to all windows from end - window to first; cover them with two ranges of 2**k places.
    lo, hi = np.maximum(end - window, 0), first
    fits = (lo <= hi) & (name != 0)
    lo, hi = lo[fits], hi[fits]
    name = (_U(62) - np.minimum(length[fits], 62).astype(_U)) << _U(58) | mix(name[fits]) >> _U(6)
    size = np.log2(hi - lo + 1).astype(np.int64)
    best = np.full(len(words), _NONE)
    for k in range(int(window).bit_length() - 1, -1, -1):
        if k < int(window).bit_length() - 1:
            wide, best = best, best.copy()
            best[1 << k:] = np.minimum(best[1 << k:], wide[:-(1 << k)] if 1 << k < len(wide) else wide[:0])
        at = size == k
        np.minimum.at(best, lo[at], name[at])
        np.minimum.at(best, hi[at] - (1 << k) + 1, name[at])
    return best


def stretches(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """``(row, start, windows, name, hash)``: stretches of windows filed under one name, in texts of ``window`` words or more."""
    hashes, counts = word_hashes(texts)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    row_of = np.repeat(np.arange(len(counts)), counts)
    words = np.zeros(len(hashes) + len(counts) + 1, _U)
    words[np.arange(len(hashes)) + row_of + 1] = hashes
    best = names_of_windows(words, window)
    begin = offsets[:-1] + np.arange(len(counts)) + 1
    n = np.maximum(counts - window + 1, 0)
    row = np.repeat(np.arange(len(counts)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + begin[row]
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    key = best[at]
    alone = np.flatnonzero(key == _NONE)
    # A window without a symbol of its own, as within a long run, is filed under its words.
    key[alone] = sequence_hashes(words, at[alone], at[alone] + window)[0].view(_U)
    heads = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (row[1:] != row[:-1])]))
    size = np.diff(np.append(heads, len(key)))
    # The name is itself a hash of some of the words, so one more makes two.
    h1, _ = sequence_hashes(words, at[heads], at[heads] + size + window - 1)
    return row[heads], at[heads] - begin[row[heads]], size, key[heads].view(np.int64), h1


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start`` to ``start + size - 1``, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


def _cut(text: str, starts: np.ndarray, sizes: np.ndarray, window: int) -> tuple[int, int, str]:
    """Word count, removed words, and the kept words joined by spaces, without the words of the given windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes + window - 1, -1)
    keep = np.cumsum(edges[:-1]) == 0
    kept = [w for w, k in zip(words, keep.tolist(), strict=True) if k] if len(starts) else words
    return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs (doc_id, text)``.

    A word is removed if it lies in a window of ``window`` words that also
    occurs in a document with a smaller doc_id.  Windows are judged on the
    given texts, not on what is left of them.  ``kept`` has the other words,
    joined by single spaces.  Null and blank texts have no words; texts shorter
    than the window are kept whole.  Rows that share a doc_id do not remove
    each other's words.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    # Rows are known by doc_id and text checksum, as a doc_id may repeat.
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).withColumn("sum", F.crc32(F.col("text").cast("binary")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, *columns = stretches(part.column("text"), window)
                ids = [part.column(c).take(pa.array(row)) for c in ("doc_id", "sum")]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], ["doc_id", "sum", "start", "size", "name", "h1"])

    found = docs.select("doc_id", "sum", "text").mapInArrow(find, "doc_id BIGINT, sum BIGINT, start BIGINT, size BIGINT, name BIGINT, h1 BIGINT")
    found = found.withColumn("start", F.col("start").cast("int")).withColumn("size", F.col("size").cast("int"))
    shared = (
        found.groupBy("name").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.min("h1").alias("c"), F.max("h1").alias("d"))
        .filter("a < b").select("name", (F.col("c") != F.col("d")).alias("differ"))
    )
    shared = stored(shared, "repeat-names")
    likely = stored(found.join(shared, "name"), "repeat-stretches")
    firsts = stored(likely.groupBy("name", "h1").agg(F.min("doc_id").alias("owner")), "repeat-owners")
    judged = likely.join(firsts, ["name", "h1"]).withColumn("repeat", F.col("owner") < F.col("doc_id")).filter("repeat OR differ")
    by_row = judged.groupBy("doc_id", "sum").agg(F.collect_list(F.struct("start", "size", "repeat")).alias("found"))

    schema = "doc_id BIGINT, sum BIGINT, n_words BIGINT, n_removed BIGINT, kept STRING, starts ARRAY<INT>, sizes ARRAY<INT>, places ARRAY<INT>, h1 ARRAY<BIGINT>, h2 ARRAY<BIGINT>"
    names = [c.split()[0] for c in schema.split(", ")]
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), ints, ints, ints, longs, longs]

    def cut_or_ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut texts whose stretches are all decided; of the others, give the windows to compare."""
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, check, text, found in zip(*(part.column(c) for c in ("doc_id", "sum", "text", "found")), strict=True):
                    text, flat = text.as_py(), found.values
                    start, size, repeat = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3)) if flat else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, bool)]
                    start, size = start.astype(np.int64), size.astype(np.int64)
                    if repeat.all():
                        rows.append((doc_id.as_py(), check.as_py(), *_cut(text, start, size, window), None, None, None, None, None))
                        continue
                    places = _ranges(start[~repeat], size[~repeat])
                    words = word_hashes(pa.array([text]))[0]
                    rows.append((doc_id.as_py(), check.as_py(), None, None, text, start[repeat], size[repeat], places, *sequence_hashes(words, places, places + window)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    first = stored(docs.join(by_row, ["doc_id", "sum"], "left").select("doc_id", "sum", "text", "found").mapInArrow(cut_or_ask, schema), "repeat-texts")
    asked = first.filter("places IS NOT NULL")
    windows = asked.select("doc_id", "sum", F.inline(F.arrays_zip("places", "h1", "h2")))
    owners = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).filter("owner < last")
    hits = windows.join(stored(owners, "repeat-windows"), ["h1", "h2"]).filter("owner < doc_id")
    by_row = hits.groupBy("doc_id", "sum").agg(F.collect_set("places").alias("hits"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, sizes, hits in zip(*(batch.column(c) for c in ("doc_id", "kept", "starts", "sizes", "hits")), strict=True):
                more = np.array(hits.as_py() or [], np.int64)
                start = np.concatenate([np.array(starts.as_py(), np.int64), more])
                size = np.concatenate([np.array(sizes.as_py(), np.int64), np.ones(len(more), np.int64)])
                rows.append((doc_id.as_py(), *_cut(text.as_py(), start, size, window)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [types[0], *types[2:5]], strict=True)], ["doc_id", *names[2:5]])

    rest = asked.join(by_row, ["doc_id", "sum"], "left").select("doc_id", "kept", "starts", "sizes", "hits")
    rest = rest.mapInArrow(cut, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept STRING")
    return first.filter("places IS NULL").select(rest.columns).union(rest)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without passages of 50 words or more that an earlier document has, as checksums."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
