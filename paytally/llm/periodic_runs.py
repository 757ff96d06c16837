"""Stretches of a text that repeat themselves: the same few words over and over.

A run of period *q* is a stretch whose words are equal *q* places apart.  Where
it holds at least four periods, its words match themselves over 3*q* places or
more, so some gram of 3*q* words or fewer occurs again exactly *q* places on.
These seeds are found with an index of word grams:

1. Grams of five, six, twelve, twenty-four ... words are named by their two
   halves, within each document.  Only what repeats is carried on to longer grams.
2. Each gram is paired with its next occurrence.  A gram at least as long as the
   run's period doesn't occur sooner than one period on, so no other pairs are needed
   and their number stays below that of the words.
3. A seed is extended along its lag.  For each lag it is known how far the text is
   covered already, and seeds in there start no extension of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.wordhash import slices
from paytally.session import ship_package

MIN_WORDS = 6
MIN_PERIODS = 4

_RUNS_SCHEMA = "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"


def _joined(first: np.ndarray, second: np.ndarray, shift: int) -> np.ndarray:
    """Names of the grams made of ``first`` at a place and ``second`` ``shift`` places on; -1 where a gram occurs only once."""
    names = np.full(len(first), -1, np.int64)
    at = np.flatnonzero((first[:-shift] >= 0) & (second[shift:] >= 0))
    _, gram, count = np.unique(first[at] * len(first) + second[at + shift], return_inverse=True, return_counts=True)
    repeated = count[gram] > 1
    names[at[repeated]] = gram[repeated]
    return names


def _stretches(names: np.ndarray, size: int, shortest: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(start, words, lag)`` of stretches that match themselves at a lag of ``shortest`` to ``longest``, from grams of ``size`` words."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    lag = np.where(names[at[1:]] == names[at[:-1]], at[1:] - at[:-1], 0)
    seeds = np.flatnonzero((lag >= shortest) & (lag <= longest))
    place, lag = at[seeds], lag[seeds]
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    # A seed right after another of its lag is covered by that one's extension.
    if len(place):
        new = np.flatnonzero(np.concatenate([[True], (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)]))
        last = np.append(new[1:], len(place)) - 1
        yield place[new], place[last] + size - place[new], lag[new]


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs in ``words``, by start, then period.

    ``words`` are numbers from 0 to below their count.  Documents can follow
    each other if they share no number.  A run is as long as it can be, has the
    smallest period that it can have, and holds ``MIN_PERIODS`` of them and
    ``MIN_WORDS`` words at least.
    """
    found = []
    if len(words) >= MIN_WORDS:
        two = _joined(words, words, 1)
        three = _joined(two, words, 2)
        found += _stretches(_joined(three, two, 3), 5, 1, 1)
        names, size = _joined(three, three, 3), 6
        while (names >= 0).any():
            found += _stretches(names, size, size // 3, 2 * size // 3 - 1)
            names, size = _joined(names, names, size) if size < len(names) else names[:0], 2 * size
    start, matched, period = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else [[]] * 3))
    length = matched + period
    enough = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, length, period = start[enough], length[enough], period[enough]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers; equal words of one text have the same, different texts share none."""
    numbers, base = [], 0
    for words in texts:
        seen: dict[bytes, int] = {}
        numbers.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words)) + base)
        base += len(seen)
    return np.concatenate(numbers)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs (doc_id, text)``.

    ``runs`` lists the runs of a text by start, then period; words count from 0.
    ``collapsed`` has the text's words joined by single spaces, without those that a run
    holds after its first period.  Null and blank texts have no words and no
    runs.  Repeated rows each have a result.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [(text or b"").split() for text in part.column("text").cast(pa.binary()).to_pylist()]
                edges = np.cumsum([0, *map(len, texts)])
                start, length, period = find_runs(_numbered(texts))
                # Edges of the words to leave out, in all texts together.
                drop = np.zeros(edges[-1] + 1, np.int64)
                np.add.at(drop, start + period, 1)
                np.add.at(drop, start + length, -1)
                drop = np.cumsum(drop) > 0
                bounds = np.searchsorted(start, edges)
                text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
                collapsed = [b" ".join(words) for words in texts]
                for i in np.unique(text_of).tolist():
                    collapsed[i] = b" ".join(w for w, d in zip(texts[i], drop[edges[i]:edges[i + 1]].tolist(), strict=True) if not d)
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - edges[text_of], length, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(edges)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                    pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _RUNS_SCHEMA)


def run_report(found: DataFrame) -> DataFrame:
    """Per row of :func:`periodic_runs`: its number of runs, the one that repeats most often, and checksums.

    Of runs with equally many periods the first counts.  ``exponent_milli`` is
    the number of periods in thousandths, rounded down.  A text without runs has
    nulls there.
    """
    def more(best: Column, r: Column) -> Column:
        return F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)

    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("*", F.reduce("runs", F.get("runs", F.lit(0)), more).alias("best"))
    return best.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
