"""Mixing sources to target weights by repeating or leaving out documents.

Every document of a source should be taken equally often on average: target
words over source words.  The whole part of that rate is taken for certain;
the rest is a probability, rounded by the pivotal method.  Two undecided
documents meet, and a random amount of probability moves from one to the other
until one of them is decided.  Moves are counted in words, so the words taken
from a source stay at its target up to a single document.

Documents meet first within bounded groups.  What a group leaves undecided, at
most one document, meets the leftovers of other groups, and so on up a tree.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.llm.sharding import BUCKET_ROWS, source_key
from paytally.llm.storage import read_table, stored
from paytally.session import ship_package

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Groups whose leftovers meet in one step up the tree.
FAN_IN = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text"):
    """Words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """``(_source, source_size, target)`` for ``sizes (_source, size)``.

    Sources, sorted by code point with null last, take ``weights`` in turn and
    share the total size.  A target stops at ``max_copies`` times its source's
    size, and the others share what is left by weight.  Sources are taken in
    order of the level at which they fill up: each is full if its share, once
    those before it are full, exceeds its limit.
    """
    every = Window.orderBy("_source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(every) - 1) % len(weights) + 1).cast("int"))
    limits = sizes.groupBy("_source").agg(F.sum("size").alias("source_size")).withColumn("w", weight).withColumn("limit", F.col("source_size") * float(max_copies))
    level = Window.orderBy(F.col("limit") / F.col("w"), "_source")
    earlier, everything = level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(earlier), F.lit(0.0))
    filled = limits.withColumn("rate", left / open_weight).withColumn("full", F.col("limit") <= F.col("rate") * F.col("w"))
    # The rate of the first source that is not full holds for all the rest.
    rate = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("w"), "_source", "rate"))).over(everything)["rate"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(rate * F.col("w"))
    return filled.select("_source", "source_size", target.alias("target"))


def pivotal(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round probabilities to 0 or 1 in pairs, keeping the sum of ``chance * size``; at most one stays between."""
    p, held = chance.astype(float), -1
    draws = rng.random(len(p)).tolist()
    values, sizes = p.tolist(), size.tolist()
    for i, draw in enumerate(draws):
        if not 0.0 < values[i] < 1.0:
            continue
        if not sizes[i]:
            values[i] = float(draw < values[i])
            continue
        if held < 0:
            held = i
            continue
        a, b, m, n = values[held], values[i], sizes[held], sizes[i]
        up, down = min((1.0 - a) * m, b * n), min(a * m, (1.0 - b) * n)
        if draw * (up + down) < down:
            # The held document gains ``up`` words; whichever limit was reached is set exactly.
            a, b = (1.0, b - up / n) if (1.0 - a) * m <= b * n else (a + up / m, 0.0)
        else:
            a, b = (0.0, b + down / n) if a * m <= (1.0 - b) * n else (a - down / m, 1.0)
        values[held], values[i] = min(max(a, 0.0), 1.0), min(max(b, 0.0), 1.0)
        held = next((k for k in (held, i) if 0.0 < values[k] < 1.0), -1)
    return np.array(values)


def copies_to_take(docs: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``(doc_id, _source, size, source_size, target, copies, rows)``: how often to take each document.

    Input is ``docs (doc_id, source, text)``; ``size`` is the text's word count,
    0 for null.  Rows equal in doc_id, source and size are one unit: ``rows``
    says how many there are, and each is taken ``copies`` times.  The same
    rows and seed give the same result.  Texts without words are rounded one
    by one.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    units = stored(
        docs.select(F.col("doc_id").cast("bigint"), source_key().alias("_source"), word_count().alias("size"))
        .groupBy("_source", "doc_id", "size").agg(F.count(F.lit(1)).alias("rows")), "mixing-units")
    targets = stored(source_targets(units.select("_source", (F.col("size") * F.col("rows")).alias("size")), weights, max_copies), "mixing-targets")
    groups = units.count() // BUCKET_ROWS + 1
    rate = F.least(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(1.0)), F.lit(float(max_copies)))
    undecided = (
        units.join(targets, "_source")
        .withColumn("whole", F.floor(rate).cast("int")).withColumn("chance", rate - F.floor(rate))
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(groups)))
        # Whole numbers with nulls would lose digits in pandas.
        .withColumn("unnamed", F.col("doc_id").isNull()).withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
    )
    schema = undecided.schema

    def meet(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that the one left undecided tends to be small.
        pdf = pdf.sort_values(["size", "doc_id", "unnamed"], ascending=[False, True, True])
        rng = np.random.default_rng([seed, zlib.crc32(key[0].encode()), int(key[1]), len(pdf)])
        return pdf.assign(chance=pivotal(pdf.chance.to_numpy(), (pdf["size"] * pdf["rows"]).to_numpy(), rng))

    decided = []
    while True:
        step = stored(undecided.groupBy("_source", "bucket").applyInPandas(meet, schema), "mixing-step")
        between = F.col("chance").between(1e-12, 1 - 1e-12)
        if groups == 1:
            # The root's last document: a draw by its probability.
            draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "doc_id"), 11) / F.lit(float(1 << 53))
            decided.append(step.withColumn("chance", F.when(between, (draw < F.col("chance")).cast("double")).otherwise(F.col("chance"))))
            break
        decided.append(step.filter(~between))
        undecided = step.filter(between).withColumn("bucket", F.expr(f"bucket div {FAN_IN}"))
        groups = (groups - 1) // FAN_IN + 1
    rows = decided[0]
    for more in decided[1:]:
        rows = rows.union(more)
    copies = F.col("whole") + F.round("chance").cast("int")
    return rows.select(F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "_source", "size", "source_size", "target", copies.alias("copies"), "rows")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every row of the documents table."""
    taken = copies_to_take(read_table(spark, tables_dir, "documents"))
    return taken.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; same columns, which may have any name."""
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), source_key().alias("source"), word_count().alias("size"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    plan = copies_to_take(docs).filter("copies > 0").select(F.col("doc_id").alias("_id"), "_source", F.col("size").alias("_size"), "copies")
    match = F.col("id").eqNullSafe(F.col("_id")) & (F.col("source") == F.col("_source")) & (F.col("size") == F.col("_size"))
    # The plan has a row for each document, so the join is a merge at every size.
    taken = rows.join(plan.hint("merge"), match)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
