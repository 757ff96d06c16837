"""Document fingerprints: bottom-k sketches of shingle hashes, in Spark SQL functions only.

A sketch is the *k* smallest distinct hashes of a text's five-word shingles, in
ascending order.  The sketch of several parts together is made of the
smallest hashes of their sketches.  Sketches estimate how much two
texts have in common, how much of one lies in the other, and how many
different shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.llm.storage import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def with_sketch(df: DataFrame, text: str, name: str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the sketch of column ``text`` as array column ``name``.

    A text shorter than a shingle is one shingle; null and blank texts have an
    empty sketch.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # Each word is hashed once; a shingle's hash is made from its words' hashes.
    words = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    n = F.size("_words")
    shingles = F.transform(F.sequence(F.lit(0), n - shingle_words), lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(shingle_words)]))
    short = F.array(F.xxhash64(*[F.get("_words", F.lit(j)) for j in range(shingle_words)]))
    hashes = F.when(n == 0, F.array().cast("array<bigint>")).when(n < shingle_words, short).otherwise(shingles)
    return words.withColumn(name, F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)).drop("_words")


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_groups(sketches: DataFrame, keys: list[str], sketch: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group of ``keys``, from the sketches of its rows.

    Only a group's k smallest hashes leave each task, however large it is.
    """
    hashes = sketches.select(*keys, F.explode(sketch).alias("_hash")).distinct()
    smallest = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))).filter(F.col("_rank") <= k)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 for two texts without any."""
    both = merged(a, b, k)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of different shingles; exact below k."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def with_next(rows: DataFrame, columns: list[str], n_blocks: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next larger ``doc_id``; the last row gets the first's.

    Rows are put in order within blocks of about equally many, four for each
    shuffle partition unless ``n_blocks`` says otherwise.  The first row of each
    block also goes, as a guest, to the end of the block before it.  Rows that
    share a doc_id follow each other by their hashes; rows without one come first.
    """
    n = n_blocks or 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_key", F.coalesce("doc_id", F.lit(-(1 << 63))))
    edges = rows.agg(F.percentile_approx("_key", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    edges = sorted(set(edges)) if n > 1 else []
    rows = rows.withColumn("_block", F.size(F.filter(F.lit(edges).cast("array<bigint>"), lambda e: e <= F.col("_key"))))
    # One row for each block.
    heads = sorted(tuple(r) for r in rows.groupBy("_block").agg(F.min("_key")).collect())
    place, before = {b: i for i, (b, _) in enumerate(heads)}, [heads[i - 1][0] for i in range(len(heads))]
    first = F.lit([heads[place[b]][1] if b in place else None for b in range(len(edges) + 1)]).cast("array<bigint>")
    to = F.lit([before[place[b]] if b in place else None for b in range(len(edges) + 1)]).cast("array<int>")
    guests = rows.where(F.col("_key") == F.get(first, F.col("_block"))).withColumn("_block", F.get(to, F.col("_block")))
    all_rows = rows.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    following = Window.partitionBy("_block").orderBy("_guest", "_key", F.xxhash64(*columns))
    value = F.lead(F.struct(*columns)).over(following)
    out = all_rows.withColumn("_next", value).filter(~F.col("_guest"))
    kept = [c for c in rows.columns if c not in ("_block", "_key")]
    return out.select(*kept, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in columns])


def written(sketch: str) -> Column:
    """A sketch as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and of each with its second half taken from the next document.

    Shows how fingerprints tell an edited copy from an unrelated neighbour.
    """
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_sketch(docs, "text", "sketch"), ["text", "sketch"]).withColumn("n_chars", F.length("text").cast("bigint"))
    half = F.expr("cast(n_chars div 2 as int)")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)))
    rows = with_sketch(rows.select("doc_id", "n_chars", "sketch", "next_sketch", "edited"), "edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("sketch").alias("fingerprint"),
        written("edited_sketch").alias("edited_fingerprint"), resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
