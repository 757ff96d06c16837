"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
go on, with the same columns; the last returns token ids.  Between stages the
documents are written to the shared folder and read back, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.llm import mixing, pii, quality, sentencepiece_codec, simhash
from paytally.llm.storage import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.mask(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each document; ``(doc_id, ids)``."""
    return sentencepiece_codec.encode(docs, sentencepiece_codec.read_model())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
