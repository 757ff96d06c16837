"""Byte-level BPE token ids: every distinct word of the corpus is encoded once.

A text is cut into words by the vocabulary's split pattern, and words never
share a token.  So the corpus is encoded through its words:

1. Texts are taken in chunks.  A chunk lists its distinct words, and each text
   becomes a sequence of places in that list.
2. The lists of all chunks are shuffled by word.  Each word is encoded once,
   and its ids go back to the chunks that have it.
3. A chunk's texts take their ids from its list, by position.

A word that is everywhere is a single entry for each chunk, and entries travel
packed together, so the shuffle is far smaller than the texts.  Decoding looks ids up in the table of the tokens' bytes,
whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.storage import read_table
from paytally.session import ship_package
from paytally.sources import catalog

RANKS_NAME = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are cut before encoding: contractions, letters, numbers, other characters, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A chunk ends with the text that takes it to this many words.
CHUNK_WORDS = 1 << 21

# Distinct words whose ids a task remembers.
KNOWN_WORDS = 1 << 18

# Most bytes that a Python worker is handed at once: by default Spark hands over 10,000 rows, however long their lists of ids are.
BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))

# A row is either a text (doc_id, places) or those of a chunk's words that share a bucket (places, bucket, sizes, words).
_PLACES_SCHEMA = "chunk BIGINT, doc_id BIGINT, places BINARY, bucket INT, sizes BINARY, words BINARY"


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_NAME), "rb") as file:
        return file.read()


def token_bytes(ranks: bytes) -> dict[bytes, int]:
    """The id of each token's bytes."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=token_bytes(ranks), special_tokens={})


@lru_cache(maxsize=1)
def _token_table(ranks: bytes) -> pa.Array:
    """The bytes of each token, by id."""
    ids = token_bytes(ranks)
    table = [b""] * (max(ids.values()) + 1)
    for token, rank in ids.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def _packed(places: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all low bytes first, as most numbers are small."""
    planes = places.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return len(places).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    planes = pa.decompress(data[4:], 4 * n, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, n).T).view("<i4").ravel()


def _split(docs: DataFrame, chunk_words: int) -> DataFrame:
    """Each text as places in its chunk's list of words, and the lists, dealt into buckets by word; one stored table."""
    spark = docs.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.binary()]
    names = [field.split()[0] for field in _PLACES_SCHEMA.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def listed(chunk: int, words: list[str]) -> Iterator[pa.RecordBatch]:
        raw = np.array([w.encode() for w in words], object)
        sizes, bucket = np.fromiter(map(len, raw), np.int32, len(raw)), np.fromiter((crc32(w) % n_buckets for w in raw), np.int32, len(raw))
        order = np.argsort(bucket, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(raw) else []:
            yield batch_of([(chunk, None, _packed(at), bucket[at[0]], _packed(sizes[at]), pa.compress(b"".join(raw[at]), "zstd", asbytes=True))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(SPLIT_PATTERN).findall
        chunk, seen, n = TaskContext.get().partitionId() << 32, {}, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(start, 1024).columns), strict=True):
                    words = find(text)
                    places = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int32, len(words))
                    rows.append((chunk, doc_id, _packed(places), None, None, None))
                    n += len(words)
                    if n >= chunk_words:
                        yield from listed(chunk, list(seen))
                        chunk, seen, n = chunk + 1, {}, 0
                yield batch_of(rows)
        yield from listed(chunk, list(seen))

    table, path = catalog.new_table(spark, "word-places")
    catalog.ensure_bucketed(spark, table, _PLACES_SCHEMA, ["chunk"], path=path)
    docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit(""))).mapInArrow(run, _PLACES_SCHEMA).write.insertInto(table)
    return spark.table(table)


def encode(docs: DataFrame, ranks: bytes, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs (doc_id, text)``.

    Null and empty texts have no ids.  Names of special tokens are ordinary
    text.  Repeated rows are each encoded.  Other columns are ignored.  An
    empty table gives an empty result.  The ranks travel with the tasks, so
    executors need no copy of their file.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.conf.set(*BATCH_CONF)
    table = _split(docs, chunk_words)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has all chunks' words of its buckets, so it meets a word again here and nowhere else.
        code, known = _encoding(ranks).encode_ordinary, {}
        for batch in batches:
            rows = []
            for sizes, words in zip(batch.column("sizes").to_pylist(), batch.column("words").to_pylist(), strict=True):
                ends = np.cumsum(np.append(0, _unpacked(sizes))).tolist()
                text = pa.decompress(words, ends[-1], "zstd", asbytes=True)
                if len(known) > KNOWN_WORDS:
                    known = {}
                ids = []
                for a, b in zip(ends[:-1], ends[1:], strict=True):
                    if (word := text[a:b]) not in known:
                        known[word] = array("i", code(word.decode())).tobytes()
                    ids.append(known[word])
                rows.append((_packed(np.fromiter(map(len, ids), np.int32, len(ids)) // 4), _packed(np.frombuffer(b"".join(ids), np.int32))))
            if rows:
                yield pa.RecordBatch.from_arrays([
                    batch.column("chunk"), batch.column("bucket"), *(pa.array(c, pa.binary()) for c in zip(*rows, strict=True))], ["chunk", "bucket", "sizes", "ids"])

    lists = table.where("bucket IS NOT NULL").select("chunk", "bucket", "sizes", "words").repartition("bucket")
    coded = lists.mapInArrow(encode_words, "chunk BIGINT, bucket INT, sizes BINARY, ids BINARY")

    def join_ids(rows: pa.Table, coded: pa.Table) -> pa.Table:
        """The ids of a chunk's texts, from those of its words."""
        def joined(table: pa.Table, column: str) -> np.ndarray:
            return np.concatenate([np.zeros(0, np.int32), *map(_unpacked, table[column].to_pylist())])

        texts, lists, coded = rows.filter(pc.field("bucket").is_null()), rows.filter(pc.field("bucket").is_valid()).sort_by("bucket"), coded.sort_by("bucket")
        listed_at = joined(lists, "places")
        at = np.empty(len(listed_at), np.int32)
        at[listed_at] = np.arange(len(at))
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(joined(coded, "sizes"))), pa.int32()), pa.array(joined(coded, "ids")))

        def ids_of(texts: pa.Table) -> pa.Table:
            places = [_unpacked(p) for p in texts["places"].to_pylist()]
            found = ids.take(pa.array(at[np.concatenate([np.zeros(0, np.int32), *places])]))
            ends = np.cumsum([0, *map(len, places)])
            return pa.table({"doc_id": texts["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(found.offsets.to_numpy()[ends]), found.flatten())})

        # A few texts at a time, as their ids take far more room than their places.
        return pa.concat_tables(ids_of(texts.slice(start, 256)) for start in range(0, max(len(texts), 1), 256))

    rows = table.select("chunk", "doc_id", "places", "bucket")
    return rows.groupBy("chunk").cogroup(coded.groupBy("chunk")).applyInArrow(join_ids, "doc_id BIGINT, ids ARRAY<INT>")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with the ``bytes`` that its ``ids`` stand for; null ids give none, an id outside the vocabulary is an error.

    Ids that were cut out of a text may end inside a character, so these are
    bytes and not a string.
    """
    ship_package(tokens.sparkSession)
    tokens.sparkSession.conf.set(*BATCH_CONF)
    schema = tokens.select("*", F.lit(b"").alias("bytes")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column("ids")
                found = table.take(ids.flatten())
                ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                data, edges = found.buffers()[2], np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[ends]
                texts = [data[a:b].to_pybytes() if b > a else b"" for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], schema.names)

    return tokens.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, with checksums of its ids and of the bytes that they decode to."""
    ranks = read_ranks()
    tokens = decode(encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
