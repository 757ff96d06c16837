"""Byte-level BPE against the tokenizer's own library."""

import hashlib
import random

import pyarrow as pa
import tiktoken
from llm_rows import docs, odd_texts
from pyspark.sql import functions as F

from paytally.llm import byte_bpe


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, scratch_dir):
    ranks = byte_bpe.read_ranks()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.token_bytes(ranks), special_tokens={})
    rng = random.Random(5)
    texts = [*odd_texts(), "<|endoftext|> it's we'LL", " " * 70, "\u0085 　x \n\n y", "é" * 9, "0" * 5000,
             *("".join(rng.choice("  \n\t'sthe inéd日😀1²,# ") for _ in range(rng.randrange(200))) for _ in range(400))]
    # Small chunks, so that words are shared between them.
    tokens = byte_bpe.encode(docs(spark, texts), ranks, chunk_words=500)
    got = sorted(byte_bpe.decode(tokens, ranks).collect())
    assert [r.ids for r in got] == [own.encode_ordinary(t or "") for t in texts]
    assert [r.bytes.decode() for r in got] == [t or "" for t in texts]
    # Repeated rows, and the columns of the registered query.
    table = docs(spark, ["a b", "a b", None], ids=[4, 4, None])
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    digest = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, own.encode_ordinary("a b"))).encode(), b"a b", b"")]
    rows = [tuple(r) for r in byte_bpe.document_tokens(spark, scratch_dir).collect()]
    assert sorted(rows, key=str) == sorted([(4, 2, digest[0], digest[1])] * 2 + [(None, 0, digest[2], digest[2])], key=str)
    assert byte_bpe.encode(table.limit(0), ranks).count() == 0


def test_null_ids_decode_to_nothing(spark):
    tokens = spark.createDataFrame([(1, None), (2, []), (3, [0])], "doc_id INT, ids ARRAY<INT>")
    assert [bytes(r.bytes) for r in sorted(byte_bpe.decode(tokens, byte_bpe.read_ranks()).collect())] == [b"", b"", b"!"]


def test_long_lists_of_ids_reach_python_workers_a_few_megabytes_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n_rows", "n_bytes"])

    texts = spark.range(0, 1000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" word"), 4000).alias("text"))
    got = byte_bpe.encode(texts, byte_bpe.read_ranks()).mapInArrow(sizes, "n_rows BIGINT, n_bytes BIGINT").collect()
    assert sum(r.n_rows for r in got) == 1000
    assert max(r.n_bytes for r in got) < 5 << 20
