"""SentencePiece token ids of whole texts, and texts back from ids.

Encoding is a streaming Viterbi walk over the text.  For each position it keeps
one back-pointer: the last piece of the best segmentation that ends there.
For a byte-pair model the best segmentation is the one its merges give, and
that is the only one in which every two neighbouring pieces would stay apart if
they were encoded on their own.  So a piece may end at a position only if the
model keeps it apart from the piece before it, and ids equal the model's own.

No piece is longer than a fixed window.  When the back-pointers of a whole
window lead to one boundary, the ids before it are final and are handed on, so
memory does not grow with the text.  That always happens where a word ends,
as no piece runs from one word into the next; words are therefore remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.storage import read_table
from paytally.session import ship_package

MODEL_NAME = "piece_bpe_32k.model"
# Words of up to this many characters are remembered, up to twice this many of them.
WORD_CHARS = 64
WORDS_KEPT = 300_000
_SPACE = "▁"
# Superscript and fraction signs, which count as word characters but are no letters.
_SIGNS = "²³¹¼½¾"
# Ways to cut a text into units: runs of letters or of others with the spaces before them, words, or not at all.
UNITS = [re.compile(p.replace("S", _SPACE)) for p in (
    rf"S*[^\W\d_{_SIGNS}]+|S*(?:(?!S)[\W\d_{_SIGNS}])+|S+", "S*[^S]+|S+", "(?s:.+)")]


class Words(dict):
    """Ids of words as packed 32-bit numbers, found out when first asked for.

    When full it starts anew and keeps the words before as ``older``; one that
    occurs again moves back.  Packed ids are no objects that Python's garbage
    collector must visit, and those of a text are joined at once.
    """

    def __init__(self, find: Callable[[str], list[int]]):
        super().__init__()
        self.find = find
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or np.array(self.find(word), np.int32).tobytes()
        if len(word) <= WORD_CHARS:
            if len(self) >= WORDS_KEPT:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder of one byte-pair SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        special = [self.model.is_control(i) or self.model.is_unknown(i) for i in ids]
        byte = [self.model.is_byte(i) for i in ids]
        self.pieces = ["" if special[i] else self.model.id_to_piece(i) for i in ids]
        self.ids = {self.pieces[i]: i for i in ids if not special[i] and not byte[i]}
        self.scores = {p: self.model.get_score(i) for p, i in self.ids.items()}
        # Byte-pair models number their merges; unigram models hold log probabilities, by which this walk would give wrong ids.
        if not all(score.is_integer() for score in self.scores.values()):
            raise ValueError("the model is not a byte-pair model")
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if byte[i]}
        # What each id adds to a text, in UTF-8.
        self.raw = [p.replace(_SPACE, " ").encode() for p in self.pieces]
        for value, i in self.byte_ids.items():
            self.raw[i] = bytes([value])
        self.unknown = self.model.unk_id()
        self.window = max(map(len, self.ids))
        # The finest way to cut a text that cuts no piece of this model.
        self.units = next(u for u in UNITS if all(len(u.findall(p)) == 1 for p in self.ids))
        # Pieces that the model really makes when their text stands alone, each with the
        # pieces that were found before it and whether the two stay apart.
        self.whole: dict[str, dict[str, bool]] = {p: {} for p in self.ids if self._merged(p) == [p]}
        self.pairs = 0
        # For the last three characters of a piece, the lengths to look for, longest first.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for n in sorted({len(p) for p in self.whole if len(p) > 2}):
            for ending in {p[-3:] for p in self.whole if len(p) == n}:
                self.lengths[ending] = (n, *self.lengths.get(ending, (2, 1)))
        self.words = Words(self._ids_of)

    def _merged(self, text: str) -> list[str]:
        """What the model's merges make of a short text: best score first, leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether two pieces written together are encoded as just these two."""
        if self.pairs >= WORDS_KEPT:
            for known in self.whole.values():
                known.clear()
            self.pairs = 0
        self.pairs += 1
        self.whole[piece][before] = apart = self._merged(before + piece) == [before, piece]
        return apart

    def segments(self, text: str) -> Iterator[str]:
        """The pieces of a normalised text, each as soon as it is final."""
        # ends[i] is the last piece of the segmentation of the i characters after the final part.
        ends, done, window, whole, lengths = [""], 0, self.window, self.whole, self.lengths
        for i in range(1, len(text) + 1):
            for n in lengths.get(text[i - 3 if i > 3 else 0:i], (2, 1)):
                if n > i - done:
                    continue
                piece = text[i - n:i]
                pairs = whole.get(piece)
                if pairs is None:
                    if n > 1:
                        continue
                    # A character that is no piece is still a segment.
                    pairs = whole[piece] = {}
                before = ends[i - n - done]
                if not before:
                    break
                apart = pairs.get(before)
                if apart or apart is None and self._stay_apart(before, piece):
                    break
            ends.append(piece)
            if i % window == 0 and len(ends) > 4 * window:
                open_ends = set(range(len(ends) - window, len(ends)))
                while len(open_ends) > 1:
                    last = max(open_ends)
                    open_ends.remove(last)
                    open_ends.add(last - len(ends[last]))
                shared = open_ends.pop()
                if shared > 0:
                    yield from self._path(ends, shared)
                    # The last final piece stays, as the next one must keep apart from it.
                    ends, done = ends[shared:], done + shared
        yield from self._path(ends, len(ends) - 1)

    @staticmethod
    def _path(ends: list, at: int) -> list[str]:
        path = []
        while at > 0:
            path.append(ends[at])
            at -= len(ends[at])
        return path[::-1]

    def _ids_of(self, unit: str) -> list[int]:
        ids: list[int] = []
        for piece in self.segments(unit):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids.get(b, self.unknown) for b in piece.encode()]
        return ids

    def encode(self, text: str) -> np.ndarray:
        units = self.units.findall(self.model.normalize(text))
        return np.frombuffer(b"".join(map(self.words.__getitem__, units)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    """The codec of a model, kept by a worker process from task to task."""
    return Codec(model)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs (doc_id, text)``.

    Null and empty texts have no ids.  Repeated rows are each encoded.  Other
    columns are ignored.  The model travels with the tasks, so executors need
    no copy of its file.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [coder.encode(t.as_py() or "") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id BIGINT, ids ARRAY<INT>")


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` with the ``text`` that its ``ids`` stand for; null ids give an empty text."""
    ship_package(tokens.sparkSession)
    schema = tokens.select("*", F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [coder.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    return tokens.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every row of the documents table, with the checksum of the text they decode to."""
    model = read_model()
    tokens = encode(read_table(spark, tables_dir, "documents"), model)
    return decode(tokens, model).select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
