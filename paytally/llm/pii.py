"""Personal data in text: fixed patterns, plus spans found by weak supervision.

Spans that match a strict pattern are always reported.  A wider search then
proposes further candidates.  Three labelers vote on every candidate: the
strict pattern, a gazetteer (known domain endings, card issuers, dialling codes,
address ranges) and the words before it.  None of them is right every time, so
expectation-maximisation estimates from their agreement over the whole corpus
how reliable each is, and how likely each candidate is personal data.  Those
probabilities train the final classifier, which looks only at a span's own
form, and adds the candidates it is sure of.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.storage import read_table
from paytally.session import ship_package

KINDS = ("email", "ip", "card", "phone")
# A candidate is added when the classifier gives it at least this probability.
ADD_SCORE = 0.95
# Forms are hashed to this many buckets, which bounds the table that the model is fitted to.
FORMS = 512

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run is tried from its first digit only: later starts in it fail the same way.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[@0-9]")

# Candidates: anything around an at sign, and groups of digits with separators.
_WIDE_EMAIL = re.compile(r"[^\s@<>()\[\]\",;:]{1,64}+@[^\s@<>()\[\]\",;:]{1,255}+")
_WIDE_NUMBER = re.compile(r"(?<![\w.+(-])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![\w-])")

# Gazetteers: endings of common mail domains, first digits of card issuers, dialling codes of large countries.
DOMAIN_ENDINGS = frozenset("com org net edu gov info io co uk de fr es it eu us ca au ch at nl be".split())
CARD_ISSUERS = ("34", "36", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
DIALLING_CODES = ("1", "33", "34", "39", "41", "43", "44", "49", "52", "55", "61", "81", "86", "91")
# Words that announce personal data, in the languages of the corpus.
CONTEXT = {
    "email": frozenset("email e-mail mail mailto contact write correo courriel adresse".split()),
    "ip": frozenset("ip host server address adresse client addr".split()),
    "card": frozenset("card visa mastercard amex credit payment karte carte tarjeta".split()),
    "phone": frozenset("phone tel telephone call fax mobile cell telefon telefono".split()),
}


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all strict matches, by kind and start, in code points."""
    found = []
    end = 0
    at = text.find("@")
    while at >= 0:
        # The address starts as far left as its characters go, but not inside the address before it.
        start = at
        while start > end and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def candidates(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, tuple[int, int, int], tuple[int, int]]]:
    """Each candidate with its labelers' votes (0 against, 1 for, 2 none) and its form and length class.

    Strict matches are candidates too; they show the labelers' agreement.
    """
    known = set(strict)
    wide = [(0, *m.span()) for m in _WIDE_EMAIL.finditer(text)] if "@" in text else []
    for m in _WIDE_NUMBER.finditer(text):
        n = len(_digits(m[0]))
        kind = 1 if m[0].count(".") == 3 and not re.search(r"[^0-9.]", m[0]) else 2 if n >= 13 and m[0][0] != "+" else 3
        wide.append((kind, *m.span()))
    for kind, start, end in sorted({*wide, *known}):
        span = text[start:end]
        digits = _digits(span)
        if kind == 0:
            listed = span.rsplit(".", 1)[-1].lower() in DOMAIN_ENDINGS
        elif kind == 1:
            listed = digits[:1] != "0" and span.split(".")[0] not in ("0", "127", "255")
        elif kind == 2:
            listed = digits.startswith(CARD_ISSUERS)
        else:
            listed = span[0] == "+" and digits.startswith(DIALLING_CODES)
        before = re.findall(r"[\w-]+", text[max(0, start - 40):start].lower())[-3:]
        near = 1 if CONTEXT[KINDS[kind]].intersection(before) else 2
        form = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
        yield kind, start, end, (int((kind, start, end) in known), int(listed), near), (_bucket(form), min(len(span) // 4, 9))


def _bucket(form: str) -> int:
    return int(np.frombuffer(form.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64) @ (np.arange(len(form.encode("utf-8", "surrogatepass"))) * 131 + 7)) % FORMS


def agree(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each vote pattern means personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth.  Each starts out, and is
    gently held, as more often right than wrong.
    """
    likely = 1 / (1 + np.exp(-2.0 * ((votes == 1).sum(axis=1) - (votes == 0).sum(axis=1))))
    for _ in range(rounds):
        logs = []
        for truth, weight in ((1, likely * counts), (0, (1 - likely) * counts)):
            total = np.log(weight.sum() + 1.0)
            for column in votes.T:
                seen = np.array([weight[column == v].sum() for v in range(3)]) + np.where(np.arange(3) == truth, 4.0, 1.0)
                total = total + np.log(seen / seen.sum())[column]
            logs.append(total)
        likely = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return likely


def fit(table: list[tuple]) -> dict[tuple[int, int, int], float]:
    """Probability of personal data for each ``(kind, form, length)`` seen.

    ``table`` holds ``(kind, vote, vote, vote, form, length, count)``.  Form and
    length are independent evidence in the classifier; an unseen value of
    either counts for neither side.
    """
    model = {}
    for kind in range(len(KINDS)):
        rows = np.array([r[1:] for r in table if r[0] == kind], np.int64).reshape(-1, 6)
        if not len(rows):
            continue
        likely = agree(rows[:, :3], rows[:, 5].astype(float))
        weight = np.stack([(1 - likely) * rows[:, 5], likely * rows[:, 5]])
        odds = np.log((weight[1].sum() + 1) / (weight[0].sum() + 1)) * np.ones(len(rows))
        for column, size in ((rows[:, 3], FORMS), (rows[:, 4], 10)):
            seen = np.stack([np.bincount(column, w, size) for w in weight]) + 0.1
            share = np.log(seen / seen.sum(axis=1, keepdims=True))
            odds += (share[1] - share[0])[column]
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        model.update({(kind, int(f), int(n)): float(p) for f, n, p in zip(rows[:, 3], rows[:, 4], chance, strict=True)})
    return model


def train(docs: DataFrame) -> dict[tuple[int, int, int], float]:
    """Fit the span classifier to all candidates of ``docs (text)``.

    Only counts of votes, forms and lengths leave the tasks: at most
    4 x 18 x FORMS x 10 rows, whatever the size of the corpus.
    """
    ship_package(docs.sparkSession)
    columns = ["kind", "strict", "listed", "near", "form", "length"]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column("text"):
                text = value.as_py()
                if text and _HINT.search(text):
                    counts.update((kind, *votes, *form) for kind, _, _, votes, form in candidates(text, base_spans(text)))
        rows = np.array([(*k, n) for k, n in counts.items()], np.int64).reshape(-1, 7)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], [*columns, "n"])

    counted = docs.select("text").mapInArrow(tally, ", ".join(f"{c} BIGINT" for c in [*columns, "n"]))
    return fit([tuple(r) for r in counted.groupBy(*columns).agg(F.sum("n")).orderBy(*columns).collect()])


def all_spans(text: str, model: dict[tuple[int, int, int], float]) -> tuple[list, list]:
    """Strict spans, and strict and added spans together; no added span overlaps another."""
    if not _HINT.search(text):
        return [], []
    strict = base_spans(text)
    spans, taken = list(strict), bytearray(len(text))
    for _, start, end in strict:
        taken[start:end] = b"x" * (end - start)
    for kind, start, end, _, form in candidates(text, strict):
        if model.get((kind, *form), 0.0) >= ADD_SCORE and not any(taken[start:end]):
            spans.append((kind, start, end))
            taken[start:end] = b"x" * (end - start)
    return strict, sorted(spans)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, end = [], 0
    for start, stop, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def find(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, spans, masked)`` for every row of ``docs (doc_id, text)``.

    ``base`` lists strict matches and ``spans`` all, as ``kind:start:end`` joined by
    commas, by kind and start, in code points with the end exclusive.
    ``masked`` is the text without them.  Null counts as an empty text, which
    has no spans.  Rows that repeat are each searched.
    """
    model = train(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [])
            for value in batch.column("text"):
                text = value.as_py() or ""
                strict, spans = all_spans(text, model)
                for column, result in zip(out, (_written(strict), _written(spans), masked(text, spans)), strict=True):
                    column.append(result)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.string()) for c in out)], ["doc_id", "base", "spans", "masked"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id BIGINT, base STRING, spans STRING, masked STRING")


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every row of the documents table; the counts are of strict matches."""
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return find(read_table(spark, tables_dir, "documents")).select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` brought up to date; same columns.

    Texts without personal data, and null, stay as they are.
    """
    model = train(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if not t else masked(t, all_spans(t, model)[1]) for t in (x.as_py() for x in batch.column("text"))]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    changed = docs.mapInArrow(run, docs.schema)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed
