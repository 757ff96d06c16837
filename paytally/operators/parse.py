"""Turn raw archive lines and topic messages into payments and ticks.

Each line is parsed once.  The parse, and then the raw field values read
from it (type, text and number of each id, the time text), are each put
behind a one-element ``explode``.  A generator is a barrier to predicate
pushdown, so Catalyst cannot copy the parse or the variant lookups into each
pushed-down predicate: filters on the derived columns stop at the generator
and reuse the values computed once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.records import (
    RECEIVER_PATH,
    SENDER_PATH,
    id_fields,
    id_from_fields,
    local_time,
    parse_record,
    time_text,
)

PAYMENT_COLUMNS = ("file_path", "line_no", "sender_id", "receiver_id", "event_time")
TICK_COLUMNS = ("source_partition", "seq", "event_time")


def _once(*cols: Column) -> Column:
    """One-row generator over a struct: its fields are computed once per input row."""
    return F.inline(F.array(F.struct(*cols)))


def _fields(df: DataFrame, keep: list[str], with_ids: bool, record: bool = False) -> DataFrame:
    parsed = df.select(*keep, _once(parse_record(F.col("value")).alias("_v")))
    v = F.col("_v")
    raw = [time_text(v).alias("_time_text"), v.isNull().alias("_no_json")]
    if with_ids:
        raw += id_fields(v, SENDER_PATH, "_s", F.col("value")) + id_fields(v, RECEIVER_PATH, "_r", F.col("value"))
    return parsed.select(*keep, *[v.alias("record")] * record, _once(*raw))


def _reason(value: Column, no_json: Column, sender: Column, receiver: Column, event_time: Column) -> Column:
    """Short label for why a line is not a payment; null for a valid payment."""
    return (
        F.when(value.isNull() | (F.trim(value, F.lit(" \t\n\r\f\u000b")) == ""), "blank")
        .when(no_json, "not_json")
        .when(event_time.isNull(), "bad_time")
        .when(sender.isNull(), "bad_sender")
        .when(receiver.isNull(), "bad_receiver")
    )


def parse_lines(lines: DataFrame, keys: tuple[str, str] = ("file_path", "line_no"), record: bool = False) -> DataFrame:
    """Parse archive lines ``(file_path, line_no, value)``, or other texts known by other ``keys``.

    Adds ``sender_id``, ``receiver_id``, ``event_time`` (null when missing
    or invalid) and ``reason`` (null exactly when the line is a valid
    payment).  The original ``value`` is kept untouched.  With ``record`` the
    parsed line comes too, as a VARIANT of that name.
    """
    sender = id_from_fields(F.col("_s_type"), F.col("_s_text"), F.col("_s_number"))
    receiver = id_from_fields(F.col("_r_type"), F.col("_r_text"), F.col("_r_number"))
    event_time = local_time(F.col("_time_text"))
    return _fields(lines, [*keys, "value"], with_ids=True, record=record).select(
        *keys,
        "value",
        *["record"] * record,
        sender.alias("sender_id"),
        receiver.alias("receiver_id"),
        event_time.alias("event_time"),
        _reason(F.col("value"), F.col("_no_json"), sender, receiver, event_time).alias("reason"),
    )


def valid_payments(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` that are payments, with the payment columns."""
    return parsed.where(F.col("reason").isNull()).select(*PAYMENT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` that are not payments, with text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "value", "reason")


def payments(lines: DataFrame) -> DataFrame:
    """Valid payments of archive lines: the parse and the invalid-row drop."""
    return valid_payments(parse_lines(lines))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages (all columns kept) plus ``event_time`` read from ``created_time`` alone.

    Sender and receiver are not read, so a message the batch parser rejects
    for a missing actor is still a tick.  ``event_time`` is null for
    tombstones, non-JSON text and invalid times.
    """
    return _fields(messages, messages.columns, with_ids=False).select(
        *messages.columns, local_time(F.col("_time_text")).alias("event_time")
    )


def ticks(messages: DataFrame) -> DataFrame:
    """Usable ticks ``(source_partition, seq, event_time)`` of topic messages."""
    return parse_messages(messages).where(F.col("event_time").isNotNull()).select(*TICK_COLUMNS)
