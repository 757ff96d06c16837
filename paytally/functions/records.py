"""Column expressions that read payment records.

A payment record is one JSON object per line.  Only three fields matter:
``actor.id`` (the sender), ``transactions[0].target.id`` (the first
receiver) and ``created_time``.  Everything here is a plain Spark column
expression, so it runs inside whole-stage codegen with no Python.

The JSON text is parsed once into a VARIANT (``try_parse_json``).  That parse
rejects text that is not JSON, single-quoted JSON, truncated lines and any
object with a repeated key, and it accepts text after the first complete
value.  Fields are then read from the variant by path, which is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON paths of the fields a payment is made of.
SENDER_PATH = "$.actor.id"
RECEIVER_PATH = "$.transactions[0].target.id"
TIME_PATH = "$.created_time"

# Variant types of a JSON number.  Numbers with a fraction arrive as DECIMAL
# (or DOUBLE beyond 38 digits); the cast to BIGINT truncates them toward zero.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT")

# A string id: a base-10 integer with optional sign and surrounding white space.
_STRING_ID_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# created_time: digits at characters 1-4, 6-7, 9-10, 12-13, 15-16 and 18-19.
# The separators between them and anything after character 19 (a zone, an
# offset, a fraction of a second) are not read, so no zone shift happens.
_TIME_PATTERN = r"(?s)^[0-9]{4}.[0-9]{2}.[0-9]{2}.[0-9]{2}.[0-9]{2}.[0-9]{2}"


def parse_record(value: Column) -> Column:
    """Parse JSON text into a VARIANT; null when it is not acceptable JSON."""
    return F.try_parse_json(value)


def variant_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ...), or null."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _written_number(value: Column, path: str) -> Column:
    """The number under an ``id`` key as it is written; parsing it as a string keeps all its digits."""
    quoted = F.regexp_replace(value, r'("id"\s*:\s*)(-?[0-9][0-9.eE+-]*)', r'$1"$2"')
    return F.get_json_object(quoted, path)


def whole_part(number: Column) -> Column:
    """BIGINT of a JSON number's text, truncated toward zero; null beyond 64 bits.

    All digits count, but for numbers with an exponent, which are read to 18 decimals.
    """
    digits = F.when(number.rlike("[eE]"), number.try_cast("decimal(38,18)").cast("string")).otherwise(number)
    return F.regexp_extract(digits, "^-?[0-9]+", 0).try_cast("bigint")


def id_fields(v: Column, path: str, prefix: str, value: Column | None = None) -> list[Column]:
    """The raw pieces an id is judged from: its type, its text and its integer value.

    A number too long or written with an exponent is held as a double, which
    loses digits.  Given the record's text ``value``, such an id's text is taken
    from there.
    """
    text = F.try_variant_get(v, path, "string")
    if value is not None:
        text = F.when(variant_type(v, path) == "DOUBLE", _written_number(value, path)).otherwise(text)
    return [
        variant_type(v, path).alias(f"{prefix}_type"),
        text.alias(f"{prefix}_text"),
        F.try_variant_get(v, path, "bigint").alias(f"{prefix}_number"),
    ]


def id_from_fields(vtype: Column, text: Column, number: Column) -> Column:
    """BIGINT id from :func:`id_fields`, or null when the value is not an integer id.

    Accepted: a JSON integer, a JSON number with a fraction (truncated toward
    zero) or a string holding a base-10 integer, padded or not.  Rejected:
    booleans, objects, strings such as ``"7.5"`` and values beyond 64 bits.
    """
    is_number = vtype.isin(*_NUMBER_TYPES) | vtype.startswith("DECIMAL(")
    is_int_string = (vtype == "STRING") & text.rlike(_STRING_ID_PATTERN)
    return (
        F.when(vtype == "DOUBLE", whole_part(text))
        .when(is_number, number)
        .when(is_int_string, F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("bigint"))
    )


def coerce_id(v: Column, path: str) -> Column:
    """BIGINT id at ``path`` of a parsed record; see :func:`id_from_fields`."""
    vtype, text, number = (c for c in id_fields(v, path, "_id"))
    return id_from_fields(vtype, text, number)


def time_text(v: Column) -> Column:
    """``created_time`` as text when it is a JSON string, else null."""
    return F.when(variant_type(v, TIME_PATH) == "STRING",
                  F.try_variant_get(v, TIME_PATH, "string"))


def local_time(text: Column) -> Column:
    """TIMESTAMP_NTZ from the fixed positions of a created_time string.

    Null unless characters 1-19 hold a real date with hour 0-23, minute 0-59
    and second 0-59.  Year 0 and second 60 are refused explicitly, because
    ``make_timestamp_ntz`` would accept them.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    year, month, day = part(1, 4), part(6, 2), part(9, 2)
    hour, minute, second = part(12, 2), part(15, 2), part(18, 2)
    return F.when(
        text.rlike(_TIME_PATTERN) & (year >= 1) & (second <= 59),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )
