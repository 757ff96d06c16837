"""Shared helpers for the tests: building archive lines and comparing results."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession


def record(sender="1", receiver="2", created="2015-01-01T10:00:05Z", **overrides) -> str:
    """A payment record line; every value here is made up for the tests."""
    body = {
        "id": "p1",
        "type": "payment",
        "created_time": created,
        "actor": {"id": sender, "username": "u-a"},
        "transactions": [{"target": {"id": receiver, "username": "u-b"}}],
        "message": "made-up test payment",
    }
    body.update(overrides)
    return json.dumps(body)


def lines_df(spark: SparkSession, values: list[str], file_path: str = "2015_01/pay_2015_01_01-00.json") -> DataFrame:
    rows = [(file_path, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, value STRING")


def canon(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df_rows) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in df_rows), key=repr)
