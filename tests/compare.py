"""Compare a Spark result with rows from DuckDB as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import numpy as np
import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2 ** 53:
            return int(value)
        return value
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, Decimal):
        return float(value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "%.6e" % v)
        return (2, repr(v))
    return tuple(one(v) for v in row)


def _close(a, b, rel):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def json_value(text: str, prefix: int = 0):
    """A JSON object as a sorted tuple of items, null-valued keys dropped."""
    head, body = text[:prefix], text[prefix:]
    items = tuple(sorted((k, _norm(v)) for k, v in json.loads(body).items() if v is not None))
    return (head, items) if prefix else items


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     ignore: tuple[int, ...] = (), json_cols: dict[int, int] | None = None) -> None:
    """Compare multisets of rows; ``json_cols`` maps a column to a prefix length
    before its JSON part, and such columns are compared as parsed objects."""
    json_cols = json_cols or {}

    def strip(rows):
        return [tuple(json_value(v, json_cols[i]) if i in json_cols and v is not None else v
                      for i, v in enumerate(r) if i not in ignore) for r in rows]

    a = sorted(strip(actual), key=_key)
    e = sorted(strip(expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"row differs:\n  spark:  {x}\n  oracle: {y}"
