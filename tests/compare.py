"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, other_rows, columns=None):
    cols = columns or spark_df.columns
    got = normalize([tuple(r[c] for c in cols) for r in spark_df.collect()])
    want = normalize(other_rows)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for a, b in zip(got, want):
        assert a == b, f"row differs:\n got  {a}\n want {b}"
