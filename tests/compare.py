"""Order-insensitive comparison of Spark results with reference results."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = rows_of(actual), rows_of(expected)
    if a != e:
        sa, se = set(a), set(e)
        missing = list(se - sa)[:5]
        extra = list(sa - se)[:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
