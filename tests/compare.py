"""Comparing query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(left, right, float_cols=()) -> tuple[bool, str]:
    """Compare two lists of row tuples as multisets; doubles within a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=lambda r: _key(tuple(None if i in float_cols else v for i, v in enumerate(r))))
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=lambda r: _key(tuple(None if i in float_cols else v for i, v in enumerate(r))))
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"first difference: {x!r} != {y!r}"
    return True, ""
