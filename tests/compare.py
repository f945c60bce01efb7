"""Order-insensitive comparison of result rows with float tolerance."""

from __future__ import annotations

import math
from datetime import date, datetime


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in (_norm(v) for v in row))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_same_rows(got, want, columns=None):
    """Assert two lists of row tuples hold the same multiset of rows."""
    got = [tuple(r) for r in got]
    want = [tuple(r) for r in want]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    gs, ws = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(gs, ws):
        assert len(g) == len(w), f"column counts differ: {g} vs {w}"
        assert all(_close(a, b) for a, b in zip(g, w)), f"rows differ ({columns}):\n got  {g}\n want {w}"
