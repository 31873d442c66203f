"""Frame comparison used by the oracle tests."""

import datetime as dt
import decimal
import math

import numpy as np

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    return v


def _eq(a, b, rel, abs_):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_eq(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        a = a if isinstance(a, dt.datetime) else dt.datetime(a.year, a.month, a.day)
        b = b if isinstance(b, dt.datetime) else dt.datetime(b.year, b.month, b.day)
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _k(x):
    if x is None:
        return (1, "", 0)
    if isinstance(x, dt.date) and not isinstance(x, dt.datetime):
        x = dt.datetime(x.year, x.month, x.day)
    if isinstance(x, dt.datetime):
        return (0, "t", x.replace(tzinfo=None).isoformat())
    if isinstance(x, (bool, int, float)):
        return (0, "n", float(x))
    if isinstance(x, tuple):
        return (0, "a", str(x))
    return (0, "s", str(x))


def _key(t):
    return tuple(_k(x) for x in t)


def assert_same(spark_df, duck_df, keys=None, rel=1e-9, abs_=1e-6):
    """Same columns (in order) and the same multiset of rows, numbers within tolerance."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    assert len(left) == len(duck_df), (len(left), len(duck_df))
    cols = list(left.columns)
    if keys:
        idx = [cols.index(k) for k in keys]
        lk = sorted(rows_of(left), key=lambda t: _key(tuple(t[i] for i in idx)))
        rk = sorted(rows_of(duck_df), key=lambda t: _key(tuple(t[i] for i in idx)))
    else:
        lk = sorted(rows_of(left), key=_key)
        rk = sorted(rows_of(duck_df), key=_key)
    bad = []
    for a, b in zip(lk, rk):
        for c, x, y in zip(cols, a, b):
            if not _eq(x, y, rel, abs_):
                bad.append((c, x, y, a[: min(3, len(a))]))
                break
        if len(bad) > 5:
            break
    assert not bad, bad
