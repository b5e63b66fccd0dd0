"""Order-insensitive comparison of two result tables, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.datetime) and not isinstance(v, pd.Timestamp):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same_rows(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> str | None:
    """None when equal as multisets of rows (same columns in the same order),
    else a short description of the first difference."""
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    ra = sorted(([_norm(v) for v in r] for r in a.itertuples(index=False)), key=_key)
    rb = sorted(([_norm(v) for v in r] for r in b.itertuples(index=False)), key=_key)
    for x, y in zip(ra, rb):
        for col, u, v in zip(a.columns, x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and u is not None and v is not None:
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return f"{col}: {u} vs {v} in {x} / {y}"
            elif u != v:
                return f"{col}: {u!r} vs {v!r} in {x} / {y}"
    return None
