"""Comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["punches", "timesheets", "rate_card", "site_map", "clock_taps"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, np.ndarray)):
        return str([x.item() if hasattr(x, "item") else x for x in v])
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(_plain)
    return df


def _sort_keys(df: pd.DataFrame) -> pd.DataFrame:
    keys = df.copy()
    for c in df.columns:
        if pd.api.types.is_float_dtype(df[c]):
            keys[c] = df[c].round(6) + 0.0
    return keys.astype(str).where(df.notna(), "<null>")


def differences(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    a, b = normalise(actual), normalise(expected)
    if list(a.columns) != list(b.columns):
        return [f"columns {list(a.columns)} != {list(b.columns)}"]
    if len(a) != len(b):
        return [f"{len(a)} rows != {len(b)} rows"]
    cols = list(a.columns)
    keyed_a, keyed_b = _sort_keys(a), _sort_keys(b)
    a = a.iloc[np.lexsort([keyed_a[c].to_numpy() for c in reversed(cols)])].reset_index(drop=True)
    b = b.iloc[np.lexsort([keyed_b[c].to_numpy() for c in reversed(cols)])].reset_index(drop=True)
    out = []
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            bad = ~((np.isnan(xv) & np.isnan(yv))
                    | (np.abs(xv - yv) <= rel * np.maximum(1.0, np.abs(yv))))
        else:
            xs = x.astype(str).where(x.notna(), "<null>").to_numpy()
            ys = y.astype(str).where(y.notna(), "<null>").to_numpy()
            bad = xs != ys
        if bad.any():
            i = int(np.argmax(bad))
            out.append(f"{c}: {int(bad.sum())} differ, e.g. {x.iloc[i]!r} != {y.iloc[i]!r}")
    return out
