"""Comparing Spark results with reference results as sets of rows."""

from __future__ import annotations

import datetime as _dt
import json
import math
import os

import duckdb
import pandas as pd

TABLES = ["ticks", "candles", "datasets", "runs", "backtest_results", "advice_log", "strategies", "events", "orders"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "items"):
        return tuple(sorted((k, _norm(x)) for k, x in dict(v).items()))
    if type(v).__name__ == "Decimal":
        return float(v)
    if type(v) is _dt.date:
        return _dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, json_cols=()) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        row = []
        for name, v in zip(df.columns, rec):
            if name in json_cols and isinstance(v, str):
                v = json.dumps(json.loads(v), sort_keys=True)
            if pd.api.types.is_scalar(v) and not isinstance(v, str) and pd.isna(v):
                v = None
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, 0, "")
        if isinstance(v, bool):
            return (1, int(v), "")
        if isinstance(v, int):
            return (1, v, "")
        if isinstance(v, float):
            return (1, float(f"{v:.6e}"), "")
        return (2, 0, str(v))
    return tuple(one(v) for v in row)


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], rel=1e-9) -> list[str]:
    """Differences between two row multisets (after sorting on a rounded key)."""
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for i, (x, y) in enumerate(zip(g, w)):
        if len(x) != len(y) or not all(same(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"row {i}: got {x} want {y}")
            if len(problems) > 5:
                break
    return problems
