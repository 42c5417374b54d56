"""Helpers that compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("link_edges", "link_lines", "rank_saves", "run_rounds", "lineitem", "part", "events")


def tables_dir(sf: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if hasattr(value, "asDict"):
        return {k: _norm(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _norm(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _norm(value.tolist())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _close(a, b, rel: float, absolute: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absolute)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, absolute) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, absolute) for k in a)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) if a is not None and b is not None else a is b
    return a == b


def rows_of(records: list[dict], columns: list[str]) -> list[list]:
    return [[_norm(r[c]) for c in columns] for r in records]


def mismatches(spark_df, sql: str, tables: str, key: list[str] | None = None,
               rel: float = 1e-9, absolute: float = 1e-15, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and DuckDB SQL; empty when equal."""
    columns = spark_df.columns
    ours = [r.asDict(recursive=False) for r in spark_df.collect()]
    con = duck(tables)
    ref = con.execute(sql).fetchdf()
    problems = []
    if sorted(ref.columns) != sorted(columns):
        return [f"columns differ: ours {columns}, reference {list(ref.columns)}"]
    theirs = ref.to_dict("records")
    if len(ours) != len(theirs):
        problems.append(f"row counts differ: ours {len(ours)}, reference {len(theirs)}")
    a = rows_of(ours, columns)
    b = rows_of(theirs, columns)
    if key is None:
        key = [c for c in columns if not isinstance(a[0][columns.index(c)] if a else None, float)]
    idx = [columns.index(k) for k in key]

    def sort_key(row):
        return tuple((row[i] is None, str(row[i]) if isinstance(row[i], (list, dict)) else row[i])
                     for i in idx)

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, absolute) for x, y in zip(ra, rb)):
            problems.append(f"row differs: ours {ra}, reference {rb}")
            if len(problems) >= limit:
                break
    return problems


__all__ = ["TABLES", "tables_dir", "duck", "mismatches", "pd"]
