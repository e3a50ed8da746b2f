"""Helpers to compare Spark results with DuckDB results row by row."""

from __future__ import annotations

import math
import os

import duckdb

from callscope.sources.schemas import RAW_TABLES


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:19]
    return v


def _sort_key(row):
    # exact fields first, so rows pair up even when a float differs in its last digit
    exact = tuple(v for v in row if not isinstance(v, float))
    return repr(exact), repr(row)


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(a, b):
    """Row lists equal, floats compared with a small tolerance."""
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df, columns):
    return rows_of([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=repr)[:limit],
            "only_duckdb": sorted(sb - sa, key=repr)[:limit],
            "n_spark": len(a), "n_duckdb": len(b)}
