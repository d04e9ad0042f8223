"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v + 0.0, places) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def _rows(table, places):
    cols = table.column_names
    return cols, [tuple(_norm(r[c], places) for c in cols) for r in table.to_pylist()]


def _sort_key(t):
    return tuple((0, "") if v is None else (1, str(v)) for v in t)


def spark_rows(result, places=6):
    return _rows(result.toArrow(), places)


def sql_rows(sql, base, places=6):
    return _rows(duck(base).sql(sql).to_arrow_table(), places)


def assert_matches_sql(result, sql: str, base: str, places: int = 6, ordered: bool = False) -> None:
    """The Spark DataFrame and the SQL give the same rows (floats rounded to ``places``)."""
    gc, g = spark_rows(result, places)
    wc, w = sql_rows(sql, base, places)
    assert gc == wc, (gc, wc)
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
