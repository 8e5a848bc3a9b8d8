"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["ratings", "films", "cases_wide", "deaths_wide", "statement_cells", "venues", "postal_rows",
          "postal_coords", "contest_teams", "topic_docs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def rows_equal(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    """Order-insensitive comparison; rows are ordered on values rounded to ``digits``
    significant digits, then floats are compared with a small tolerance."""
    def prep(rows):
        full = [tuple(_norm(v, 17) for v in r) for r in rows]
        return sorted(full, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    a, b = prep(spark_rows), prep(duck_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""


def check(df, sql: str, root: str, digits: int = 6) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert names == df.columns, f"columns differ: spark {df.columns} vs sql {names}"
    ok, msg = rows_equal(spark_rows, duck_rows, digits)
    assert ok, msg
