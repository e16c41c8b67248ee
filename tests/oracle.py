"""Order-insensitive comparison of Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_connect(table_dir: str):
    """A DuckDB connection with one view per Parquet table in ``table_dir``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(table_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{table_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def compare_rows(spark_df, duck_rel, ordered: bool = False) -> str | None:
    """None when the Spark result equals the SQL result (same columns, same multiset of rows,
    floats to 1e-9 relative), else a message naming the first difference."""
    s_cols, d_cols = spark_df.columns, list(duck_rel.columns)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    s_rows, d_rows = rows_of(spark_df.collect()), rows_of(duck_rel.fetchall())
    if len(s_rows) != len(d_rows):
        return f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    if not ordered:
        s_rows.sort(key=_key)
        d_rows.sort(key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if not _close(a, b):
            return f"row {i} differs: spark {a} vs sql {b}"
    return None
