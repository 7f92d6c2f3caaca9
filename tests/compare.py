"""Helpers for comparing a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("order_export_lines", "export_files", "customer_roster", "product_catalog")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the tables of ``tables_dir`` registered as
    views; NULLs stay None (no pandas NaN conversion)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=cols, coerce_float=False)


def spark_result(df) -> pd.DataFrame:
    """Collect a Spark DataFrame as Python objects; NULLs stay None."""
    rows = [tuple(r) for r in df.collect()]
    return pd.DataFrame.from_records(rows, columns=df.columns, coerce_float=False)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if isinstance(v, list):
            return tuple(_norm(x) for x in v)
        return _norm(v)
    if isinstance(v, datetime.datetime) or isinstance(v, pd.Timestamp):
        t = pd.Timestamp(v)
        return t.tz_convert(None) if t.tzinfo else t
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Multiset comparison of two results; returns human-readable problems."""
    cols = list(spark_pdf.columns)
    problems = []
    if [c.lower() for c in duck_pdf.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {cols} vs {list(duck_pdf.columns)}")
        return problems
    duck_pdf = duck_pdf.copy()
    duck_pdf.columns = cols
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(duck_pdf, cols), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != duckdb {rb}")
            if len(problems) >= limit:
                break
    return problems
