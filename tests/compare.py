"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

from creasekit.plans import sql
from creasekit.sources.tables import TABLES, table_path


def _when(d: dt.datetime) -> str:
    d = d.replace(tzinfo=None)
    return d.date().isoformat() if d.time() == dt.time(0) else d.isoformat()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        if float(v).is_integer():
            return int(v)
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 6)
    if isinstance(v, pd.Timestamp):
        return _when(v.to_pydatetime())
    if isinstance(v, (dt.datetime,)):
        return _when(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def duck(data_dir: str, query: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con.execute(query).fetchdf()


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def diff(job_df, data_dir: str, job: str) -> str | None:
    """None when the job's rows equal its reference SQL's rows, else a message."""
    expected = duck(data_dir, sql.load(job))
    got = spark_rows(job_df)
    if sorted(expected.columns) != sorted(got.columns):
        return f"columns differ: spark={list(got.columns)} sql={list(expected.columns)}"
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return (f"{len(a)} spark rows vs {len(b)} sql rows; only spark: {only_a}; only sql: {only_b}")
