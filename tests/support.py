"""Helpers for comparing a job's rows with the SQL statement kept beside it."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale of the stored tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, base_dir: str, sql: str, max_report: int = 5) -> str | None:
    """None when the job's rows equal the statement's rows, else a short report."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(base_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalize(s_rows), normalize(d_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:max_report]
    only_b = [r for r in b if r not in sa][:max_report]
    return f"rows differ: {len(a)} vs {len(b)}; only in job: {only_a}; only in SQL: {only_b}"
