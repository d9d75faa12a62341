"""Helpers that run a job in Spark and its reference SQL in DuckDB over the
same table folder, and put both results in one canonical form."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "caregrid" / "plans" / "sql"


def duck(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(canon(x) for x in row) for row in values]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(df.collect())


def compare(spark_df, sql: str, root: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the job's rows and the reference SQL's rows
    (empty when they agree); columns are matched by name."""
    s_cols, _ = spark_df.columns, None
    d_cols, d_vals = duck(sql, root)
    problems = []
    if [c for c in s_cols if c not in ignore] != [c for c in d_cols if c not in ignore]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s = rows_of([[r[i] for i in keep] for r in spark_df.collect()])
    d = rows_of([[r[i] for i in keep] for r in d_vals])
    if s != d:
        ss, ds = set(s), set(d)
        only_s = [r for r in s if r not in ds][:5]
        only_d = [r for r in d if r not in ss][:5]
        problems.append(f"rows differ: spark {len(s)} duckdb {len(d)}; only spark {only_s}; only duckdb {only_d}")
    return problems
