"""Compare a Spark result with a DuckDB result as multisets, doubles to a relative tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = (
    "sample_sheet",
    "sheet_files",
    "projects",
    "treatments",
    "subjects",
    "samples",
    "cell_counts",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def normalize(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def diff(spark_df, tables_dir: str, sql: str, digits: int = 9) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    names, expected = duckdb_rows(tables_dir, sql)
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} sql {names}"
    got = normalize(spark_rows(spark_df, spark_df.columns), digits)
    want = normalize(expected, digits)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:3]
    only_want = [r for r in want if r not in gs][:3]
    return f"rows {len(got)} vs {len(want)}; only spark: {only_got}; only sql: {only_want}"
