"""Run a plain-SQL statement of a job's result in DuckDB over the same
landed tables, and compare it with the Spark result as a multiset of rows."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 6)
    return v if isinstance(v, (int, str)) else str(v)


def canonical(cols: list[str], rows, order: list[str]) -> list[tuple]:
    idx = [cols.index(c) for c in order]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark only: {only_a}\nsql only: {only_b}"
