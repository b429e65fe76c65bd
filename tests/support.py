"""Helpers shared by the tests: DuckDB views of the input tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import shutil
import time
from collections import Counter

import duckdb


def data_dir(scale: str) -> str:
    """The folder of input tables at ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def diff(got, want, limit: int = 5) -> str:
    """Empty when the two row multisets agree; otherwise a short account of the difference."""
    a, b = normalized(got), normalized(want)
    if a == b:
        return ""
    extra = list((a - b).items())[:limit]
    missing = list((b - a).items())[:limit]
    return (f"{sum(a.values())} rows vs {sum(b.values())} expected; "
            f"unexpected {extra}; missing {missing}")


def land(spark, folder, table, rows, schema, days_ago=0):
    """Add a file of ``rows`` to a table, as if it were ``days_ago`` days old."""
    target = folder / f"{table}.parquet"
    target.mkdir(exist_ok=True)
    made = folder / f"made-{table}-{len(os.listdir(target))}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(made))
    part = next(made.glob("part-*"))
    when = time.time() - days_ago * 86400
    os.utime(part, (when, when))
    shutil.copy2(part, target / f"{made.name}.parquet")
