"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = ("trade_frames", "tick_messages", "trade_ticks", "market_signals", "symbol_aliases")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(f"SELECT * FROM ({sql}) q")
    cols = rel.columns
    types = [str(t) for t in rel.types]
    exprs = []
    for c, t in zip(cols, types):
        if t.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{c}") AS "{c}"')
        else:
            exprs.append(f'"{c}"')
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) q").fetchall()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            exprs.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, TimestampNTZType):
            epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            exprs.append(F.timestamp_diff("MICROSECOND", epoch, F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    rows = [tuple(r) for r in df.select(*exprs).collect()]
    return df.columns, rows


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or abs(a - b) < 1e-12
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) or not math.isnan(x) else float("inf")) for x in row)


def assert_same_rows(df: DataFrame, base: str, sql: str, rel: float = 1e-9, key: list[str] | None = None) -> int:
    """Asserts ``df`` equals the DuckDB query as a multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    idx = [s_cols.index(k) for k in key] if key else list(range(len(s_cols)))
    s_sorted = sorted(s_rows, key=lambda r: _sort_key(tuple(r[i] for i in idx)))
    d_sorted = sorted(d_rows, key=lambda r: _sort_key(tuple(r[i] for i in idx)))
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    bad = [(s, d) for s, d in zip(s_sorted, d_sorted) if not all(_same(x, y, rel) for x, y in zip(s, d))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(s_sorted)
