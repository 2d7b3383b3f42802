"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(input_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(input_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_matches_sql(df, input_dir: str, sql: str) -> None:
    got = rows_of(tuple(r) for r in df.collect())
    exp = rows_of(duck(input_dir).execute(sql).fetchall())
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    diff = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diff, f"first differences: {diff[:3]}"
