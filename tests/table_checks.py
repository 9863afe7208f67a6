"""Helpers that compare Spark results with SQL over the same tables."""

import collections
import os
from pathlib import Path

import duckdb

TABLES = [
    "movie_catalog",
    "movie_ratings",
    "landing_lines",
    "net_sessions",
    "sensor_log",
    "traffic_messages",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_dir}/{t}.parquet'")
    return con


def as_bag(rows, digits: int = 9):
    def norm(x):
        if isinstance(x, float):
            return round(x, digits)
        if isinstance(x, (list, tuple)):
            return tuple(norm(v) for v in x)
        return x

    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql, digits: int = 9):
    got = as_bag([tuple(r) for r in df.collect()], digits)
    want = as_bag(con.execute(sql).fetchall(), digits)
    only_spark = list((got - want).items())[:5]
    only_sql = list((want - got).items())[:5]
    assert got == want, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
