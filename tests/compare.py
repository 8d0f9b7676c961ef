"""Order-insensitive comparison of a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one copy of the input tables, e.g. 'sf0.01' or 'odd'."""
    return os.path.join(DATA_ROOT, name)


INPUT_TABLES = (
    "raw_trips",
    "typed_trips",
    "raw_zones",
    "zone_lookup",
    "file_ledger",
    "landing_files",
    "sql_requests",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v))
        for v in row
    )


def same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_=1e-6) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    """The Spark DataFrame equals the SQL result as a multiset, columns in the same order."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    same_rows(actual, expected)
