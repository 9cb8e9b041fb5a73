"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

LANDING_TABLES = ("customer_landing", "accelerometer_landing", "step_trainer_landing", "landing_lines", "count_targets")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landing tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    """Same columns, same bag of rows (floats to 9 places)."""
    cols, expected = sql_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
