"""Shared helpers: reference SQL on DuckDB, and order-free comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

LIBRARY = Path(__file__).resolve().parents[1] / "caseflow"
TABLES = ["post_messages", "count_messages", "case_snapshots", "country_lookup",
          "word_history", "report_history"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return str(Path(data_root()) / name)


def reference_sql(relative: str) -> str:
    return (LIBRARY / relative).read_text()


def duckdb_rows(sql: str, folder: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS reference")
    return [tuple(row) for row in cursor.fetchall()]


def _canon(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, Decimal):
        return ("num", format(value.normalize(), "f") if value == value else "nan")
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        return ("num", f"{value:.9g}")
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", str(value))
    if value is None:
        return ("null", "")
    return ("str", str(value))


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_canon(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = canonical(actual), canonical(expected)
    if a != e:
        sa, se = set(a), set(e)
        only_a = sorted(sa - se)[:5]
        only_e = sorted(se - sa)[:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected\n"
            f"  only in result: {only_a}\n  only in expected: {only_e}")
