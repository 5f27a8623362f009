"""Table-writing jobs: which days they replace, append or leave alone."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from caseflow.plans import words
from caseflow.sources import tables, warehouse
from tests.helpers import data_dir, spark_rows

SMALL = "sf0.001"


def _seed_report(spark, path):
    warehouse.create_table(tables.report_history(spark, data_dir(SMALL)), path, warehouse.REPORT_SCHEMA)


def _keys(rows):
    return [tuple(str(v) for v in r) for r in rows]


def _files(path):
    return {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_replace_days_keeps_other_days(spark, scratch):
    path = f"{scratch}/t"
    schema = warehouse.WORD_SCHEMA
    warehouse.create_table(spark.createDataFrame(
        [(1, "a", "01-01-2021"), (2, "b", "01-02-2021")], schema), path, schema)
    warehouse.replace_days(spark.createDataFrame([(7, "c", "01-02-2021")], schema), path, schema)
    warehouse.replace_days(spark.createDataFrame([], schema), path, schema)
    got = sorted(tuple(r) for r in warehouse.read_table(spark, path, schema).collect())
    assert got == [(1, "a", "01-01-2021"), (7, "c", "01-02-2021")]


def test_word_repair_replaces_listed_days_only(spark, scratch):
    table = f"{scratch}/words"
    schema = warehouse.WORD_SCHEMA
    warehouse.create_table(spark.createDataFrame(
        [(3, "stale", "02-01-2021"), (4, "keep", "01-31-2021"), (2, "gone", "03-05-2021")], schema),
        table, schema)
    got = spark_rows(words.repair_word_days(spark, data_dir(SMALL), table, ["02-01-2021", "03-05-2021"]))
    days = {r[2] for r in got}
    assert (4, "keep", "01-31-2021") in got
    assert "03-05-2021" not in days
    assert not any(r[1] == "stale" for r in got)
    assert any(r[2] == "02-01-2021" for r in got)
