"""Every query that has SQL of its expected result gives the same rows as that SQL run in DuckDB.

The SQL is an independent statement of the query: it uses whole-history windows where the Spark plans
split histories into time buckets, and plain joins where they broadcast.
"""

from __future__ import annotations

import os
from importlib import resources

import pytest

from coalflow import jobs
from tests.compare import assert_same_rows, duck_rows, spark_rows

SQL_DIR = resources.files("coalflow.plans") / "sql"
NAMES = sorted(p.name[:-4] for p in SQL_DIR.iterdir() if p.name.endswith(".sql"))
# Free-text columns whose wording is not part of a query's result.
FREE_TEXT = ("message",)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, table_set):
    root = os.path.join(data_dir, table_set)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), table_set)
    if not os.path.isdir(root):
        pytest.skip(f"no {table_set} tables")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    got = spark_rows(getattr(jobs, name)(spark, root), drop=FREE_TEXT)
    want = duck_rows(sql, root, drop=FREE_TEXT)
    assert_same_rows(got, want)
