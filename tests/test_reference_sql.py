"""Each report with a reference SQL statement returns the same rows as DuckDB running it.

Both run over the same tables: the sf0.01 tables and the small copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from coderwatch import jobs
from coderwatch.plans.reference_sql import reference_sql_all

from .compare import assert_same_rows, duck_views, rows_of_duck, rows_of_spark
from .conftest import data_root

SQL = reference_sql_all()
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(folder):
        if folder not in cons:
            cons[folder] = duck_views(os.path.join(data_root(), folder))
        return cons[folder]

    return get


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, duck, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(folder), SQL[name], cols), cols)
