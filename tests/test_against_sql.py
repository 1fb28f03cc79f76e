"""Every snapshot query with a DuckDB SQL file equals DuckDB's answer.

Run on sf0.01 and on the small 'odd' copy of the tables, which holds extra
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from sensorlake.plans import snapshot
from tests.compare import SQL_DIR, diff, expected_sql, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


SCALES = ["sf0.01"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, name, scale):
    tables = data_dir(scale)
    df = getattr(snapshot, name)(spark, tables)
    cols, expected = rows_of_duckdb(expected_sql(name), tables)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)
