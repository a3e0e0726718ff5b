"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from listinglake.plans import reference_sql, table_queries
from tests.compare import duckdb_over, rows_of_spark, rows_of_sql, same_rows

NAMES = sorted(reference_sql.all_sql())
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    con = duckdb_over(tables)
    columns, expected = rows_of_sql(con, reference_sql.sql_for(name))
    result = getattr(table_queries, name)(spark, tables)
    assert result.columns == columns
    ok, why = same_rows(rows_of_spark(result), expected)
    assert ok, why
