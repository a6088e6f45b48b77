"""Every warehouse table equals its independent DuckDB statement, on normal and odd data."""

import pytest

from fieldstat import jobs
from fieldstat.plans import duckdb_sql
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", duckdb_sql.names())
def test_table_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, root, duckdb_sql.statement(name))
