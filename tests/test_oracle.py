"""Each query with a DuckDB statement of its result returns exactly those rows on the sample tables."""

from __future__ import annotations

import duckdb
import pytest

from ledgerlake.plans import queries
from ledgerlake.plans.sql import all_statements, available
from ledgerlake.sources.feeds import CRM_CUSTOMERS, LEGACY_ORDER_ROWS, ORDER_ROWS, PRODUCT_CATALOG, table_path

from .conftest import assert_same_rows, rows_of_duckdb, rows_of_spark

FEEDS = (ORDER_ROWS, LEGACY_ORDER_ROWS, CRM_CUSTOMERS, PRODUCT_CATALOG)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir) -> str:
    """The regular sample, and the small one with NULLs, repeated rows and repeated keys."""
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(sample):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(sample, t)}')")
    return c


@pytest.mark.parametrize("name", available())
def test_query_matches_sql(spark, sample, con, name):
    sql = all_statements()[name]
    df = getattr(queries, name)(spark, sample)
    expected = con.execute(sql)
    assert [c[0] for c in expected.description] == df.columns
    assert_same_rows(rows_of_spark(df), rows_of_duckdb(con, sql), name)
