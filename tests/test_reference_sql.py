"""Every query with reference SQL returns exactly the rows the SQL states,
on the regular tables and on the odd ones (nulls, repeats, repeated keys)."""

import os

import pytest

from comparison import compare, duckdb_over
from walletlens.plans import queries
from walletlens.plans import sql

NAMES = [n for n in sql.available() if hasattr(queries, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb_over(data_dir)
    problems = compare(getattr(queries, name)(spark, data_dir), con, sql.reference_sql(name))
    assert not problems, problems
