"""Every query with a SQL statement returns the rows that statement returns.

The statements are computed by DuckDB over the same raw exports; the Spark plans
share no code with them. Two samples: the smallest regular one, and the odd one
with nulls, repeated rows and repeated keys.
"""

import pytest

from compare import diff_rows, duckdb_over
from staffwise import jobs
from staffwise.plans.sql import statements

SQL = statements()
SAMPLES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sample, name):
    folder, con = sample
    expected = con.execute(SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert diff_rows(got, expected) == []
