"""Every query that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables."""

from __future__ import annotations

import pytest

from spreadledger import catalog, reference_sql
from tests.compare import diff, duckdb_rows, spark_rows

# Catalog functions whose name differs from the query they answer.
_FUNCTION = {"scan_partitions": "stored_fact_days"}

SQL = reference_sql.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf_dir, name):
    query = getattr(catalog, _FUNCTION.get(name, name))
    got = spark_rows(query(spark, sf_dir))
    want = duckdb_rows(SQL[name], sf_dir)
    assert got == want, diff(got, want)
