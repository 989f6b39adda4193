"""Check text queries against their reference SQL, where one exists."""

import duckdb
import pytest

from dustjacket.llm import queries, queries_sql
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.best_inner_products,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_tables}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    result = query(spark, sample_tables).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(collect_rows(result), collect_rows(expected))
