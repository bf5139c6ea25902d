"""Compare queries against their reference SQL, run in DuckDB."""

import duckdb
import pytest

from apptally.llm import queries, query_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_neighbours, query_sql.EMBEDDING_NEIGHBOURS_SQL),
        (queries.near_duplicate_components, query_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.repeated_span_removal, query_sql.REPEATED_SPAN_REMOVAL_SQL),
    ],
    ids=["embedding_neighbours", "near_duplicate_components", "repeated_span_removal"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in "documents", "embeddings":
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, str(data_dir)).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(expected) > 0
    assert_same_rows(actual, expected)
