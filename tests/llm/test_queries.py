"""Compare corpus queries with their SQL equivalents in DuckDB."""

from collections import Counter

import duckdb
import pytest

from aislewise.llm import queries
from tests.llm.support import to_multiset


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "document_duplicates", "repeated_line_removal"]
)
def test_query_matches_reference_sql(spark, folder, name):
    result_df = getattr(queries, name)(spark, folder)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == Counter(expected.fetchall())
