import duckdb
import pytest

from fleetledger.catalog import get_reference_sql
from fleetledger.llm import queries
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.benchmark_overlap, queries.repeated_passages],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_reference_sql(query))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())
