import duckdb
import pytest

from mandicast.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.nearest_neighbours: queries_sql.NEAREST_NEIGHBOURS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert sorted(result_df.collect()) == sorted(expected.fetchall())
