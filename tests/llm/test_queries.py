import pytest

from loanloom.llm import queries, statements
from loanloom.llm.__main__ import main
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
    queries.contamination_report: statements.CONTAMINATION_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), SQL_BY_QUERY[query], medium_dir)


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["document_fingerprints", small_dir, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.columns == ["doc_id", "hashes", "positions"]
    assert output_df.count() == queries.read_documents(spark, small_dir).count()
