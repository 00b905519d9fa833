import pytest

from shopmill.llm import expected_sql, queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, expected_sql.NEAREST_EMBEDDINGS),
        (queries.repeated_passages, expected_sql.REPEATED_PASSAGES),
        (queries.near_duplicate_groups, expected_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["search", "passages", "groups"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
