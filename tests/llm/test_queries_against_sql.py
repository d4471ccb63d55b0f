import pytest

from flatworth.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.near_copy_components,
        queries.url_verdicts,
        queries.benchmark_overlap,
        queries.archived_pages,
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(
        query(spark, medium_dir), queries.expected_sql(query.__name__), medium_dir
    )


def test_structure_counts_match_reference_sql(spark, medium_dir):
    counts_df = queries.quality_verdicts(spark, medium_dir).drop(
        "kept", "n_removed_lines", "depleted"
    )
    assert_matches_sql(counts_df, queries.expected_sql("structure_counts"), medium_dir)
