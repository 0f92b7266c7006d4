import pytest

from kerbline.llm import queries, queries_sql
from tests.llm.corpora import run_sql
from tests.support import assert_same_rows, run_ahead

SQL_BY_QUERY = {
    queries.quality_verdicts: queries_sql.TEXT_STATISTICS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.license_labels: queries_sql.BASE_LICENSE_POSITIONS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.url_verdicts: queries_sql.MATCHING_URL_RULES,
}


@pytest.fixture(scope="module", params=["data_dir", "corpus_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, folder):
    with run_ahead(spark, folder, list(SQL_BY_QUERY)) as get_result:
        yield get_result


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, folder, query):
    result = result_of(query)
    expected = run_sql(SQL_BY_QUERY[query], folder)
    assert_same_rows(result.select(range(expected.num_columns)), expected)
