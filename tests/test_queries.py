"""Compare each query with its reference SQL, if any, on the supplied, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tablewash.queries import discover_queries
from tests.comparison import assert_matches_sql, get_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# Queries that switch join or row-numbering strategy for hot keys or tables too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "apply_corrections",
    "clean_layoffs",
    "company_layoff_rank",
    "company_name_clusters",
    "donor_pairs",
    "filter_in",
    "find_duplicates",
    "hot_deck_dates",
    "lookalike_companies",
    "lookup_companies",
    "merge_layoffs_history",
    "number_duplicates",
    "repair_countries",
    "sorted_company_list",
    "stream_industry_backfill",
    "stream_retail_deliveries",
]
CASES = [
    *[
        (name, "spark", source)
        for source in ("small_source", "odd_source", "empty_source")
        for name in QUERIES_WITH_SQL
    ],
    *[(name, "large_scale", "odd_source") for name in SIZE_DEPENDENT_QUERIES],
]


def _assert_query_matches_sql(name: str, session, source: str) -> int:
    return assert_matches_sql(
        QUERIES[name](session, source), get_reference_sql(QUERIES[name]), source
    )


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since query planning dominates runtime on small inputs."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == "test_matches_sql"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(
            _assert_query_matches_sql, case[0], *map(request.getfixturevalue, case[1:])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_matches_sql(comparisons, case):
    row_count = comparisons[case].result()
    assert (
        row_count or case[2] != "odd_source"
    ), "the odd rows should give every query something to find"


def test_sql_comparison_detects_missing_duplicate_row(spark, odd_source):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            QUERIES["filter_null"](spark, odd_source).distinct(),
            get_reference_sql(QUERIES["filter_null"]),
            odd_source,
        )
