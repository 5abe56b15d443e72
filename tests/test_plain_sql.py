"""Check that each query with a plain SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.model import queries as model
from tillhouse.plain_sql import list_sql_names, load_sql
from tillhouse.queries import all_queries

QUERIES = {
    name: query for name, query in all_queries().items() if name in list_sql_names()
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_feed):
    """Return a future for each selected query. Results are small, so queries run concurrently."""
    cases = (getattr(item, "callspec", None) for item in request.session.items)
    query_names = [
        case.params["query"] for case in cases if case and "query" in case.params
    ]

    def run_query(name: str):
        return QUERIES[name](spark, awkward_feed).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in query_names
            if name in QUERIES
        }


@pytest.mark.parametrize(
    "name",
    [
        "scd2_from_changes",
        "asof_price_audit",
        "pareto_products",
        "top_sellers_volume_vs_revenue",
        "segment_migration_uplift",
        "dq_sequential_values",
        "dq_mutually_exclusive_ranges",
    ],
)
def test_query_matches_sql_when_skewed_groups_are_sliced(
    name, spark, awkward_feed, slicing
):
    assert_matches_sql(QUERIES[name](spark, awkward_feed), awkward_feed, load_sql(name))
