"""Check that every query with reference SQL returns the same column names, types and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.crosscheck import get_reference_sql
from footfall.plans import steps
from footfall.registry import all_queries
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
# Individual steps are part of the report plans, so the reports cover them when broadcast joins are disabled.
REPORTS = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if query.__module__ != steps.__name__
]


@pytest.fixture(scope="class")
def results(spark, unruly_shop, request):
    """Run the selected queries concurrently, since query planning dominates runtime on such a small dataset."""

    def run_query(name):
        session = spark.newSession()
        session.conf.set(
            "spark.sql.autoBroadcastJoinThreshold", request.cls.broadcast_limit
        )
        return QUERIES_WITH_SQL[name](session, unruly_shop).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


class TestEdgeCaseData:
    broadcast_limit = "10MB"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, results, unruly_shop, name):
        assert (
            assert_matches_sql(
                QUERIES_WITH_SQL[name], results[name].result(), unruly_shop
            )
            > 0
        )


class TestWithoutBroadcastJoins:
    broadcast_limit = "-1"

    @pytest.mark.parametrize("name", REPORTS)
    def test_matches_reference_sql(self, results, unruly_shop, name):
        assert (
            assert_matches_sql(
                QUERIES_WITH_SQL[name], results[name].result(), unruly_shop
            )
            > 0
        )


@pytest.mark.parametrize(
    "name",
    [
        "run_task_queue",
        "erase_closed_accounts",
        "top_categories_by_city",
        "ordered_together_products",
    ],
)
def test_realistic_data_matches_sql_without_broadcast_joins(
    spark, small_shop, without_broadcast, name
):
    query = QUERIES_WITH_SQL[name]
    assert assert_matches_sql(query, query(spark, small_shop), small_shop) > 0
