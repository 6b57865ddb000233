"""Validate each catalog query against its reference SQL on realistic, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.plans import catalog
from tests.compare import assert_matches_sql, get_physical_plan, collect_rows

QUERIES = catalog.get_queries()
MARKETS = ("sample", "awkward", "empty")
ORDERED_QUERIES = {
    "ticker_stats",
    "ticker_stats_rounded",
    "ticker_stats_intraday",
    "ticker_stats_adjusted",
    "ticker_stats_continued",
    "sort_by_change",
    "top_movers",
    "first_groups",
    "ticker_report_job",
}


def check(spark, name, market, data_dir):
    result = QUERIES[name](spark, data_dir)
    sql = catalog.get_query_sql(QUERIES[name])
    if sql:
        assert_matches_sql(result, data_dir, sql, ordered=name in ORDERED_QUERIES)
    else:
        assert bool(collect_rows(result)) == (market != "empty")
    return result


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since each query uses only about one core on data this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["market"]): pool.submit(
            check,
            spark,
            **case,
            data_dir=request.getfixturevalue(f"{case['market']}_dir"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("market", MARKETS)
def test_query(outcomes, name, market):
    result = outcomes[name, market].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result),
    )


def test_every_query_has_description():
    assert all(
        catalog.get_query_description(query).endswith(".") for query in QUERIES.values()
    )
