"""Test every query that has an exact result against its reference SQL."""

import math
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from mailtally.queries import get_all_queries, load_reference_sql
from tests.oracle import assert_matches_sql

QUERIES = get_all_queries()
EXACT_QUERIES = [name for name, query in QUERIES.items() if load_reference_sql(query)]
INEXACT_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]
LOOKUP_QUERIES = [
    "extract_archive_year",
    "extraction_reconciliation",
    "resolve_senders",
    "resolve_recipients",
    "area_top_helpers",
    "mail_bursts",
    "stream_overdue_threads",
]


def check(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_reference_sql(QUERIES[name]), data_dir
    )


@pytest.fixture(
    scope="module", params=["small_export", "awkward_export", "empty_export"]
)
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected comparisons on one export concurrently in a shared session and return their futures."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]
    data_dir = request.getfixturevalue(request.param)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in names}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, no_broadcasts, awkward_export, name
):
    check(spark, awkward_export, name)


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_inexact_queries_handle_edge_cases_and_empty_input(
    spark, awkward_export, empty_export, name
):
    edge_case_df = QUERIES[name](spark, awkward_export)
    empty_df = QUERIES[name](spark, empty_export)
    assert not any(
        isinstance(value, float) and math.isnan(value)
        for row in edge_case_df.collect()
        for value in row
    )
    assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes
