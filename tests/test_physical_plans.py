"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from mailtally import EXAMPLE_DESK
from mailtally.queries import get_all_queries, inputs

ANALYSIS_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__.rpartition(".")[2]
    in ("report", "threads", "service", "volumes", "people")
    and "report" not in name
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analyses_avoid_python_udfs_and_cross_joins_and_prune_body_column(
    spark, small_export, plan_of, name
):
    plan = plan_of(ANALYSIS_QUERIES[name](spark, small_export))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"ReadSchema: .*\bbody:", plan)


def test_extraction_avoids_shuffle_and_pushes_down_filters(
    spark, small_export, plan_of
):
    extractor = inputs.create_extractor(spark, small_export, EXAMPLE_DESK)
    plan = plan_of(extractor.extract_year(inputs.items(spark, small_export), 2024))
    assert ") Exchange" not in plan
    assert re.search(
        r"PushedFilters: .*EqualTo\(item_class,43\).*StringStartsWith\(folder_path",
        plan,
    )


def test_lookup_tables_above_threshold_are_not_broadcast(
    spark, no_broadcasts, small_export, plan_of
):
    resolved_df = inputs.address_book(spark, small_export, EXAMPLE_DESK).with_parties(
        inputs.items(spark, small_export)
    )
    plan = plan_of(resolved_df)
    assert "Broadcast" not in plan
    assert re.search(r"\) Exchange\nInput .*message_id", plan)


def test_duplicate_detection_does_not_shuffle_body_column(spark, small_export, plan_of):
    plan = plan_of(get_all_queries()["duplicate_filings"](spark, small_export))
    [shuffled_columns] = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert "body" not in shuffled_columns


def test_workload_uses_single_scan_and_no_join(spark, small_export, plan_of):
    plan = plan_of(ANALYSIS_QUERIES["area_workload"](spark, small_export))
    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("general_statistics", 2),
        ("headline_counts", 1),
        ("mean_close_time", 1),
        ("duration_band_losses", 1),
    ],
)
def test_metrics_limit_scans_and_avoid_expand_for_distinct_counts(
    spark, small_export, plan_of, name, scans
):
    plan = plan_of(ANALYSIS_QUERIES[name](spark, small_export))
    assert plan.count("ReadSchema") == scans
    assert "Expand" not in plan and not re.search(
        r"\) Exchange\nInput .*\brecipients#", plan
    )


@pytest.mark.parametrize(
    "name", ["slowest_threads", "audit_sample", "area_top_helpers"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, small_export, plan_of, name):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial",
        plan_of(ANALYSIS_QUERIES[name](spark, small_export)),
    )
