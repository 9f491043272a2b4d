"""Tests that sketch estimates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from mailtally import EXAMPLE_DESK
from mailtally.plans import handling_times, people, thread_audit, threads, volumes
from mailtally.queries import inputs
from mailtally.queries.volumes import approx_distinct_queries
from tests.factories import make_enriched_df, make_message, collect_sorted_rows


@pytest.fixture(params=["large_export", "awkward_export"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def messages(spark, export):
    return inputs.messages(spark, export, EXAMPLE_DESK)


def test_approx_distinct_counts_are_within_tolerance_at_each_rollup_level(
    spark, export, messages
):
    rows_by_group = defaultdict(list)
    for year, area, month, *values in collect_sorted_rows(
        messages, "archive_year", "area", "month", "thread_key", "sender"
    ):
        for group in (
            ("month", year, area, month),
            ("area", year, area, None),
            ("year", year, None, None),
        ):
            rows_by_group[group].append(values)

    estimates = {
        row[:4]: row[4:] for row in approx_distinct_queries(spark, export).collect()
    }
    assert estimates.keys() == rows_by_group.keys()
    for group, rows in rows_by_group.items():
        exact_counts = [len(set(column) - {None}) for column in zip(*rows, strict=True)]
        assert list(estimates[group]) == pytest.approx(exact_counts, rel=0.03), group


def test_sketches_count_empty_strings_but_not_nulls(spark):
    sketches_df = volumes.build_hll_sketches(
        make_enriched_df(spark, [make_message("2024-01-08 09:00", sender="")])
    )
    assert (
        collect_sorted_rows(
            volumes.estimate_distinct_counts(sketches_df), "threads", "senders"
        )
        == [(0, 1)] * 3
    )


def test_approx_quantiles_are_within_rank_error_bound(messages):
    durations = defaultdict(list)
    for year, seconds in collect_sorted_rows(
        threads.compute_closing_spans(messages).filter("duration_s > 0"),
        "archive_year",
        "duration_s",
    ):
        durations[year].append(seconds)

    estimates = collect_sorted_rows(
        handling_times.approx_close_time_quantiles(messages, accuracy=200)
    )
    assert [row[:2] for row in estimates] == [
        (year, len(sample)) for year, sample in durations.items()
    ]
    for year, size, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            ranks = range(
                bisect_left(durations[year], value) + 1,
                bisect_right(durations[year], value) + 1,
            )
            assert min(abs(rank - quantile * size) for rank in ranks) <= size / 200 + 1


def test_frequent_senders_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = (
        "CASE WHEN id % 3 = 1 THEN 'HOT@x' WHEN id % 3000 IN (0, 3, 6) THEN 'edge@x' WHEN id % 3000 = 9 THEN 'rare@x'"
        " ELSE id || '@x' END AS sender_address"
    )
    external_df = spark.range(300_000, numPartitions=4).selectExpr(
        "43 AS item_class", sender_expr
    )
    internal_df = spark.range(5000).selectExpr("43", "'bo@Example.org'")
    sender_counts = dict(
        people.find_frequent_senders(
            external_df.union(internal_df), EXAMPLE_DESK
        ).collect()
    )
    assert sender_counts == pytest.approx({"hot@x": 100_000, "edge@x": 300}, abs=75)


def test_audit_sample_is_uniform_and_deterministic(messages):
    populations = defaultdict(list)
    final_replies_df = threads.filter_threaded(messages).filter("is_final_reply")
    for year, area, thread in sorted(
        set(collect_sorted_rows(final_replies_df, *threads.AREA_THREAD_KEYS))
    ):
        populations[year, area].append(thread)

    sample = collect_sorted_rows(thread_audit.audit_sample(messages))
    assert Counter(row[:2] for row in set(sample)) == {
        stratum: min(5, len(thread_keys))
        for stratum, thread_keys in populations.items()
    }
    assert all(size == len(populations[year, area]) for year, area, _, size in sample)
    relative_ranks = [
        (populations[year, area].index(thread) + 0.5) / size
        for year, area, thread, size in sample
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1 / math.sqrt(
        len(relative_ranks)
    )

    assert (
        collect_sorted_rows(
            thread_audit.audit_sample(messages.union(messages).repartition(5))
        )
        == sample
    )
    assert collect_sorted_rows(thread_audit.audit_sample(messages, seed=1)) != sample
