"""Test the report for a small mailbox against manually calculated values."""

from dataclasses import replace

import pytest

from mailtally import EXAMPLE_DESK
from mailtally.plans import handling_times, report
from tests.factories import make_enriched_df, make_message, collect_sorted_rows

# Columns: sent_at, ticket_id, conversation_id, recipients, folder, is_final_reply, is_crm.
MAILBOX = [
    ("2024-01-08 09:00", "T1", "c1", None, "Rates", False, True),
    ("2024-01-09 12:00", "T1", "c1", "a@x", "Rates", True, True),
    ("2024-01-10 15:00", "T1", "c2", "a@x", "Rates", True, True),
    ("2024-02-02 16:00", "REQ-00000002", "c3", None, "Prices", False, False),
    ("2024-02-05 10:00", "REQ-00000002", "c3", "b@x", "Prices", True, False),
    ("2024-02-06 09:00", "T3", "c4", None, r"Direct Replies\Rates", False, True),
    ("2024-02-06 11:00", "T3", "c4", "c@x", r"Direct Replies\Rates", True, True),
    ("2024-03-04 09:00", None, "c5", "d@x", r"Direct Replies\Prices", True, False),
    ("2024-03-05 09:00", "NA", "c6", "d@x", r"Direct Replies\Prices", True, False),
    ("2024-03-11 09:00", None, "c7", None, "Media", False, False),
    ("2024-03-11 12:00", None, "c7", "e@x", "Media", True, False),
    ("2024-03-11 08:00", None, "c8", None, "Media", False, False),
    ("2024-03-13 18:00", None, "c8", None, "Media", False, False),
    ("2024-03-11 08:00", None, "c9", None, "Media", False, False),
    ("2024-03-14 08:00", None, "c9", None, "Media", False, False),
    ("2024-03-15 08:00", None, "c10", None, "Media", False, False),
    ("2024-04-01 09:00", "T4", "c11", None, "Prices", False, True),
    ("2024-05-13 09:00", "T4", "c11", "f@x", "Prices", True, True),
    ("2024-04-02 09:00", "T5", "c12", None, "Additional", True, True),
    ("2024-04-02 14:00", "T5", "c12", "", "Additional", True, True),
    ("2024-04-03 09:00", "T6", "c13", "g@x", "Banks", True, True),
    ("2024-04-04 09:00", "T7", "c14", "h@x", "Spam", True, True),
]
FIELDS = (
    "sent_at",
    "ticket_id",
    "conversation_id",
    "recipients",
    "folder",
    "is_final_reply",
    "is_crm",
)
MESSAGE_LOG = [make_message(**dict(zip(FIELDS, row, strict=True))) for row in MAILBOX]


@pytest.fixture(scope="module")
def messages(spark):
    return make_enriched_df(spark, MESSAGE_LOG)


@pytest.fixture(scope="module")
def years(spark):
    return report.create_years_df(spark, [2024])


@pytest.fixture(scope="module")
def tables(messages, years):
    report_tables = report.build_report(messages, years, EXAMPLE_DESK)
    return {
        name: collect_sorted_rows(df.drop("archive_year"))
        for name, df in report_tables.items()
    }


def test_general_statistics(tables):
    assert tables["general_statistics"] == [
        (1, "emails", "21"),
        (2, "distinct_queries", "7"),
        (3, "crm_queries", "5"),
        (4, "followups", "2"),
        (5, "final_replies", "15"),
        (6, "direct_replies", "3"),
        (7, "direct_pct", "20.0 %"),
        (8, "media_queries", "4"),
        (9, "mean_close_time", "1 days 08 hours"),
    ]


def test_every_media_thread_is_listed(tables):
    assert [
        (thread, formatted_duration)
        for thread, _, formatted_duration in tables["media_durations"]
    ] == [
        ("c10", "0 days 00:00:00"),
        ("c7", "0 days 03:00:00"),
        ("c8", "2 days 10:00:00"),
        ("c9", "3 days 00:00:00"),
    ]


def test_last_histogram_bin_includes_upper_bound(tables):
    assert tables["media_histogram"] == [
        (hours, int(hours in (2, 56))) for hours in range(0, 58, 2)
    ]


def test_workload_keeps_only_areas_with_replies_and_durations(tables):
    assert tables["area_workload"] == [
        ("Additional", 2, 18_000, "0 days 05 hours"),
        ("Prices", 2, 1_371_600, "15 days 2 hours"),
        ("Rates", 2, 194_400, "2 days 06 hours"),
    ]


def test_direct_replies(tables):
    assert tables["direct_by_area"] == [("Prices", 2), ("Rates", 1)]
    assert tables["direct_by_month"] == [(2, 1), (3, 2)]


def test_pivot_returns_null_for_empty_months(tables):
    assert [row[:7] for row in tables["area_month_pivot"]] == [
        ("Additional", None, None, None, 2, None, None),
        ("Banks", None, None, None, 1, None, None),
        ("Media", None, None, 1, None, None, None),
        ("Prices", None, 1, 2, None, 1, None),
        ("Rates", 2, 1, None, None, None, None),
    ]


def test_media_summary(messages, years):
    [summary] = collect_sorted_rows(
        handling_times.summarize_media_durations(messages, years, EXAMPLE_DESK)
    )
    assert summary == pytest.approx(
        (2024, 159_600, 131_305, 10_800, 109_800, 208_800, 234_000, 259_200), abs=0.5
    )


def test_mean_close_time_excludes_threads_at_duration_cap(messages, years):
    def count_included_threads(cap_days):
        return (
            report.mean_close_time(
                messages, years, replace(EXAMPLE_DESK, close_cap_days=cap_days)
            )
            .first()
            .threads
        )

    assert (count_included_threads(30), count_included_threads(31)) == (3, 4)


def test_empty_year_has_zero_counts_and_null_averages(spark, years):
    tables = report.build_report(make_enriched_df(spark, []), years, EXAMPLE_DESK)
    values = [
        value
        for _, value in collect_sorted_rows(
            tables["general_statistics"], "position", "value"
        )
    ]
    assert values == ["0"] * 6 + [None, "0", None]
    assert collect_sorted_rows(tables["media_histogram"], "queries") == [(0,)] * 29
