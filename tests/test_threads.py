"""Tests for thread analyses at time bucket boundaries, with manually calculated expected results."""

from datetime import timedelta

from mailtally.plans import service, thread_audit
from tests.factories import at, make_enriched_df, make_message, collect_sorted_rows


def test_bursts_are_not_split_at_day_boundaries(spark):
    def make_message_sequence(ticket_id, start, count):
        timestamps = [
            at(start) + timedelta(seconds=120 * step) for step in range(count)
        ]
        return [
            make_message(
                sent_at, ticket_id=ticket_id, sender=f"{sent_at.day}@example.net"
            )
            for sent_at in timestamps
        ]

    rows = make_message_sequence(
        "halves", "2024-01-07 23:50", 10
    ) + make_message_sequence("short", "2024-01-07 23:52", 9)
    rows += make_message_sequence("days", "2024-01-07 23:58", 1442)
    rows += make_message_sequence(
        "broken", "2024-01-07 23:50", 5
    ) + make_message_sequence("broken", "2024-01-08 00:00:01", 5)
    assert collect_sorted_rows(
        thread_audit.mail_bursts(make_enriched_df(spark, rows)),
        "thread_key",
        "messages",
        "senders",
    ) == [
        ("days", 1442, 4),
        ("halves", 10, 2),
    ]


def test_ticket_imputation_breaks_ties_by_later_timestamp_then_smaller_id(spark):
    tickets = [
        ("2024-01-01", "early"),
        ("2024-01-21", None),
        ("2024-02-10", "late b"),
        ("2024-02-10", "late a"),
    ]
    rows = [
        make_message(day, ticket_id=ticket_id, conversation_id="c")
        for day, ticket_id in [*tickets, ("2024-01-20", "NA")]
    ]
    assert collect_sorted_rows(
        thread_audit.impute_ticket_ids(make_enriched_df(spark, rows)),
        "adopted_ticket_id",
        "offset_s",
    ) == [
        ("early", -19 * 86400),
        ("late a", 20 * 86400),
    ]


def test_reply_sent_before_question_does_not_count_as_response(spark):
    rows = [
        make_message("2024-01-08 08:00", ticket_id="1", is_final_reply=True),
        make_message("2024-01-08 09:00", ticket_id="1"),
        make_message("2024-01-22 10:00", ticket_id="1", is_final_reply=True),
        make_message("2024-01-22 10:00", ticket_id="1"),
        make_message("2024-01-22 11:00", ticket_id="1"),
        make_message("2024-02-05 11:00", "Prices", ticket_id="1", archive_year=2025),
    ]
    messages_df = make_enriched_df(spark, rows)
    assert collect_sorted_rows(
        service.compute_first_response_times(messages_df), "archive_year", "wait_s"
    ) == [
        (2024, 10 * 86400 + 3600),
        (2025, None),
    ]
    assert collect_sorted_rows(service.find_unanswered_threads(messages_df)) == [
        ("1", "Prices", 2, at("2024-01-22 11:00"), True)
    ]
    assert collect_sorted_rows(
        service.summarize_reply_waits(messages_df),
        "questions",
        "answered",
        "within_day",
    ) == [(1, 0, 0), (3, 2, 1)]
