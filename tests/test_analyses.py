"""Tests for the analysis queries on small mailboxes with ties, nulls and boundary values, using hand-computed results.

8 January 2024 is a Monday.
"""

from datetime import date

import pytest

from mailtally.functions.clock import DAY, HOUR
from mailtally.queries import get_all_queries
from tests.factories import (
    ARCHIVE_ROOT,
    at,
    make_csv_text,
    folders,
    item,
    make_message,
    collect_sorted_rows,
    write_export,
)

MONDAY = "2024-01-08 09:00"


@pytest.fixture
def result(spark, tmp_path):
    def run_query(
        query_name: str, log: list[dict] = (), **tables: list[dict]
    ) -> list[tuple]:
        return collect_sorted_rows(
            get_all_queries()[query_name](
                spark, write_export(tmp_path, message_log=list(log), **tables)
            )
        )

    return run_query


def thread(
    ticket_id: str, *timestamps: str, folder: str = "Rates", **fields: object
) -> list[dict]:
    return [
        make_message(sent_at, folder, ticket_id=ticket_id, **fields)
        for sent_at in timestamps
    ]


def make_reply(folder: str = "Rates", sent_at: str = MONDAY, **fields: object) -> dict:
    return make_message(sent_at, folder, is_final_reply=True, **fields)


def make_address_entry(address: str, smtp: str, kind: str = "user") -> dict:
    return {"address": address, "kind": kind, "smtp": smtp}


def test_folder_inventory_counts_unlisted_subfolders_but_not_siblings_with_same_prefix(
    result,
):
    items = [
        item(1, folder_path="A"),
        item(
            2, folder_path=r"A\unlisted\deep", item_class=46, filed_at=at("2024-03-01")
        ),
        item(3, folder_path="A old"),
    ]
    assert result(
        "folder_inventory",
        raw_messages=items,
        mail_folders=folders("A", r"A\B\C", "A old"),
    ) == [
        ("A", 1, 1, 2, 1, at("2024-03-01")),
        ("A old", 0, 1, 1, 1, at("2024-01-08 10:00")),
        (r"A\B\C", 0, 0, 0, 0, None),
    ]


def test_address_book_gaps_count_an_item_once_per_address(result):
    items = [
        item(
            1,
            sender_address="/EMPTY",
            recipient_addresses=["/empty", "/empty", "/fine", None],
        ),
        item(
            2,
            sender_address="/gone",
            recipient_addresses=["/gone", "/empty"],
            sent_on=None,
        ),
        item(3, sender_address="/meeting", item_class=53),
    ]
    address_book = [
        make_address_entry("/empty", "", "list"),
        make_address_entry("/fine", "fine@example.org"),
    ]
    assert result(
        "address_book_gaps", raw_messages=items, address_book=address_book
    ) == [
        ("/EMPTY", "case_mismatch", 1, 0, at(MONDAY)),
        ("/empty", "empty_smtp", 0, 2, at(MONDAY)),
        ("/gone", "no_entry", 1, 1, None),
    ]


def test_duplicate_filings_distinguish_null_from_empty_and_compare_microseconds(result):
    items = [
        item(1, "b", body=None, filed_at=at("2024-02-01")),
        item(2, "Z", body=None),
        item(3, "b", body=None),
        item(4, body=""),
        item(5, body=None, sent_on=at("2024-01-08 09:00:00.000001")),
        item(6, sent_on=None),
        item(7, sent_on=None),
    ]
    assert result("duplicate_filings", raw_messages=items) == [
        (2, 3, [rf"{ARCHIVE_ROOT}\Z", rf"{ARCHIVE_ROOT}\b"])
    ]


def test_validation_counts_failures_per_check(result):
    null_fields = dict.fromkeys(
        ["sent_on", "subject", "body", "sender_address", "to_text", "conversation_id"]
    )
    items = [
        item(
            1,
            folder_path=r"\\box\A",
            subject="",
            body=None,
            sent_on=at("2024-01-08 10:00"),
        ),
        item(2, recipient_addresses=[None, None], **null_fields),
        item(
            3,
            recipient_addresses=[],
            conversation_id="N/A",
            sent_on=at("2024-01-08 10:00:01"),
        ),
    ]
    address_book = [
        make_address_entry("/a", "", "User"),
        make_address_entry("/b", "", "list"),
    ]
    mail_folders = folders(r"\\box", r"\\box\A", r"\\box\B\C", "x")
    assert result(
        "validate_mailbox_export",
        raw_messages=items,
        address_book=address_book,
        mail_folders=mail_folders,
    ) == [
        ("empty_smtp", 2, 2),
        ("missing_conversation", 3, 2),
        ("no_recipients", 3, 1),
        ("null_body", 3, 2),
        ("null_recipient", 3, 1),
        ("null_sender_address", 3, 1),
        ("null_sent_on", 3, 1),
        ("null_subject", 3, 1),
        ("null_to_text", 3, 1),
        ("orphan_folder", 4, 1),
        ("sent_after_filed", 3, 1),
        ("unknown_kind", 2, 1),
        ("unlisted_folder", 3, 2),
    ]


def test_rejected_csv_records_report_first_rejection_reason_per_record(result):
    # Synthetic records, deliberately malformed.
    valid_record = ["2018/01/08 09:00:00", *"abcdefgh", *["True"] * 4, "12"]
    records = [
        valid_record,
        valid_record[1:],
        [*valid_record, ""],
        ["2018/02/30 09:00:00", *valid_record[1:-1], "1"],
        [*valid_record[:-1], "1"],
    ]
    exports = [
        {
            "file_name": "bad.csv",
            "archive_year": 2018,
            "content": make_csv_text(records),
        },
        {
            "file_name": "good.csv",
            "archive_year": 2017,
            "content": make_csv_text([valid_record]),
        },
    ]
    assert result("rejected_csv_records", csv_exports=exports) == [
        (2018, "bad.csv", "bad_month", 1),
        (2018, "bad.csv", "bad_time", 1),
        (2018, "bad.csv", "field_count", 2),
    ]


def test_headline_counts_include_spam_only_years_and_merge_equal_thread_keys(result):
    log = [
        make_message(MONDAY, "Media", ticket_id="7"),
        make_reply("Media", conversation_id="7"),
    ]
    log += [make_reply("Spam", archive_year=2023)]
    assert result("headline_counts", log) == [
        (2023, 0, 0, 0, 0, 0, 0, None, 0),
        (2024, 2, 2, 0, 0, 2, 0, 0.0, 1),
    ]


def test_final_by_area_merges_equal_names_and_counts_direct_media_twice(result):
    log = [
        make_reply(),
        make_reply(),
        make_reply(r"Media\Direct Replies\Rates"),
        make_reply("rates"),
    ]
    log += [make_reply(r"spam\Rates"), make_message(MONDAY)]
    assert result("final_by_area", log) == [
        (2024, "Rates", 3, 2, 1, 1),
        (2024, "rates", 1, 1, 0, 0),
    ]


def test_mean_time_by_area_rounds_down_and_excludes_durations_at_the_cap(result):
    log = thread("1s", MONDAY, "2024-01-08 09:00:01") + thread(
        "2s", MONDAY, "2024-01-08 09:00:02"
    )
    log += thread("instant", MONDAY) + thread("40 weekdays", MONDAY, "2024-03-04 09:00")
    log += thread("direct", MONDAY, "2024-01-09 09:00", folder=r"Direct Replies\Rates")
    assert result("mean_time_by_area", log) == [(2024, "Rates", 2, 1)]


def test_each_duration_band_has_its_own_scope_and_cap(result):
    log = thread("15 weekdays", MONDAY, "2024-01-29 09:00", folder="Media")
    log += thread("30 weekdays", MONDAY, "2024-02-19 09:00")
    log += thread("two areas", MONDAY) + thread(
        "two areas", "2024-01-08 10:00", folder="Prices"
    )
    assert result("duration_band_losses", log) == [
        (2024, "area", 2, 2, 0),
        (2024, "media", 0, 0, 1),
        (2024, "overall", 0, 1, 1),
    ]


def test_weekend_rule_can_overestimate_and_underestimate(result):
    # Adjusted vs actual weekday hours: 42 vs 18 and 24 vs 24 from Friday 16:00; 0.5 vs 23.5 from Sunday 23:00.
    log = thread("a", "2024-01-12 16:00", "2024-01-15 10:00") + thread(
        "b", "2024-01-12 16:00", "2024-01-15 16:00"
    )
    log += thread("c", "2024-01-14 23:00", "2024-01-15 23:30")
    assert result("weekend_rule_gap", log) == [
        (2024, 5, 2, 1, 0, 66 * HOUR, 42 * HOUR),
        (2024, 7, 1, 0, 1, 0.5 * HOUR, 23.5 * HOUR),
    ]


def test_followups_group_missing_tickets_and_match_recipients_exactly(result):
    log = [
        make_reply(recipients="a@x", ticket_id="NA"),
        make_reply(sent_at="2024-02-01", recipients="a@x"),
    ]
    log += [
        make_reply(recipients="A@x"),
        make_reply(recipients="a@x", ticket_id="1"),
        *[make_reply(recipients="n/a")] * 2,
    ]
    assert result("followup_groups", log) == [
        (2024, "a@x", None, 1, at(MONDAY), at("2024-02-01"))
    ]


def test_year_spill_counts_threads_as_shared_only_across_archives(result):
    log = thread("shared", "2023-12-31 23:59:59", archive_year=2023) + thread(
        "shared", "2024-01-01"
    )
    log += [*thread("own", "2023-12-30", "2024-01-02"), make_reply()]
    assert result("archive_year_spill", log) == [
        (2023, 2023, 1, 0, 1, 1),
        (2024, 2023, 1, 0, 1, 0),
        (2024, 2024, 3, 1, 2, 1),
    ]


def test_cases_are_linked_transitively_across_years(result):
    log = thread("1", MONDAY, conversation_id="b") + thread(
        "2", MONDAY, MONDAY, conversation_id="b"
    )
    log += thread("2", "2023-05-01", conversation_id="a", archive_year=2023)
    log += [*thread("a", MONDAY, conversation_id="NA"), make_message(MONDAY)]
    assert result("linked_cases", log) == [
        ("C:a", 2, 2, 4, at("2023-05-01"), at(MONDAY)),
        ("T:a", 1, 0, 1, at(MONDAY), at(MONDAY)),
    ]


def test_slowest_threads_break_ties_by_key_and_keep_top_ten(result):
    log = [
        row for key in "kjihgfedcbZ" for row in thread(key, MONDAY, "2024-01-08 10:00")
    ]
    log += thread("slow", MONDAY, "2024-04-01 09:00") + thread(
        "instant", MONDAY, folder="Prices"
    )
    tied_rows = [
        (2024, "Rates", rank, key, HOUR) for rank, key in enumerate("Zbcdefghi", 2)
    ]
    assert result("slowest_threads", log) == [
        (2024, "Rates", 1, "slow", 60 * DAY),
        *tied_rows,
    ]


def test_backlog_includes_days_without_activity(result):
    log = thread("long", MONDAY, "2024-01-11 00:00") + thread(
        "short", "2024-01-10 23:59:59"
    )
    assert [row[1:] for row in result("daily_backlog", log)] == [
        (date(2024, 1, 8), 1, 0, 1),
        (date(2024, 1, 9), 0, 0, 1),
        (date(2024, 1, 10), 1, 1, 1),
        (date(2024, 1, 11), 0, 1, 0),
    ]


def test_handoffs_break_timestamp_ties_by_area(result):
    log = thread("1", MONDAY, MONDAY, "2024-01-22 09:00", folder="A")
    log += thread("1", MONDAY, "2024-01-22 09:01", folder="B")
    assert result("area_handoffs", log) == [
        (2024, "A", "B", 2, 1, 30.0),
        (2024, "B", "A", 1, 1, 14.0 * DAY),
    ]


def test_rollup_counts_distinct_threads_at_each_level(result):
    log = [
        *thread("1", MONDAY, "2024-02-01", folder="A"),
        make_reply(r"Direct Replies\B", ticket_id="1"),
        make_reply("B"),
    ]
    assert result("reply_rollup", log) == [
        ("area", 2024, "A", None, 2, 1, 0, 0),
        ("area", 2024, "B", None, 2, 1, 2, 1),
        ("month", 2024, "A", 1, 1, 1, 0, 0),
        ("month", 2024, "A", 2, 1, 1, 0, 0),
        ("month", 2024, "B", 1, 2, 1, 2, 1),
        ("total", None, None, None, 4, 1, 2, 1),
        ("year", 2024, None, None, 4, 1, 2, 1),
    ]


def test_year_over_year_distinguishes_missing_year_from_zero_replies(result):
    year_area_pairs = [
        (2021, "A"),
        (2023, "A"),
        (2024, "A"),
        (2024, "A"),
        (2024, "B"),
        (2024, "B"),
    ]
    assert result(
        "area_year_over_year",
        [make_reply(area, archive_year=year) for year, area in year_area_pairs],
    ) == [
        (2021, "A", 1, 1.0, 1, None, None),
        (2021, "B", 0, 0.0, 2, None, None),
        (2023, "A", 1, 1.0, 1, None, None),
        (2023, "B", 0, 0.0, 2, None, None),
        (2024, "A", 2, 0.5, 1, 1, 1.0),
        (2024, "B", 2, 0.5, 1, 0, None),
    ]


def test_crm_flag_sets_channel_only_with_a_ticket_id(result):
    log = [
        *thread("1", MONDAY),
        make_reply(sent_at="2024-02-01", ticket_id="1", is_crm=True),
        *thread("2", MONDAY),
    ]
    log += [
        make_message(MONDAY, conversation_id=key, ticket_id="", is_crm=True)
        for key in "ab"
    ]
    assert [row[1:] for row in result("ticket_channel_mix", log)] == [
        (1, "crm", 1, 1, 0.25),
        (1, "none", 2, 0, 0.5),
        (1, "request", 1, 0, 0.25),
    ]


def test_hourly_load_preserves_hour_in_dst_gap(result):
    sunday = "2024-03-31 02:30"
    log = [
        make_reply(sent_at=sunday),
        *(
            make_message(sunday, sender=sender)
            for sender in ("a@x", "b@EXAMPLE.org", None)
        ),
    ]
    hourly_load = result("weekday_hour_load", log)
    assert len(hourly_load) == 168 and [row for row in hourly_load if any(row[2:])] == [
        (7, 2, 4, 1, 1)
    ]


def test_spike_must_exceed_four_times_the_trailing_28_day_mean(result):
    daily_counts = {"2024-01-01": 35, "2024-01-29": 5, "2024-01-30": 5, "2024-06-01": 4}
    log = [
        make_message(day) for day, count in daily_counts.items() for _ in range(count)
    ]
    assert result("area_volume_spikes", log) == [
        ("Rates", date(2024, 1, 1), 35, 0, None),
        ("Rates", date(2024, 1, 30), 5, 5, pytest.approx(28)),
    ]


def test_domains_ignore_case_and_split_on_the_last_at_sign(result):
    senders = [
        ("ann@X.net", "a"),
        ("ANN@x.net", "Media"),
        ("b@c@x.net", "Z"),
        ("cy@example.org", "Z"),
    ]
    log = [make_message(MONDAY, folder, sender=sender) for sender, folder in senders]
    assert result("requester_domains", log) == [(2024, "x.net", 3, 1, 2, "Media")]


def test_retention_counts_calendar_months(result):
    requests = [
        ("2023-12-31", "a@x"),
        ("2024-01-01", "A@x"),
        ("2024-01-02", "a@x"),
        ("2023-12-01", "b@x"),
    ]
    log = [
        make_message(day, sender=sender)
        for day, sender in [*requests, ("2024-03-31", "b@x")]
    ]
    assert result("requester_retention", log) == [
        (date(2023, 12, 1), *metrics)
        for metrics in [(0, 2, 1.0), (1, 1, 0.5), (3, 1, 0.5)]
    ]


def test_top_helpers_are_counted_once_per_item_and_limited_to_five(result):
    address_book = [
        make_address_entry(f"/{name}", f"{name}@example.org")
        for name in [*"abcdef", "desk"]
    ]
    address_book += [
        make_address_entry("/f2", "f@example.org"),
        make_address_entry("/all", "all@example.org", "list"),
        make_address_entry("/blank", ""),
    ]
    items = [
        item(
            1,
            "A%2FB",
            subject="FW: Input needed: x",
            recipient_addresses=[row["address"] for row in address_book],
        ),
        item(2, "A%2FB", subject="Input needed: y", recipient_addresses=["/f"]),
        item(3, "A%2FB", subject="input needed: z", recipient_addresses=["/e"]),
    ]
    expected = [
        ("A|B", rank, f"{name}@example.org", 1 + (name == "f"))
        for rank, name in enumerate("fabcd", 1)
    ]
    assert (
        result("area_top_helpers", raw_messages=items, address_book=address_book)
        == expected
    )
