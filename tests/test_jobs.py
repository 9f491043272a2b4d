"""Tests for batch job outputs, including rerun and resume behaviour."""

import csv
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailtally import EXAMPLE_DESK
from mailtally.errors import InvalidInput
from mailtally.jobs import extraction, loading, reporting
from mailtally.jobs.maintenance import ItemStore, MessageStore, TicketRegister
from mailtally.plans import report
from mailtally.plans.folders import select_tree
from mailtally.queries import inputs, maintenance, load_reference_sql
from mailtally.sources import message_csv
from mailtally.sources.files import Location
from mailtally.sources.tables import read_table
from tests.factories import (
    ARCHIVE_ROOT,
    make_change,
    folders,
    frame,
    item,
    make_message,
    collect_sorted_rows,
    write_export,
)
from tests.oracle import assert_matches_sql

FOLDER_TREE = folders(ARCHIVE_ROOT, rf"{ARCHIVE_ROOT}\Rates")


@pytest.mark.parametrize(
    ("root", "excluded", "selected"),
    [
        ("R", [], [r"R\A", r"R\A\X", r"R\B", r"R\B\X", r"R\B\X\Y%2FZ"]),
        ("R", ["X"], [r"R\A", r"R\B"]),
        ("R", ["a", "R", "B"], [r"R\A", r"R\A\X"]),
        ("R", ["A", "B"], ["R"]),
        (r"R\B", ["Y/Z"], [r"R\B\X"]),
        ("Unlisted", [], []),
    ],
)
def test_folder_selection(spark, root, excluded, selected):
    tree = folders(
        "R",
        r"R\A",
        r"R\A\X",
        r"R\B",
        r"R\B\X",
        r"R\B\X\Y%2FZ",
        "R2",
        r"R2\A",
        r"Unlisted\A",
    )
    result_df = select_tree(frame(spark, "mail_folders", tree), root, excluded)
    assert [path for path, _ in collect_sorted_rows(result_df)] == selected


def test_extraction_quarantines_malformed_items_and_rerun_overwrites_year(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    items = [
        item(1, body='"Hi"'),
        item(2, subject="RE: (#1)"),
        item(3, body=None),
        item(4, item_class=46),
    ]
    source = write_export(
        tmp_path / "first", raw_messages=items, mail_folders=FOLDER_TREE
    )
    loaded = extraction.extract_year(spark, source, output, 2024, EXAMPLE_DESK)
    assert collect_sorted_rows(loaded.accepted, "message_id", "body") == [(1, "Hi")]
    assert collect_sorted_rows(
        loaded.rejected, "message_id", "archive_year", "reason", "subject"
    ) == [
        (2, 2024, "bad_ticket", "RE: (#1)"),
        (3, 2024, "no_body", "Question"),
    ]
    assert collect_sorted_rows(
        message_csv.read_fields(spark, f"{output}/messages_csv"), "ticket_id", "body"
    ) == [("NA", "Hi")]

    extraction.extract_year(
        spark,
        write_export(tmp_path / "second", mail_folders=FOLDER_TREE),
        output,
        2024,
        EXAMPLE_DESK,
    )
    assert [df.count() for df in extraction.read_extracted(spark, output)] == [0, 0]
    [csv_file] = Path(output, "messages_csv", "archive_year=2024").glob("*.csv")
    assert csv_file.read_text().splitlines() == [",".join(message_csv.HEADERS.values())]


def test_screening_stores_malformed_items_unchanged(spark, tmp_path):
    items = [
        item(1),
        item(2, subject="Undeliverable: (#"),
        item(3, to_text=None, body='"Hi"'),
    ]
    source = write_export(tmp_path / "in", raw_messages=items)
    screened = extraction.screen(spark, source, str(tmp_path / "out"), EXAMPLE_DESK)
    assert collect_sorted_rows(screened.accepted) == [(1, "kept"), (2, "bounce")]
    assert [row.asDict() for row in screened.rejected.collect()] == [
        items[2] | {"reason": "no_to_text"}
    ]


def test_extraction_uses_custom_desk_config(spark, tmp_path):
    desk = replace(
        EXAMPLE_DESK,
        inbox="Box",
        archive_prefix="Y",
        desk_marker="ann@",
        excluded_folders=("Old",),
    )
    paths = [r"Box\Y2024\Rates", r"Box\Y2024\Old"]
    items = [
        item(message_id, folder_path=path) for message_id, path in enumerate(paths)
    ]
    source = write_export(
        tmp_path / "in", raw_messages=items, mail_folders=folders(r"Box\Y2024", *paths)
    )
    loaded = extraction.extract_year(
        spark, source, str(tmp_path / "out"), 2024, desk, csv=False
    )
    assert collect_sorted_rows(loaded.accepted, "message_id", "is_final_reply") == [
        (0, True)
    ]
    reconciliation_df = inputs.create_extractor(spark, source, desk).reconcile(
        inputs.items(spark, source)
    )
    assert collect_sorted_rows(reconciliation_df, "fate") == [
        ("excluded_folder",),
        ("reported",),
    ]


def test_extract_tree_appends_without_modifying_existing_files(spark, tmp_path):
    source = write_export(
        tmp_path / "in",
        raw_messages=[item(1), item(2, sent_on=None)],
        mail_folders=FOLDER_TREE,
    )
    target = tmp_path / "mail"
    extraction.extract_tree(spark, source, str(target), ARCHIVE_ROOT, [], EXAMPLE_DESK)
    existing_files = {path: path.read_bytes() for path in target.glob("*.csv")}
    extraction.extract_tree(spark, source, str(target), ARCHIVE_ROOT, [], EXAMPLE_DESK)

    assert existing_files and all(
        path.read_bytes() == content for path, content in existing_files.items()
    )
    assert (
        collect_sorted_rows(
            message_csv.read_fields(spark, str(target), by_year=False), "body"
        )
        == [("Hello",)] * 2
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{target}_rejects"), "reason")
        == [("no_sent_on",)] * 2
    )


def test_extract_tree_leaves_no_partial_output_on_failure(spark, tmp_path, monkeypatch):
    source = write_export(
        tmp_path / "in",
        raw_messages=[item(1), item(2, sent_on=None)],
        mail_folders=FOLDER_TREE,
    )

    def failing_append_csv(messages, path):
        assert not any(
            "raw_messages" in file for file in messages.inputFiles()
        ), "the items would be read again"
        raise OSError("made-up failure")

    monkeypatch.setattr(extraction, "append_csv", failing_append_csv)
    with pytest.raises(OSError, match="made-up failure"):
        extraction.extract_tree(
            spark, source, str(tmp_path / "mail"), ARCHIVE_ROOT, [], EXAMPLE_DESK
        )
    assert not list(tmp_path.glob("mail*/*"))


def test_backfill_skips_completed_years_and_reprocesses_incomplete_years(
    spark, tmp_path, monkeypatch
):
    roots = [EXAMPLE_DESK.archive_root(year) for year in (2022, 2023, 2024)]
    items = [
        item(message_id, folder_path=root) for message_id, root in enumerate(roots)
    ]
    source = write_export(
        tmp_path / "in", raw_messages=items, mail_folders=folders(*roots)
    )
    output = tmp_path / "out"
    assert extraction.backfill(
        spark, source, str(output), EXAMPLE_DESK, max_years=1
    ) == [2022]
    first_run_files = set(output.glob("messages/*/archive_year=2022/*"))

    def failing_touch(_):
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(Location, "touch", failing_touch)
        extraction.backfill(spark, source, str(output), EXAMPLE_DESK)

    assert extraction.backfill(spark, source, str(output), EXAMPLE_DESK) == [2023, 2024]
    assert extraction.backfill(spark, source, str(output), EXAMPLE_DESK) == []
    stored_df = extraction.read_extracted(spark, str(output)).accepted
    assert collect_sorted_rows(stored_df, "message_id", "archive_year") == [
        (0, 2022),
        (1, 2023),
        (2, 2024),
    ]
    assert (
        first_run_files
        and set(output.glob("messages/*/archive_year=2022/*")) == first_run_files
    )


def test_republishing_overwrites_only_target_year_in_all_tables(spark, tmp_path):
    def make_log_df(folder):
        fields = {"ticket_id": "1", "is_final_reply": True}
        rows = [
            make_message("2024-01-08 09:00", folder, archive_year=year, **fields)
            for year in (2023, 2024)
        ]
        return frame(spark, "message_log", rows)

    reporting.publish_report(
        make_log_df(r"Direct Replies\Media"), str(tmp_path), EXAMPLE_DESK
    )
    tables = reporting.publish_report(
        make_log_df("Rates"), str(tmp_path), EXAMPLE_DESK, [2024]
    )
    assert collect_sorted_rows(tables["direct_by_area"]) == [(2023, "Media", 1)]
    assert collect_sorted_rows(tables["media_durations"], "archive_year") == [(2023,)]
    assert collect_sorted_rows(tables["area_month_pivot"], "archive_year", "area") == [
        (2023, "Media"),
        (2024, "Rates"),
    ]
    assert tables["general_statistics"].count() == 18


def test_published_csv_is_sorted_by_key_and_matches_json(spark, small_export, tmp_path):
    log_df = read_table(spark, small_export, "message_log")
    csv_tables, json_tables = (
        reporting.publish_report(log_df, str(tmp_path / fmt), EXAMPLE_DESK, [2020], fmt)
        for fmt in ("csv", "json")
    )
    assert collect_sorted_rows(
        report.unpivot_report(csv_tables)
    ) == collect_sorted_rows(report.unpivot_report(json_tables))

    for name, key in (report.ROW_KEYS | {"general_statistics": "position"}).items():
        parse = int if key in ("position", "hours", "month") else str
        files = sorted((tmp_path / "csv" / name / "archive_year=2020").glob("*.csv"))
        keys = [
            parse(row[key])
            for path in files
            for row in csv.DictReader(path.read_text().splitlines())
        ]
        assert keys and keys == sorted(keys), name


def test_validation_reports_duplicate_keys_and_schema_mismatches(spark, tmp_path):
    source = write_export(
        tmp_path / "in",
        raw_messages=[item(7), item(7)],
        mail_folders=folders("A", "A", "A"),
    )
    pq.write_table(
        pa.table({"address": ["a"], "kind": [1]}), f"{source}/address_book.parquet"
    )
    with pytest.raises(InvalidInput) as exc_info:
        loading.validate_export(spark, source, str(tmp_path / "out"))
    assert str(exc_info.value).split("; ") == [
        "raw_messages.message_id must be unique but 7 occurs 2 times",
        "mail_folders.folder_path must be unique but 'A' occurs 3 times",
        "address_book.kind must be string but is bigint",
        "address_book.smtp must be string but is missing",
    ]


def test_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_export, tmp_path
):
    items = inputs.items(spark, awkward_export)
    changes = read_table(spark, awkward_export, "item_changes")
    extractor = inputs.create_extractor(spark, awkward_export, EXAMPLE_DESK)
    item_store = ItemStore(spark, str(tmp_path / "items"))
    message_store = MessageStore(spark, str(tmp_path / "messages"), extractor, 2024)
    for store in item_store, message_store:
        store.load(items)
        for batch_filter in (
            "change_id % 2 = 1",
            "change_id % 2 = 0",
            "change_id % 3 = 0",
        ):
            store.merge(changes.filter(batch_filter))

    assert_matches_sql(
        item_store.read(),
        load_reference_sql(maintenance.merge_item_changes),
        awkward_export,
    )
    messages = message_store.read().accepted.drop("archive_year")
    assert_matches_sql(
        messages,
        load_reference_sql(maintenance.refresh_extracted_messages),
        awkward_export,
    )


def test_stale_update_does_not_restore_deleted_item(spark, tmp_path):
    store = ItemStore(spark, str(tmp_path))
    store.load(frame(spark, "raw_messages", [item(1), item(2)]))
    store.merge(
        frame(spark, "item_changes", [make_change(1, 1, "delete", "2024-02-02")])
    )
    store.merge(
        frame(spark, "item_changes", [make_change(2, 1, "update", "2024-02-01")])
    )
    assert collect_sorted_rows(store.read(), "message_id", "last_change_id") == [
        (2, None)
    ]
    store.merge(
        frame(
            spark,
            "item_changes",
            [make_change(3, 1, "update", "2024-02-02", body=None)],
        )
    )
    assert collect_sorted_rows(
        store.read(), "message_id", "last_change_id", "body"
    ) == [(1, 3, None), (2, None, "Hello")]


def test_merge_year_replaces_existing_year_in_ticket_register(spark, tmp_path):
    register = TicketRegister(spark, str(tmp_path), EXAMPLE_DESK)

    def merge_tickets(year, tickets):
        rows = [
            make_message(f"{year}-01-08 09:00", ticket_id=ticket, archive_year=year)
            for ticket in tickets
        ]
        register.merge_year(frame(spark, "message_log", rows), year)

    merge_tickets(2024, ["both", "both", "mistyped"])
    merge_tickets(2023, ["both", "old"])
    merge_tickets(2024, ["both", "new"])
    assert collect_sorted_rows(
        register.read(), "ticket_id", "messages", "archive_years"
    ) == [
        ("both", 2, 2),
        ("new", 1, 1),
        ("old", 1, 1),
    ]
