"""End-to-end tests for the CLI subcommands."""

import json
import re
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from mailtally import EXAMPLE_DESK, Settings
from mailtally.cli import main
from mailtally.jobs.maintenance import ItemStore, TicketRegister
from mailtally.sources.message_csv import read_fields
from mailtally.streaming.mailbox import ItemFolders
from mailtally.streaming.threads import ThreadDurations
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

DESK_FILE = Path(__file__).parents[1] / "examples" / "desk.toml"
SETTINGS_ARGS = "--settings", DESK_FILE
MESSAGE_LOG = [
    make_message("2024-01-08 09:00", ticket_id="7"),
    make_message("2024-01-08 14:00", ticket_id="7"),
]


def run(*args: object) -> None:
    main([str(arg) for arg in args])


@pytest.fixture
def source(tmp_path):
    return write_export(
        tmp_path / "export",
        raw_messages=[item(1), item(2, body=None)],
        mail_folders=folders(ARCHIVE_ROOT, rf"{ARCHIVE_ROOT}\Rates"),
        item_changes=[make_change(1, 1, "delete", "2024-02-01")],
        message_log=MESSAGE_LOG,
    )


def test_example_settings_file_matches_example_desk():
    assert Settings.from_toml(DESK_FILE) == EXAMPLE_DESK


def test_report_csv_reads_extract_output(spark, source, tmp_path, capsys):
    run("extract", source, tmp_path / "out", "--year", 2024, *SETTINGS_ARGS)
    assert "Stored: 1 rows. Quarantined: 1 rows." in capsys.readouterr().out
    run(
        "report-csv",
        tmp_path / "out" / "messages_csv",
        tmp_path / "again",
        "--format",
        "csv",
        *SETTINGS_ARGS,
    )
    [stats_path] = tmp_path.glob(
        "again/report/general_statistics/archive_year=2024/*.csv"
    )
    assert stats_path.read_text().splitlines()[:2] == [
        "position,metric,value",
        "1,emails,1",
    ]


def test_publish_reads_backfill_output_and_rejects_format_change(
    spark, source, tmp_path, capsys
):
    run("backfill", source, tmp_path / "out", *SETTINGS_ARGS)
    run("publish", tmp_path / "out", tmp_path / "report", *SETTINGS_ARGS)
    assert re.search(r"2024 .*emails *\|1 ", capsys.readouterr().out)
    with pytest.raises(SystemExit, match="holds a report in parquet"):
        run(
            "publish",
            tmp_path / "out",
            tmp_path / "report",
            "--format",
            "csv",
            *SETTINGS_ARGS,
        )


def test_load_csv_requires_year_for_a_single_file(spark, source, tmp_path, capsys):
    run("export-csv", source, tmp_path / "csv")
    [csv_path] = tmp_path.glob("csv/*/*.csv")
    copied_path = shutil.copy(csv_path, tmp_path / "mail.csv")
    with pytest.raises(SystemExit, match="its year must be given"):
        run("load-csv", copied_path, tmp_path / "out")
    run("load-csv", copied_path, tmp_path / "out", "--year", 2024)
    assert "Stored: 2 rows." in capsys.readouterr().out


def test_report_rejects_unknown_year(spark, source, tmp_path):
    with pytest.raises(SystemExit, match="no folder .*2042"):
        run("report", source, tmp_path / "out", "--year", 2042, *SETTINGS_ARGS)
    assert not (tmp_path / "out").exists()


def test_maintenance_commands_update_stored_tables(spark, source, tmp_path):
    run("merge-changes", source, tmp_path / "items", "--compact", *SETTINGS_ARGS)
    assert collect_sorted_rows(
        ItemStore(spark, str(tmp_path / "items")).read(), "message_id"
    ) == [(2,)]
    run("register-tickets", source, tmp_path / "tickets", *SETTINGS_ARGS)
    assert collect_sorted_rows(
        TicketRegister(spark, str(tmp_path / "tickets"), EXAMPLE_DESK).read(),
        "messages",
    ) == [(2,)]


def test_follow_processes_available_data_and_exits(spark, tmp_path):
    frame(spark, "message_log", MESSAGE_LOG).write.parquet(str(tmp_path / "arrivals"))
    run(
        "follow",
        tmp_path / "arrivals",
        tmp_path / "live",
        "--table",
        "threads",
        *SETTINGS_ARGS,
    )
    assert collect_sorted_rows(
        ThreadDurations(spark, str(tmp_path / "live"), EXAMPLE_DESK).read(),
        "duration_s",
    ) == [(18_000,)]


def test_follow_folders_requires_an_export_as_initial_snapshot(spark, source, tmp_path):
    changes_df = frame(
        spark, "item_changes", [make_change(1, 1, "update", "2024-02-01", "Prices")]
    )
    changes_df.write.parquet(str(tmp_path / "arrivals"))
    command = (
        "follow",
        tmp_path / "arrivals",
        tmp_path / "live",
        "--table",
        "folders",
        *SETTINGS_ARGS,
    )
    with pytest.raises(SystemExit, match="needs --export"):
        run(*command)
    run(*command, "--export", source)
    assert collect_sorted_rows(ItemFolders(spark, str(tmp_path / "live")).read()) == [
        (1, rf"{ARCHIVE_ROOT}\Prices"),
        (2, rf"{ARCHIVE_ROOT}\Rates"),
    ]


def test_subtree_is_extracted_unless_excluded(spark, source, tmp_path):
    run(
        "extract-tree",
        source,
        tmp_path / "mail",
        "--root",
        ARCHIVE_ROOT,
        "--exclude",
        "Rates",
        *SETTINGS_ARGS,
    )
    assert read_fields(spark, str(tmp_path / "mail"), by_year=False).count() == 0
    run(
        "extract-tree",
        source,
        tmp_path / "mail",
        "--root",
        ARCHIVE_ROOT,
        *SETTINGS_ARGS,
    )
    assert read_fields(spark, str(tmp_path / "mail"), by_year=False).count() == 1


def test_report_reads_load_json_output(spark, source, tmp_path, capsys):
    (tmp_path / "items.jsonl").write_text(
        json.dumps(item(1), default=datetime.isoformat)
    )
    run("load-json", tmp_path / "items.jsonl", tmp_path / "loaded")
    for table_name in "mail_folders", "address_book":
        shutil.copy(f"{source}/{table_name}.parquet", tmp_path / "loaded")
    run(
        "report",
        tmp_path / "loaded",
        tmp_path / "out",
        "--year",
        2024,
        "--format",
        "orc",
        *SETTINGS_ARGS,
    )
    assert re.search(r"2024 .*emails *\|1 ", capsys.readouterr().out)


def test_query_runs_by_name(spark, source, tmp_path):
    run(
        "query",
        source,
        tmp_path / "result",
        "--name",
        "mean_close_time",
        *SETTINGS_ARGS,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "label"
    ) == [("0 days 05 hours",)]


def test_missing_input_exits_with_a_short_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no table raw_messages"):
        run("validate", tmp_path, tmp_path / "out")
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("load-json", tmp_path / "nowhere", tmp_path / "out")


def test_incomplete_settings_are_rejected(tmp_path, capsys):
    (tmp_path / "desk.toml").write_text("inbox = 'Inbox'")
    with pytest.raises(SystemExit):
        run("backfill", tmp_path, tmp_path, "--settings", tmp_path / "desk.toml")
    assert "desk_address" in capsys.readouterr().err
