"""Tests for readers, writers and table storage. All malformed input files are synthetic."""

import csv
import json
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from mailtally.jobs.loading import ingest_json, load_csv
from mailtally.operators.materialize import save
from mailtally.schemas import MESSAGE_SCHEMA
from mailtally.session import session_settings
from mailtally.sources import message_csv
from mailtally.sources.bundles import unpack_csv_exports, unpack_json_lines
from mailtally.sources.csv_records import read_records
from mailtally.sources.partitions import overwrite_partitions
from mailtally.sources.tables import read_table, repartition_if_needed
from mailtally.sources.versioned import VersionedTable
from mailtally.workspace import new_workspace, shared_folder
from tests.factories import (
    at,
    make_csv_text,
    frame,
    item,
    make_message,
    collect_sorted_rows,
    write_export,
)

EDGE_CASE_TEXTS = [
    " edge ",
    'a "b", c',
    '"',
    "back\\",
    '\\"',
    "x\r\ny\nz\r",
    "\r",
    "\n",
    "#",
    "é🙂",
    "NA",
    'nul\0"b\0',
]
SAMPLE_CSV_ROW = [
    "2018/01/08 09:00:00",
    "007",
    "s",
    "a@x",
    "b@x",
    "b",
    "",
    "top",
    "c",
    "True",
    "False",
    "False",
    "False",
    "01",
]
SAMPLE_JSON_RECORD = {
    "message_id": 1,
    "folder_path": "top",
    "item_class": 43,
    "recipient_addresses": [],
}


def write_csv_file(tmp_path, content: str, year: int = 2018) -> str:
    partition_dir = tmp_path / "files" / f"archive_year={year}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "mail 1+.csv").write_bytes(content.encode())
    return str(partition_dir.parent)


def test_written_csv_round_trips_through_python_reader_and_loader(spark, tmp_path):
    messages_df = frame(
        spark,
        "message_log",
        [
            make_message("2024-03-31 02:30", body=text, cc=text)
            for text in EDGE_CASE_TEXTS
        ],
    )
    message_csv.replace_csv_years(messages_df, str(tmp_path / "csv"))

    records = []
    for path in (tmp_path / "csv" / "archive_year=2024").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == list(message_csv.HEADERS.values())
        records += data_rows
    assert sorted(record[5] for record in records) == sorted(EDGE_CASE_TEXTS)
    assert {(*record[:3], *record[12:]) for record in records} == {
        ("2024/03/31 02:30:00", "NA", "", "False", "03")
    }

    result = load_csv(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert collect_sorted_rows(
        result.accepted, *MESSAGE_SCHEMA.names
    ) == collect_sorted_rows(messages_df, *MESSAGE_SCHEMA.names)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_load_csv_preserves_values_across_dialects(spark, tmp_path, line_end, quoting):
    bodies = [*EDGE_CASE_TEXTS, "long, " * 400_000]
    content = make_csv_text(
        [[*SAMPLE_CSV_ROW[:5], body, *SAMPLE_CSV_ROW[6:]] for body in bodies],
        line_end,
        quoting=quoting,
    )
    result = load_csv(
        spark, write_csv_file(tmp_path, content + line_end), str(tmp_path / "out")
    )
    assert collect_sorted_rows(result.accepted, "body", "ticket_id", "month") == [
        (body, "007", 1) for body in sorted(bodies)
    ]
    assert result.rejected.count() == 0


def test_invalid_records_are_quarantined_until_the_file_is_corrected(spark, tmp_path):
    invalid_rows = [
        SAMPLE_CSV_ROW[:-1],
        [*SAMPLE_CSV_ROW, ""],
        ["08.01.2018 09:00", *SAMPLE_CSV_ROW[1:]],
        [*SAMPLE_CSV_ROW[:7], "", *SAMPLE_CSV_ROW[8:]],
        [*SAMPLE_CSV_ROW[:9], "?", *SAMPLE_CSV_ROW[10:]],
        [*SAMPLE_CSV_ROW[:-1], "13"],
        [*SAMPLE_CSV_ROW[:-1], "01\r"],
        ["word"] * 21_000,
    ]
    result = load_csv(
        spark,
        write_csv_file(
            tmp_path, make_csv_text([SAMPLE_CSV_ROW, *invalid_rows, SAMPLE_CSV_ROW])
        ),
        str(tmp_path / "out"),
    )
    expected_reasons = [
        "bad_flag",
        *["bad_month"] * 2,
        "bad_time",
        *["field_count"] * 3,
        "no_path",
    ]
    assert collect_sorted_rows(result.rejected, "reason", "file_name") == [
        (reason, "mail 1+.csv") for reason in expected_reasons
    ]
    assert result.accepted.count() == 2

    corrected_result = load_csv(
        spark,
        write_csv_file(tmp_path, make_csv_text([SAMPLE_CSV_ROW])),
        str(tmp_path / "out"),
    )
    assert (corrected_result.accepted.count(), corrected_result.rejected.count()) == (
        1,
        0,
    )


def test_unclosed_quote_invalidates_only_its_own_record(spark, tmp_path):
    stray_quote_line = ",".join([*SAMPLE_CSV_ROW[:5], 'a 5" disk', *SAMPLE_CSV_ROW[6:]])
    truncated_csv = f'{make_csv_text([SAMPLE_CSV_ROW])}{stray_quote_line}\r\n{",".join(SAMPLE_CSV_ROW[:-1])},"01'
    result = load_csv(
        spark, write_csv_file(tmp_path, truncated_csv), str(tmp_path / "out")
    )
    assert collect_sorted_rows(result.accepted, "body") == [('a 5" disk',), ("b",)]
    assert collect_sorted_rows(result.rejected, "month") == [('"01',)]


@pytest.mark.parametrize("shipped_as_table", [False, True])
def test_file_truncated_at_any_offset_keeps_exactly_its_complete_records(
    spark, tmp_path, shipped_as_table
):
    record = [*SAMPLE_CSV_ROW[:5], 'a,""\r\n"b', *SAMPLE_CSV_ROW[6:]]
    single_record_csv, full_csv = (
        make_csv_text([record] * count, quoting=csv.QUOTE_ALL) for count in (1, 2)
    )
    offsets = range(len(single_record_csv), len(full_csv) + 1)
    # Use the truncation offset as the archive year to identify each file in the result.
    if shipped_as_table:
        exports = [
            {
                "file_name": f"{offset}.csv",
                "archive_year": offset,
                "content": full_csv[:offset],
            }
            for offset in offsets
        ]
        unpack_csv_exports(
            frame(spark, "csv_exports", exports), str(tmp_path / "files")
        )
    else:
        for offset in offsets:
            write_csv_file(tmp_path, full_csv[:offset], year=offset)

    validated_df = message_csv.validate_records(
        message_csv.read_fields(spark, str(tmp_path / "files"))
    )
    expected_offsets = sorted([*offsets, len(full_csv) - 2, len(full_csv)])
    assert collect_sorted_rows(
        validated_df.filter("rejected IS NULL"), "archive_year", "body"
    ) == [(offset, record[5]) for offset in expected_offsets]


def test_line_based_and_whole_file_reads_return_same_records(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', '""', ",", ',"', '",', "\n", "\r\n", "\r", "é"]
    for i in range(40):
        file_name_prefix = "#file_name=first+name\n" * (i % 2)
        input_dir = write_csv_file(
            tmp_path, file_name_prefix + "".join(rng.choices(tokens, k=10 * i)), year=i
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        whole_file_df, line_based_df = (
            read_records(spark, input_dir, size_limit) for size_limit in (10**6, 0)
        )
        assert (
            collect_sorted_rows(line_based_df, *whole_file_df.columns)
            == collect_sorted_rows(whole_file_df)
            != []
        )


def test_large_file_records_are_reassembled_across_multiple_partitions(spark, tmp_path):
    records = [f'{n},"' + 'a ""line""\r\n\n' * (n % 40) + '"' for n in range(400)]
    input_dir = write_csv_file(
        tmp_path, "\n" * 500 + "\r\n\n".join(["header", *records, "\r"])
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        actual_rows = collect_sorted_rows(
            read_records(spark, input_dir, 0).select("record", spark_partition_id())
        )
    assert sorted(record for record, _ in actual_rows) == sorted([*records, "\r"])
    partition_ids = [partition_id for _, partition_id in actual_rows]
    assert max(map(partition_ids.count, partition_ids)) < len(records) / 4


def test_unpacking_preserves_arbitrary_file_names_with_bounded_directory_count(
    spark, tmp_path
):
    file_names = ["../_cut 100%+.csv", "отчёт\t" * 60]
    files = {
        **dict.fromkeys(
            file_names, make_csv_text([SAMPLE_CSV_ROW, SAMPLE_CSV_ROW[1:]])
        ),
        "header.csv": make_csv_text([]),
        "empty.csv": "",
    }
    exports = [
        {"file_name": name, "archive_year": 2018, "content": content}
        for name, content in files.items()
    ]
    unpack_csv_exports(frame(spark, "csv_exports", exports), str(tmp_path / "csv"))
    lines = [
        {"line_id": 1, "file_name": name, "line_text": text}
        for name in file_names
        for text in ("{", " ", None)
    ]
    unpack_json_lines(frame(spark, "item_json", lines), str(tmp_path / "json"))
    assert [path.name for path in tmp_path.glob("*/*") if path.is_dir()] == [
        "archive_year=2018"
    ]

    result = load_csv(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert (
        result.accepted.count(),
        collect_sorted_rows(result.rejected, "file_name"),
    ) == (2, [(name,) for name in file_names])
    rejected_df = ingest_json(
        spark, str(tmp_path / "json"), str(tmp_path / "out")
    ).rejected
    assert collect_sorted_rows(rejected_df, "file_name", "line_text") == [
        (name, "{") for name in file_names
    ]


def test_ingest_json_accepts_duplicate_keys(spark, tmp_path):
    line = (
        json.dumps(SAMPLE_JSON_RECORD)[:-1]
        + ', "hdr": {"Received": "a", "Received": "b"}, "subject": "old", "subject": "new"}'
    )
    (tmp_path / "items.jsonl").write_text(line)
    result = ingest_json(spark, str(tmp_path / "items.jsonl"), str(tmp_path / "out"))
    assert collect_sorted_rows(result.accepted, "message_id", "subject") == [(1, "new")]


def test_ingest_json_validates_strictly_and_is_idempotent(spark, tmp_path):
    populated_record = SAMPLE_JSON_RECORD | {
        "message_id": 2**62,
        "recipient_addresses": [None, "é"],
        "subject": "",
        "other": [1],
    }
    valid_records = [
        SAMPLE_JSON_RECORD,
        dict(reversed(SAMPLE_JSON_RECORD.items())),
        SAMPLE_JSON_RECORD | {"body": None},
        populated_record | {"sent_on": "2024-03-31T02:30:00.25"},
    ]
    invalid_lines = {
        json.dumps(SAMPLE_JSON_RECORD) + "]": "not_json",
        json.dumps(SAMPLE_JSON_RECORD) + ', "x"]': "not_json",
        str(SAMPLE_JSON_RECORD): "not_json",
        json.dumps([SAMPLE_JSON_RECORD]): "bad_message_id",
        json.dumps(SAMPLE_JSON_RECORD | {"message_id": 1.0}): "bad_message_id",
        json.dumps(SAMPLE_JSON_RECORD | {"item_class": True}): "bad_item_class",
        json.dumps(SAMPLE_JSON_RECORD | {"item_class": 2**40}): "bad_item_class",
        json.dumps(SAMPLE_JSON_RECORD | {"folder_path": None}): "bad_folder_path",
        json.dumps(
            SAMPLE_JSON_RECORD | {"sent_on": "2024-01-08T09:00:00Z"}
        ): "bad_sent_on",
        json.dumps(SAMPLE_JSON_RECORD | {"subject": 5}): "bad_subject",
        json.dumps(
            SAMPLE_JSON_RECORD | {"recipient_addresses": [["a"]]}
        ): "bad_recipient_addresses",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "items.jsonl").write_text(
        "\r\n".join([*map(json.dumps, valid_records), "", " ", *invalid_lines])
    )

    for _ in range(2):
        result = ingest_json(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert collect_sorted_rows(
            result.accepted, "message_id", "sent_on", "subject", "recipient_addresses"
        ) == [
            (1, None, None, []),
            (2**62, at("2024-03-31 02:30:00.25"), "", [None, "é"]),
        ]
        rejected_rows = collect_sorted_rows(
            result.rejected, "line_text", "reason", "file_name"
        )
        assert sorted(
            (line.rstrip(), *rest) for line, *rest in rejected_rows
        ) == sorted(
            (line, reason, "items.jsonl") for line, reason in invalid_lines.items()
        )


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_read_table_supports_orc_and_json(spark, tmp_path, fmt):
    rows = [
        item(i, body=text, sent_on=at("2024-03-31 02:30"))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    items_df = frame(spark, "raw_messages", rows)
    items_df.write.save(str(tmp_path / f"raw_messages.{fmt}"), fmt)
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "raw_messages")
    ) == collect_sorted_rows(items_df)


def test_large_file_with_single_row_group_is_repartitioned(
    spark, tmp_path, small_export
):
    rng = random.Random(0)
    items = [item(i, body=rng.randbytes(50_000).hex()) for i in range(200)]
    repartitioned_df = repartition_if_needed(
        read_table(
            spark,
            write_export(tmp_path / "one group", raw_messages=items),
            "raw_messages",
        )
    )
    partition_row_counts = collect_sorted_rows(
        repartitioned_df.groupBy(spark_partition_id()).count()
    )
    assert 2 * len(partition_row_counts) >= spark.sparkContext.defaultParallelism
    assert sum(row_count for _, row_count in partition_row_counts) == 200

    small_df = read_table(spark, small_export, "raw_messages")
    assert repartition_if_needed(small_df) is small_df


def test_overwrite_partitions_clears_target_partitions_and_retains_old_files(
    spark, tmp_path
):
    def write(rows, years):
        overwrite_partitions(
            spark.createDataFrame(rows, "value string, year int"),
            str(tmp_path),
            {"year": years},
        )

    write([("a", 1), ("b", 2), ("c", 3)], [])
    write([("new", 1)], [1, 2])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        ("c", 3),
        ("new", 1),
    ]
    assert sorted(path.name for path in tmp_path.glob("_replaced/*/*")) == [
        "year=1",
        "year=2",
    ]
    assert not list(tmp_path.glob("_staging*"))


def test_failed_write_leaves_existing_data_unchanged(spark, tmp_path):
    valid_df = spark.range(2).selectExpr("id", "1 AS year")
    failing_df = valid_df.withColumn("id", raise_error("made-up failure").cast("long"))
    table = VersionedTable(spark, str(tmp_path / "versioned"), ["id"])

    for write in table.upsert, lambda df: overwrite_partitions(
        df, str(tmp_path / "yearly"), {"year": [1]}
    ):
        write(valid_df)
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path / "yearly")))
        == [(0, 1), (1, 1)]
    )


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, tmp_path):
    expected = {}
    for version in range(7):
        updates = {version: "new", version // 2: f"changed in {version}"}
        expected |= updates
        for _ in range(2):
            table = VersionedTable(spark, str(tmp_path), ["key"], max_upserts=2)
            table.upsert(
                spark.createDataFrame(
                    list(updates.items()), "key int, value string"
                ).coalesce(1),
                version,
            )
        assert collect_sorted_rows(
            VersionedTable(spark, str(tmp_path), ["key"]).read()
        ) == sorted(expected.items())

    referenced_paths = " ".join(
        table.read().inputFiles() + table.read(before=6).inputFiles()
    )
    assert len(table.superseded()) == 6
    assert not any(
        version_dir in referenced_paths for version_dir in table.superseded()
    )

    table.compact()
    assert all("-full-" in file for file in table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


@pytest.mark.parametrize("keys", [["id"], []])
def test_small_upserts_are_merged_without_rewriting_a_large_table(
    spark, tmp_path, keys
):
    table = VersionedTable(spark, str(tmp_path), keys, max_upserts=3)
    table.replace(spark.range(0, 50_000, 1, 1).selectExpr("id", "-1 AS value"))
    for value in range(8):
        table.upsert(
            spark.range(value % 3, value % 3 + 1, 1, 1).selectExpr(
                "id", f"{value} AS value"
            )
        )

    assert (
        len(list(tmp_path.glob("*-full-*"))) == 1
        and len(table.read().inputFiles()) <= 4
    )
    assert collect_sorted_rows(table.read().filter("value >= 0"), "value") == [
        (value,) for value in range(5 if keys else 0, 8)
    ]
    assert table.read().count() == (50_000 if keys else 50_008)
    referenced_paths = " ".join(
        table.read().inputFiles() + table.read(before=8).inputFiles()
    )
    assert table.superseded() and not any(
        version_dir in referenced_paths for version_dir in table.superseded()
    )


def test_workspaces_are_unique_and_under_shared_folder(spark):
    first_path = new_workspace(spark, "test")
    second_path = new_workspace(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(shared_folder(spark))


def test_save_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert save(session.range(3)).frame.count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
