"""Streaming tests, including recovery from a failure after a batch is written but before Spark commits it."""

from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from mailtally import EXAMPLE_DESK
from mailtally.plans.changes import count_folder_movements
from mailtally.plans.threads import THREAD_KEYS
from mailtally.queries import inputs, load_reference_sql, streams
from mailtally.sources.tables import read_table, stream_table
from mailtally.sources.versioned import VersionedTable
from mailtally.streaming.counts import HourlyArrivals
from mailtally.streaming.live import LiveTable
from mailtally.streaming.mailbox import ExtractedMessages, ItemFolders
from mailtally.streaming.replay import replay
from mailtally.streaming.threads import OverdueThreads, ThreadDurations
from tests.factories import at, frame, item, make_message, collect_sorted_rows
from tests.oracle import assert_matches_sql


def ingest_rows(live_table: LiveTable, table_name: str, df) -> None:
    """Append rows to a live table's streaming source and process all available data."""
    df.write.mode("append").parquet(f"{live_table.path}/arrivals")
    live_table.start(
        stream_table(live_table.spark, f"{live_table.path}/arrivals", table_name),
        availableNow=True,
    ).awaitTermination()


def run_with_failure_after_write(
    make_live_table, table_name: str, data_dir: str
) -> LiveTable:
    """Ingest a table in three runs, injecting a failure right after the second run writes its batch."""
    failing_table = make_live_table()
    source_df = read_table(failing_table.spark, data_dir, table_name)
    first_df, second_df, third_df = (
        source_df.filter(pmod(F.hash(*source_df.columns), lit(3)) == bucket)
        for bucket in range(3)
    )

    def store_and_fail(batch_df, batch_id):
        type(failing_table).store(failing_table, batch_df, batch_id)
        raise RuntimeError("made-up crash")

    failing_table.store = store_and_fail
    ingest_rows(make_live_table(), table_name, first_df)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_rows(failing_table, table_name, second_df)
    ingest_rows(make_live_table(), table_name, third_df)
    return make_live_table()


def test_restart_writes_messages_and_rejected_records_exactly_once(
    spark, awkward_export, tmp_path
):
    extractor = inputs.create_extractor(spark, awkward_export, EXAMPLE_DESK)
    live_table = run_with_failure_after_write(
        lambda: ExtractedMessages(spark, str(tmp_path), extractor),
        "raw_messages",
        awkward_export,
    )
    assert_matches_sql(
        live_table.read(),
        load_reference_sql(streams.stream_extract_messages),
        awkward_export,
    )

    expected_rejected_df = extractor.extract_archives(
        inputs.items(spark, awkward_export)
    ).filter("rejected IS NOT NULL")
    assert (
        collect_sorted_rows(live_table.loaded().rejected, "message_id")
        == collect_sorted_rows(expected_rejected_df, "message_id")
        != []
    )


def test_restart_preserves_item_folder_assignments(spark, awkward_export, tmp_path):
    items_df = inputs.items(spark, awkward_export)

    def make_live_table():
        live_table = ItemFolders(spark, str(tmp_path))
        live_table.load(items_df)
        return live_table

    movements_df = count_folder_movements(
        items_df,
        run_with_failure_after_write(
            make_live_table, "item_changes", awkward_export
        ).read(),
    )
    assert_matches_sql(
        movements_df, load_reference_sql(streams.stream_item_changes), awkward_export
    )


def test_alerts_fire_as_event_time_advances_and_are_corrected_by_late_data(
    spark, tmp_path
):
    live_table = OverdueThreads(spark, str(tmp_path), EXAMPLE_DESK)

    def ingest_and_get_alerts(sent_at, **fields):
        ingest_rows(
            live_table,
            "message_log",
            frame(spark, "message_log", [make_message(sent_at, **fields)]),
        )
        return collect_sorted_rows(live_table.read(), "due_at", "answered_at")

    assert ingest_and_get_alerts("2024-01-10 09:00", ticket_id="1") == []
    assert ingest_and_get_alerts("2024-01-12 09:00", sender="bo@example.org") == []
    assert ingest_and_get_alerts("2024-01-20 09:00", sender="bo@example.org") == [
        (at("2024-01-12 09:00"), None)
    ]
    assert ingest_and_get_alerts(
        "2024-01-05 09:00", ticket_id="1", is_final_reply=True
    ) == [(at("2024-01-12 09:00"), None)]
    assert (
        ingest_and_get_alerts("2024-01-12 09:00", ticket_id="1", is_final_reply=True)
        == []
    )
    assert ingest_and_get_alerts("2024-01-01 09:00", ticket_id="1") == [
        (at("2024-01-03 09:00"), at("2024-01-05 09:00"))
    ]


def test_small_batch_prunes_reply_buckets_and_writes_only_affected_alerts(
    spark, tmp_path
):
    live_table = OverdueThreads(spark, str(tmp_path), EXAMPLE_DESK)
    is_reply_by_time = {"2024-01-10 09:00": False, "2024-01-20 09:00": True}
    messages = [
        make_message(sent_at, ticket_id=str(n), is_final_reply=is_reply)
        for n in range(99)
        for sent_at, is_reply in is_reply_by_time.items()
    ]
    ingest_rows(live_table, "message_log", frame(spark, "message_log", messages))

    # Corrupt all other buckets so the test fails if any of them is read.
    target_bucket = live_table.replies.read().filter("thread_key = '7'").first().bucket
    for file in tmp_path.glob("replies/*/bucket=*/*.parquet"):
        if file.parent.name != f"bucket={target_bucket}":
            file.write_bytes(b"damaged")
    for sent_at in ("2024-01-02 09:00", "2024-01-11 09:00"):
        ingest_rows(
            live_table,
            "message_log",
            frame(
                spark,
                "message_log",
                [make_message(sent_at, ticket_id="7", is_final_reply=True)],
            ),
        )

    assert [
        spark.read.parquet(str(version_dir)).count()
        for version_dir in sorted(tmp_path.glob("alerts/0*"))
    ] == [99, 1, 1]
    assert live_table.read().count() == 98


def test_batch_writes_only_affected_hours(spark, tmp_path):
    live_table = HourlyArrivals(spark, str(tmp_path), EXAMPLE_DESK)
    for hours in (range(10, 20), [10]):
        items = [item(hour, sent_on=at(f"2024-01-08 {hour}:30")) for hour in hours]
        ingest_rows(live_table, "raw_messages", frame(spark, "raw_messages", items))
    assert [
        spark.read.parquet(str(version_dir)).count()
        for version_dir in sorted(tmp_path.glob("counts/0*"))
    ] == [10, 1]
    assert collect_sorted_rows(live_table.read(), "items", "distinct_mails") == [
        (1, 1)
    ] * 9 + [(2, 1)]


def test_stream_compacts_table_automatically(spark, awkward_export, tmp_path):
    live_table = ThreadDurations(spark, str(tmp_path / "live table"), EXAMPLE_DESK)
    live_table.table = VersionedTable(
        spark, str(tmp_path / "threads"), THREAD_KEYS, max_upserts=2
    )
    result_df = replay(
        read_table(spark, awkward_export, "message_log"),
        "message_log",
        live_table,
        batches=6,
    )
    version_types = [
        version_dir.name.split("-")[1]
        for version_dir in sorted(tmp_path.glob("threads/0*"))
    ]
    assert version_types == ["upsert", "upsert", "upsert", "full", "upsert", "upsert"]
    assert_matches_sql(
        result_df, load_reference_sql(streams.stream_thread_durations), awkward_export
    )


def test_ordered_replay_delivers_batches_in_time_order(spark, awkward_export, tmp_path):
    live_table = HourlyArrivals(spark, str(tmp_path), EXAMPLE_DESK)
    replay(
        inputs.items(spark, awkward_export),
        "raw_messages",
        live_table,
        order_by="filed_at",
    )
    batches = [
        collect_sorted_rows(spark.read.parquet(str(batch_dir)), "filed_at")
        for batch_dir in sorted(tmp_path.glob("arrivals/*"))
    ]
    assert len(batches) == len(list(tmp_path.glob("counts/*-upsert-*"))) == 3
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(batches))


def test_stream_restores_session_config_and_leaves_no_active_queries(
    spark, awkward_export
):
    original_conf = spark.conf.getAll
    streams.stream_area_month_replies(spark, awkward_export)
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []
