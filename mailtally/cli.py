"""Command-line interface: ``python -m mailtally JOB SOURCE OUTPUT ...``."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mailtally.errors import InvalidInput
from mailtally.functions.paths import is_within
from mailtally.jobs import extraction, loading, reporting
from mailtally.jobs.maintenance import ItemStore, MessageStore, TicketRegister
from mailtally.plans.report import list_years
from mailtally.queries import get_all_queries, inputs
from mailtally.session import session_builder
from mailtally.settings import Settings
from mailtally.sources.message_csv import replace_csv_years
from mailtally.sources.quarantine import ValidationResult
from mailtally.sources.tables import read_table, repartition_if_needed, stream_table
from mailtally.streaming.counts import AreaMonthReplies, HeadlineCounts, HourlyArrivals
from mailtally.streaming.mailbox import ExtractedMessages, ItemFolders
from mailtally.streaming.threads import OverdueThreads, ThreadDurations

# Streaming tables that depend only on their input stream, as name -> (table class, source table).
_STREAMING_TABLES = {
    "replies": (AreaMonthReplies, "message_log"),
    "headlines": (HeadlineCounts, "message_log"),
    "threads": (ThreadDurations, "message_log"),
    "overdue": (OverdueThreads, "message_log"),
    "arrivals": (HourlyArrivals, "raw_messages"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On invalid input, exit with an error message instead of a traceback."""
    args = _parser().parse_args(argv)
    try:
        args.run(session_builder().getOrCreate(), args)
    except (InvalidInput, FileNotFoundError) as exc:
        raise SystemExit(f"mailtally: {exc}") from exc
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        raise SystemExit(f"mailtally: {exc}") from exc


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Check an exported mailbox before extracting it."""
    loading.validate_export(spark, args.source, args.output).orderBy("check_name").show(
        truncate=False
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract one archive year to Parquet and CSV."""
    _require_folder(spark, args.source, args.settings.archive_root(args.year))
    _show_counts(
        extraction.extract_year(
            spark, args.source, args.output, args.year, args.settings
        )
    )


def _extract_tree(spark: SparkSession, args: Namespace) -> None:
    """Extract any folder's subtree and append it to a CSV data set."""
    _require_folder(spark, args.source, args.root)
    excluded = [*args.settings.excluded_folders, *args.exclude]
    extraction.extract_tree(
        spark, args.source, args.output, args.root, excluded, args.settings
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Extract every archive year that is not finished yet."""
    print(
        "Extracted years:",
        extraction.backfill(
            spark, args.source, args.output, args.settings, args.max_years
        ),
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Extract one archive year and publish its report."""
    _require_folder(spark, args.source, args.settings.archive_root(args.year))
    _show_report(
        reporting.mailbox_to_report(
            spark, args.source, args.output, args.year, args.settings, args.format
        )
    )


def _report_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish the report from message CSV files in SOURCE/archive_year=N, or from the files of one --year."""
    _show_report(
        reporting.csv_to_report(
            spark, args.source, args.output, args.settings, args.format, args.year
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the report of some or all years of the message log."""
    log_df = read_table(spark, args.source, "message_log")
    _show_report(
        reporting.publish_report(
            log_df, args.output, args.settings, args.years, args.format
        )
    )


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load message CSV files in SOURCE/archive_year=N, or the files of one --year, into a typed table."""
    _show_counts(loading.load_csv(spark, args.source, args.output, args.year))


def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Write the message log as one CSV data set per year."""
    replace_csv_years(
        repartition_if_needed(read_table(spark, args.source, "message_log")),
        args.output,
    )


def _load_json(spark: SparkSession, args: Namespace) -> None:
    """Add the items of JSON-lines files to a typed table."""
    _show_counts(loading.ingest_json(spark, args.source, args.output))


def _merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply the change feed to the stored items, or with --year to that year's stored messages."""
    if args.year is None:
        store = ItemStore(spark, args.output)
    else:
        store = MessageStore(
            spark,
            args.output,
            inputs.create_extractor(spark, args.source, args.settings),
            args.year,
        )
    if not store.table.exists():
        store.load(inputs.read_item_texts(spark, args.source))
    store.merge(read_table(spark, args.source, "item_changes"))
    if args.compact:
        store.table.compact()


def _register_tickets(spark: SparkSession, args: Namespace) -> None:
    """Merge some or all years of the message log into the ticket register."""
    log_df = read_table(spark, args.source, "message_log")
    register = TicketRegister(spark, args.output, args.settings)
    for year in args.years or list_years(log_df):
        register.merge_year(log_df, year)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from Parquet files that arrive in SOURCE."""
    if args.table in _STREAMING_TABLES:
        table_cls, source_table = _STREAMING_TABLES[args.table]
        target_table = table_cls(spark, args.output, args.settings)
    elif args.export is None:
        raise InvalidInput(f"following {args.table} needs --export")
    elif args.table == "messages":
        extractor = inputs.create_extractor(spark, args.export, args.settings)
        target_table = ExtractedMessages(spark, args.output, extractor)
        source_table = "raw_messages"
    else:
        target_table = ItemFolders(spark, args.output)
        source_table = "item_changes"
        target_table.load(inputs.items(spark, args.export))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    target_table.start(
        stream_table(spark, args.source, source_table), **trigger
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query and write its result to a new Parquet data set."""
    query = get_all_queries()[args.name]
    query_kwargs = (
        {"settings": args.settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    query(spark, args.source, **query_kwargs).write.parquet(args.output)
    spark.read.parquet(args.output).show()


def _require_folder(spark: SparkSession, source: str, root: str) -> None:
    """Fail fast on a mistyped year or root folder, which would otherwise produce an empty result."""
    folders = read_table(spark, source, "mail_folders")
    if folders.filter(is_within(folders.folder_path, root)).isEmpty():
        raise InvalidInput(f"the mailbox has no folder {root}")


def _show_counts(result: ValidationResult) -> None:
    print(
        f"Stored: {result.accepted.count()} rows. Quarantined: {result.rejected.count()} rows."
    )


def _show_report(tables: dict[str, DataFrame]) -> None:
    tables["general_statistics"].orderBy("archive_year", "position").show(
        100, truncate=False
    )


def _settings(path: str) -> Settings:
    try:
        return Settings.from_toml(path)
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mailtally", description="Jobs over a help desk's exported mailbox."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, handler: Callable, settings: bool = True, formats: bool = False
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        job_parser.add_argument("source", metavar="SOURCE", help="folder to read")
        job_parser.add_argument("output", metavar="OUTPUT", help="folder to write")
        if settings:
            job_parser.add_argument(
                "--settings", type=_settings, required=True, help="the desk's TOML file"
            )
        if formats:
            job_parser.add_argument(
                "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
            )
        return job_parser

    add_job("validate", _validate, settings=False)
    add_job("extract", _extract).add_argument("--year", type=int, required=True)
    tree_parser = add_job("extract-tree", _extract_tree)
    tree_parser.add_argument(
        "--root", required=True, help="path of the mailbox folder to start from"
    )
    tree_parser.add_argument(
        "--exclude",
        action="append",
        default=[],
        metavar="NAME",
        help="skip folders of this name",
    )
    add_job("backfill", _backfill).add_argument(
        "--max-years", type=int, help="stop after so many years"
    )
    add_job("report", _report, formats=True).add_argument(
        "--year", type=int, required=True
    )
    add_job("report-csv", _report_csv, formats=True).add_argument("--year", type=int)
    add_job("publish", _publish, formats=True).add_argument(
        "--years", type=int, nargs="+"
    )
    add_job("load-csv", _load_csv, settings=False).add_argument("--year", type=int)
    add_job("export-csv", _export_csv, settings=False)
    add_job("load-json", _load_json, settings=False)
    merge_parser = add_job("merge-changes", _merge_changes)
    merge_parser.add_argument("--year", type=int)
    merge_parser.add_argument(
        "--compact",
        action="store_true",
        help="then write a full copy, so that reads need no merge",
    )
    add_job("register-tickets", _register_tickets).add_argument(
        "--years", type=int, nargs="+"
    )
    follow_parser = add_job("follow", _run_stream)
    follow_parser.add_argument(
        "--table", choices=[*_STREAMING_TABLES, "messages", "folders"], required=True
    )
    follow_parser.add_argument(
        "--export", help="the export that messages and folders start from"
    )
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop when caught up",
    )
    add_job("query", _query).add_argument(
        "--name", choices=sorted(get_all_queries()), required=True, metavar="NAME"
    )
    return parser
