"""Jobs that extract messages from a mailbox export.

Under ``output`` they write ``messages/status=accepted/archive_year=N`` (the message table),
``messages/status=rejected/archive_year=N`` (unmodified malformed items with a rejection reason) and
``messages_csv/archive_year=N`` (the message table as interchange CSV).
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from mailtally.jobs.concurrency import run_concurrently
from mailtally.operators.materialize import save
from mailtally.plans.extraction import EXTRACTED_SCHEMA, MALFORMED_REASONS, Extractor
from mailtally.settings import Settings
from mailtally.sources import quarantine
from mailtally.sources.files import Location
from mailtally.sources.message_csv import append_csv, replace_csv_years
from mailtally.sources.quarantine import ValidationResult
from mailtally.sources.tables import read_mailbox, repartition_if_needed


def read_extracted(spark: SparkSession, output: str) -> ValidationResult:
    """Read the messages and quarantined items for all years extracted to ``output``."""
    return quarantine.read_validated(spark, f"{output}/messages", EXTRACTED_SCHEMA)


def extract_year(
    spark: SparkSession,
    source: str,
    output: str,
    year: int,
    settings: Settings,
    csv: bool = True,
) -> ValidationResult:
    """Extract one archive year, overwrite its partitions and return the rows written."""
    items, folders, address_book = read_mailbox(spark, source)
    extracted_df = Extractor(folders, address_book, settings).extract_year(
        repartition_if_needed(items), year
    )
    stored_result = quarantine.store(
        extracted_df, f"{output}/messages", archive_year=[year]
    )
    year_result = ValidationResult(
        *(df.filter(col("archive_year") == year) for df in stored_result)
    )
    if csv:
        replace_csv_years(year_result.accepted, f"{output}/messages_csv", [year])
    return year_result


def extract_tree(
    spark: SparkSession,
    source: str,
    csv_path: str,
    root: str,
    excluded: Sequence[str],
    settings: Settings,
) -> None:
    """Extract a folder subtree and append it to a CSV dataset. Not idempotent: a rerun appends duplicates.

    Malformed items are appended to the Parquet table ``<csv_path>_rejects``. The items are scanned once. Both
    outputs are staged and moved into place only after both writes succeed, so a failed write appends nothing.
    """
    items, folders, address_book = read_mailbox(spark, source)
    extracted_df = Extractor(folders, address_book, settings).extract_tree(
        repartition_if_needed(items), root, excluded
    )
    messages, rejects = quarantine.split(save(extracted_df).frame)
    csv_dir = Location(spark, csv_path)
    rejects_dir = Location(spark, f"{csv_path.rstrip('/')}_rejects")
    with csv_dir.staging() as csv_staging, rejects_dir.staging() as rejects_staging:
        writes = [
            lambda: append_csv(messages, str(csv_staging)),
            lambda: rejects.write.parquet(str(rejects_staging)),
        ]
        run_concurrently(spark, writes)
        for staging_dir, target_dir in (
            (rejects_staging, rejects_dir),
            (csv_staging, csv_dir),
        ):
            for name in staging_dir.names():
                if name.startswith("part-"):
                    (staging_dir / name).move_to(target_dir / name)


def backfill(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings,
    max_years: int | None = None,
) -> list[int]:
    """Extract pending archive years, oldest first, and return the years processed.

    A year is complete once it has a marker file in ``output/finished_years``, which is written after its
    data. A partially written year has no marker and is fully overwritten. All years in one call share a
    single scan; use ``max_years`` to split a long backfill across several calls.
    """
    items, folders, address_book = read_mailbox(spark, source)
    extractor = Extractor(folders, address_book, settings)
    finished_years = Location(spark, f"{output}/finished_years").names()
    pending_years = [
        year for year in extractor.archive_years() if str(year) not in finished_years
    ][:max_years]

    Location(spark, f"{output}/messages").make_folder()
    if pending_years:
        extracted_df = extractor.extract_archives(
            repartition_if_needed(items), pending_years
        )
        quarantine.store(extracted_df, f"{output}/messages", archive_year=pending_years)
    for year in pending_years:
        Location(spark, f"{output}/finished_years/{year}").touch()
    return pending_years


def screen(
    spark: SparkSession, source: str, output: str, settings: Settings
) -> ValidationResult:
    """Write the extraction outcome of every item, regardless of folder, to ``output/screening``.

    Malformed items are quarantined with all their columns. Other items keep only ``message_id`` and ``outcome``.
    """
    items, folders, address_book = read_mailbox(spark, source)
    outcome = col("outcome")
    rejected_col = quarantine.build_rejected_column(
        when(outcome.isin(*MALFORMED_REASONS), outcome), *items.columns
    )
    outcomes_df = (
        Extractor(folders, address_book, settings)
        .examine(items)
        .select("message_id", outcome, rejected_col)
    )
    return quarantine.store(outcomes_df, f"{output}/screening")
