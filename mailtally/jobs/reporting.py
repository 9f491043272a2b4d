"""Jobs that publish the annual report as ``output/<table>/archive_year=N``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailtally.errors import InvalidInput
from mailtally.jobs.concurrency import run_concurrently
from mailtally.jobs.extraction import extract_year
from mailtally.jobs.loading import load_csv
from mailtally.operators.materialize import save
from mailtally.plans import report, volumes
from mailtally.plans.threads import enrich
from mailtally.settings import Settings
from mailtally.sources.files import Location
from mailtally.sources.message_csv import CSV_DIALECT, list_csv_years
from mailtally.sources.partitions import read_partitions, overwrite_partitions


def publish_report(
    messages_df: DataFrame,
    output: str,
    settings: Settings,
    years: Sequence[int] | None = None,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Write the seven report tables for the given years (default: all), overwriting those years' partitions.

    ``fmt`` is ``parquet``, ``orc``, ``json`` or ``csv``. Returns the published tables, including all stored years.
    """
    spark = messages_df.sparkSession
    _ensure_consistent_format(Location(spark, output), fmt)
    years = report.list_years(messages_df) if years is None else list(years)
    options = CSV_DIALECT if fmt == "csv" else {}

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        path = f"{output}/{name}"
        overwrite_partitions(
            report.sort_report_table(name, df),
            path,
            {"archive_year": years},
            fmt,
            **options,
        )
        return read_partitions(spark, path, df.schema, fmt, **options)

    def checkpoint_all(dfs: list[DataFrame]) -> list[DataFrame]:
        return [
            checkpoint.frame
            for checkpoint in run_concurrently(spark, (partial(save, df) for df in dfs))
        ]

    enriched_df = enrich(messages_df.filter(col("archive_year").isin(years)), settings)
    tables = report.build_report(
        enriched_df,
        report.create_years_df(spark, years),
        settings,
        share=checkpoint_all,
    )
    published_dfs = run_concurrently(
        spark, (partial(publish_table, name, df) for name, df in tables.items())
    )
    return dict(zip(tables, published_dfs, strict=True))


def mailbox_to_report(
    spark: SparkSession,
    source: str,
    output: str,
    year: int,
    settings: Settings,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Extract one archive year to ``output/messages`` and publish its report to ``output/report``."""
    messages_df = extract_year(
        spark, source, output, year, settings, csv=False
    ).accepted
    return publish_report(messages_df, f"{output}/report", settings, [year], fmt)


def csv_to_report(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings,
    fmt: str = "parquet",
    year: int | None = None,
) -> dict[str, DataFrame]:
    """Load message CSV files with ``load_csv`` and publish reports for the loaded years to ``output/report``."""
    messages_df = load_csv(spark, source, output, year).accepted
    is_loaded_year = col("archive_year").isin(
        list_csv_years(spark, source) if year is None else [year]
    )
    return publish_report(
        messages_df.filter(is_loaded_year), f"{output}/report", settings, fmt=fmt
    )


def store_distinct_sketches(
    messages_df: DataFrame, path: str, settings: Settings
) -> DataFrame:
    """Write monthly HyperLogLog sketches for the input's years and return the sketches for all stored years."""
    sketches_df = volumes.build_hll_sketches(enrich(messages_df, settings))
    overwrite_partitions(
        sketches_df, path, {"archive_year": report.list_years(messages_df)}
    )
    return read_partitions(messages_df.sparkSession, path, sketches_df.schema)


def _ensure_consistent_format(output: Location, fmt: str) -> None:
    """Record the report's format on first write and reject any other, since mixed-format tables cannot be read."""
    existing_formats = (output / "_format").names()
    if not existing_formats:
        (output / f"_format/{fmt}").touch()
    elif existing_formats != [fmt]:
        raise InvalidInput(
            f"{output} holds a report in {existing_formats[0]}; publish {fmt} somewhere else"
        )
