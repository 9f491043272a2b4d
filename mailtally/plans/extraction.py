"""Extract mailbox items into the cleaned, classified message table.

With a folder list and an address book of typical size, extraction is a single scan with no shuffle.
"""

from collections.abc import Sequence
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    month,
    when,
)
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from mailtally.functions import paths
from mailtally.functions.clock import whole_second
from mailtally.functions.subjects import clean_subject, is_bounce, parse_subject
from mailtally.functions.text import null_if_missing, remove_substrings
from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import CheckpointedFrame, save
from mailtally.plans.address_book import AddressBook
from mailtally.plans.folders import select_archives, select_tree
from mailtally.schemas import ITEM_SCHEMA, MESSAGE_SCHEMA
from mailtally.settings import Settings
from mailtally.sources.quarantine import build_rejected_column

# Rejection reasons for mail items that cannot be converted to a message.
MALFORMED_REASONS = ("no_subject", "no_body", "no_sent_on", "no_to_text", "bad_ticket")

EXTRACTED_SCHEMA = StructType(
    [
        ITEM_SCHEMA["message_id"],
        StructField("archive_year", IntegerType()),
        *MESSAGE_SCHEMA,
        StructField(
            "rejected", StructType([StructField("reason", StringType()), *ITEM_SCHEMA])
        ),
    ]
)


def filter_mail_items(items: DataFrame, settings: Settings) -> DataFrame:
    """Keep only mail items, dropping receipts, posts and meeting items."""
    return items.filter(col("item_class") == settings.mail_class)


def with_ticket(items: DataFrame, settings: Settings) -> DataFrame:
    """Add ``subject_stem``, ``ticket_id`` and ``is_crm``, which are null if the ticket marker is ``malformed``."""
    return reduce(
        DataFrame.withColumns, _build_ticket_projections(settings), items
    ).drop("_cleaned")


def with_classification(items: DataFrame, settings: Settings) -> DataFrame:
    """Add the timestamp, month, path, area and reply flags. Requires a resolved ``sender`` column.

    A final reply is any mail from the desk to an external address, not only the last in a thread. The direct
    and media flags derive from the folder, so they also apply to incoming mail and are not mutually exclusive.
    """
    return items.withColumns(_build_classification_columns(settings))


def summarize_by_month(messages: DataFrame) -> DataFrame:
    """Summarize extracted messages by archive year and month to validate a load."""
    return messages.groupBy("archive_year", "month").agg(
        count("*").alias("messages"),
        count_if("is_final_reply").alias("final_replies"),
        count_distinct("ticket_id").alias("tickets"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )


class Extractor:
    """Extracts messages using a fixed folder list and address book. Reusable across batches.

    The ``extract_*`` methods return validated DataFrames (see ``sources.quarantine``) with ``message_id`` and
    the message columns. Non-mail items and bounces are dropped; malformed mail is flagged as rejected.
    """

    def __init__(self, folders: DataFrame, address_book: DataFrame, settings: Settings):
        self._folders = folders
        self._book = AddressBook(address_book, settings)
        self._settings = settings

    def examine(self, items: DataFrame) -> DataFrame:
        """Add all derived columns and ``outcome``, which is ``kept`` or the first matching exclusion reason."""
        parsed_items = with_ticket(self._book.with_parties(items), self._settings)
        return with_classification(parsed_items, self._settings).withColumn(
            "outcome", _extraction_outcome(self._settings)
        )

    def extract_tree(
        self, items: DataFrame, root: str, excluded_folders: Sequence[str]
    ) -> DataFrame:
        """Extract the subtree of any listed folder."""
        return self._extract(
            items, [root], save(select_tree(self._folders, root, excluded_folders))
        )

    def extract_year(self, items: DataFrame, year: int) -> DataFrame:
        """Extract one archive and add ``archive_year``. The year selects a folder; send times are not filtered."""
        root = self._settings.archive_root(year)
        selected_folders = select_tree(
            self._folders, root, self._settings.excluded_folders, listed_root=False
        )
        return self._extract(
            items, [root], save(selected_folders.withColumn("archive_year", lit(year)))
        )

    def extract_archives(
        self, items: DataFrame, years: Sequence[int] | None = None
    ) -> DataFrame:
        """Extract all listed archives, or only the given years, in one pass and add ``archive_year``."""
        settings = self._settings
        prefixes = (
            [settings.archive_stem]
            if years is None
            else [settings.archive_root(y) for y in years]
        )
        return self._extract(items, prefixes, self._archive_folders)

    def archive_years(self) -> list[int]:
        """Return the years of the listed archive roots in ascending order."""
        return sorted(row.archive_year for row in self._roots().collect())

    def reconcile(self, items: DataFrame) -> DataFrame:
        """Count ``items`` by ``folder_path`` and ``fate``, which is ``reported`` or the exclusion reason."""
        settings = self._settings
        path = col("folder_path")
        selected_folders = select_archives(self._folders, settings).select(
            path, lit(True).alias("selected")
        )
        status = (
            when(isnull("root"), "outside_archive")
            .when(isnull("listed"), "unlisted_folder")
            .when(isnull("selected") & (path == col("root")), "skipped_root")
            .when(isnull("selected"), "excluded_folder")
            .when(col("outcome") != "kept", col("outcome"))
            .when(paths.is_spam(path, settings), "spam")
            .otherwise("reported")
        )
        return (
            self.examine(items)
            .groupBy("folder_path", "outcome")
            .count()
            .withColumn("archive_year", paths.extract_archive_year(path, settings))
            .join(broadcast(self._roots()), "archive_year", "left")
            .join(self._folders.withColumn("listed", lit(True)), "folder_path", "left")
            .join(selected_folders, "folder_path", "left")
            .groupBy("folder_path", status.alias("fate"))
            .agg(F.sum("count").alias("items"))
        )

    def _roots(self) -> DataFrame:
        """Return the listed archive roots, at most one per four-digit year."""
        path = col("folder_path")
        roots = self._folders.filter(
            length(path) == len(self._settings.archive_root(0))
        )
        year = paths.extract_archive_year(path, self._settings)
        return roots.select(year.alias("archive_year"), path.alias("root")).dropna()

    def _extract(
        self, items: DataFrame, prefixes: Sequence[str], folders: CheckpointedFrame
    ) -> DataFrame:
        # The prefix filter is redundant with the join, but can be pushed down to skip row groups.
        has_prefix = reduce(
            or_, map(col("folder_path").startswith, prefixes), lit(False)
        )
        not_bounce = isnull("subject") | ~is_bounce(col("subject"), self._settings)
        candidates = (
            filter_mail_items(items, self._settings)
            .filter(has_prefix & not_bounce)
            .select(*ITEM_SCHEMA.names)
        )
        joined = SkewedJoin(candidates, "folder_path", ["message_id"]).join(
            folders.frame, folders.bytes
        )
        year_columns = [name for name in joined.columns if name == "archive_year"]
        return self.examine(joined).select(
            "message_id", *year_columns, *_build_validated_columns()
        )

    @cached_property
    def _archive_folders(self) -> CheckpointedFrame:
        return save(select_archives(self._folders, self._settings))


# Building the expressions below takes thousands of JVM calls, so they are cached across batches.


@cache
def _build_ticket_projections(settings: Settings) -> list[dict[str, Column]]:
    stem, ticket_id, is_crm, is_malformed = parse_subject(col("_cleaned"), settings)
    ticket_columns = {"subject_stem": stem, "ticket_id": ticket_id, "is_crm": is_crm}
    return [
        {"_cleaned": clean_subject(col("subject"), settings)},
        {"malformed": is_malformed},
        {
            name: when(~col("malformed"), column)
            for name, column in ticket_columns.items()
        },
    ]


@cache
def _build_classification_columns(settings: Settings) -> dict[str, Column]:
    folder = col("folder_path")
    has_external_recipient = coalesce(col("to_text").contains("@"), lit(False))
    return {
        "sent_at": whole_second(col("sent_on")),
        "month": month("sent_on"),
        "full_path": paths.format_display_path(folder),
        "area": paths.extract_area(paths.format_display_path(folder)),
        "is_final_reply": col("sender").contains(settings.desk_marker)
        & has_external_recipient,
        "is_direct_reply": folder.contains(settings.direct_marker),
        "is_media": folder.contains(settings.media_marker),
    }


@cache
def _extraction_outcome(settings: Settings) -> Column:
    requires_to_text = col("sender").contains(settings.desk_marker) | (
        col("unresolved") > 0
    )
    return (
        when(col("item_class") != settings.mail_class, "not_mail")
        .when(is_bounce(col("subject"), settings), "bounce")
        .when(isnull("subject"), "no_subject")
        .when(isnull("body"), "no_body")
        .when(isnull("sent_on"), "no_sent_on")
        .when(isnull("to_text") & requires_to_text, "no_to_text")
        .when(col("malformed"), "bad_ticket")
        .otherwise("kept")
    )


@cache
def _build_validated_columns() -> list[Column]:
    columns = {name: col(name) for name in MESSAGE_SCHEMA.names} | {
        "subject": col("subject_stem"),
        "recipients": null_if_missing(col("recipients")),
        "body": remove_substrings(col("body"), ['"']),
        "cc": col("cc_text"),
        "conversation_id": null_if_missing(col("conversation_id")),
    }
    reason = when(col("outcome") != "kept", col("outcome"))
    return [
        *(expr.alias(name) for name, expr in columns.items()),
        build_rejected_column(reason, *ITEM_SCHEMA.names),
    ]
