"""Exact running counts, including distinct counts."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from mailtally.functions.clock import add_hours, whole_hour
from mailtally.functions.text import digest
from mailtally.operators.materialize import save
from mailtally.plans.extraction import filter_mail_items
from mailtally.plans.report import (
    ADDRESSED_REPLY_FILTER,
    CRM_REPLY_FILTER,
    QUERY_METRICS,
    count_replies_by_area_month,
    to_reply_counts,
)
from mailtally.plans.threads import AREA_KEYS, enrich
from mailtally.settings import Settings
from mailtally.sources.versioned import VersionedTable
from mailtally.streaming.live import LiveTable

_VALUE_BUCKETS = 1024


class DistinctSpec(NamedTuple):
    """A distinct count over ``columns`` for rows matching ``where``. Nulls compare as equal."""

    columns: Sequence[str]
    where: Column


class CountSpec(NamedTuple):
    """Grouping keys and the named conditional and distinct counts to compute per group."""

    keys: Sequence[str]
    rows: Mapping[str, Column]
    distinct: Mapping[str, DistinctSpec]


class AreaMonthReplies(LiveTable):
    """Final and direct reply counts per year, area and month, from a stream of messages."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings):
        super().__init__(spark, path)
        self.table = VersionedTable(spark, f"{path}/counts", [*AREA_KEYS, "month"])
        self._settings = settings

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return count_replies_by_area_month(
            to_reply_counts(enrich(stream_df, self._settings))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveCounts(LiveTable):
    """Running counts for a ``CountSpec``, working around Spark's lack of streaming distinct aggregations.

    Stateful deduplication emits each value once, and each micro-batch increments the counts of the affected groups.
    To avoid skew on hot values, rows are first deduplicated within buckets salted by the ``spread_by`` column.
    """

    def __init__(
        self, spark: SparkSession, path: str, count_spec: CountSpec, spread_by: str
    ):
        super().__init__(spark, path)
        self.table = VersionedTable(spark, f"{path}/counts", count_spec.keys)
        self._tally = count_spec
        self._spread_by = spread_by

    @abstractmethod
    def counted_rows(self, stream_df: DataFrame) -> DataFrame:
        """Return the rows to count, with the columns that the ``CountSpec`` references."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        keys, row_conditions, distinct_specs = self._tally
        input_df = self.counted_rows(stream_df)
        digests = array(
            *(
                when(condition, digest(*columns))
                for columns, condition in distinct_specs.values()
            )
        )
        salt = pmod(xxhash64(self._spread_by), lit(_VALUE_BUCKETS))
        new_values_df = (
            input_df.select(
                *keys,
                salt.alias("_part"),
                posexplode(digests).alias("_entry", "_value"),
            )
            .filter("_value IS NOT NULL")
            .dropDuplicates()
            .drop("_part")
            .dropDuplicates()
            .select(
                *keys,
                *(
                    (col("_entry") == i).alias(name)
                    for i, name in enumerate(distinct_specs)
                ),
            )
        )
        flags_df = input_df.select(
            *keys,
            *(condition.alias(name) for name, condition in row_conditions.items()),
        )
        return new_values_df.unionByName(flags_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = list(self._tally.keys)
        metrics = [*self._tally.rows, *self._tally.distinct]
        counts_df = save(
            batch_df.groupBy(keys).agg(*(count_if(m).alias(m) for m in metrics))
        ).frame
        if self.table.exists(before=batch_id):
            previous_df = self.table.read(before=batch_id).join(counts_df, keys, "semi")
            counts_df = (
                counts_df.unionByName(previous_df)
                .groupBy(keys)
                .agg(*(F.sum(m).alias(m) for m in metrics))
            )
        self.table.upsert(counts_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class HeadlineCounts(LiveCounts):
    """Yearly counts of emails, distinct queries, CRM queries and follow-ups, from a stream of messages."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings):
        always_true = lit(True)
        is_addressed_reply = expr(ADDRESSED_REPLY_FILTER)
        count_spec = CountSpec(
            keys=["archive_year"],
            rows={"emails": always_true, "addressed_replies": is_addressed_reply},
            distinct={
                "distinct_queries": DistinctSpec(["ticket_id"], always_true),
                "crm_queries": DistinctSpec(["ticket_id"], expr(CRM_REPLY_FILTER)),
                "first_replies": DistinctSpec(
                    ["recipients", "ticket_id"], is_addressed_reply
                ),
            },
        )
        super().__init__(spark, path, count_spec, spread_by="sent_at")
        self._settings = settings

    def counted_rows(self, stream_df: DataFrame) -> DataFrame:
        return enrich(stream_df, self._settings)

    def read(self) -> DataFrame:
        return super().read().selectExpr("archive_year", *QUERY_METRICS)


class HourlyArrivals(LiveCounts):
    """Counts of items, distinct emails and late-filed items by hour sent, from a stream of items."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings,
        late_after_hours: int = 24,
    ):
        always_true = lit(True)
        is_late = col("filed_at") > add_hours(col("sent_on"), late_after_hours)
        mail_spec = DistinctSpec(["sent_on", "sender_address", "subject"], always_true)
        spec = CountSpec(
            ["hour_start"],
            {"items": always_true, "late_items": is_late},
            {"distinct_mails": mail_spec},
        )
        super().__init__(spark, path, spec, spread_by="filed_at")
        self._settings = settings

    def counted_rows(self, stream_df: DataFrame) -> DataFrame:
        sent_df = filter_mail_items(stream_df, self._settings).filter(
            "sent_on IS NOT NULL"
        )
        return sent_df.withColumn("hour_start", whole_hour(col("sent_on")))

    def read(self) -> DataFrame:
        return (
            super().read().select("hour_start", "items", "distinct_mails", "late_items")
        )
