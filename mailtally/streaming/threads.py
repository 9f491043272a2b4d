"""Incrementally updated thread tables, built from a stream of messages that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import StructType

from mailtally.functions.clock import add_hours
from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import CheckpointedFrame, save
from mailtally.plans.threads import THREAD_KEYS, enrich, spans, filter_threaded
from mailtally.settings import Settings
from mailtally.sources.versioned import VersionedTable
from mailtally.streaming.live import LiveTable

_REPLY_LOG_SCHEMA = (
    StructType()
    .add("archive_year", "integer")
    .add("thread_key", "string")
    .add("replied_at", "timestamp_ntz")
    .add("bucket", "integer")
)


class ThreadDurations(LiveTable):
    """Size, time span and weekend-adjusted duration per thread. Each micro-batch upserts only the affected threads."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings):
        super().__init__(spark, path)
        self.table = VersionedTable(spark, f"{path}/threads", THREAD_KEYS)
        self._settings = settings

    def changes(self, stream_df: DataFrame) -> DataFrame:
        count_exprs = count("*").alias("messages"), count_if("is_final_reply").alias(
            "final_replies"
        )
        return spans(
            filter_threaded(enrich(stream_df, self._settings)),
            THREAD_KEYS,
            *count_exprs,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class OverdueThreads(LiveTable):
    """Alerts for threads whose first question received no final reply by the deadline.

    The single-row ``clock`` table tracks the latest send time, so a thread can become overdue without new messages.
    The state store holds each thread's earliest question and earliest reply, and each micro-batch upserts only the
    affected threads into ``alerts``. The earliest reply is the answer unless it precedes the question. Only for
    those threads is the ``replies`` log of reply times read, with the scan pruned to their buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings,
        due_after_hours: int = 48,
        reply_buckets: int = 16,
    ):
        super().__init__(spark, path)
        self.alerts = VersionedTable(spark, f"{path}/alerts", THREAD_KEYS)
        self.clock = VersionedTable(spark, f"{path}/clock", keys=[])
        self.replies = VersionedTable(
            spark,
            f"{path}/replies",
            [],
            partition_by=["bucket"],
            schema=_REPLY_LOG_SCHEMA,
        )
        self._settings = settings
        self._due_after_hours = due_after_hours
        self._reply_buckets = reply_buckets

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Questions and final replies update their thread's aggregate; final replies also emit a reply log row.
        # Other messages only advance event time.
        thread_key = expr("if(is_question OR is_final_reply, thread_key, NULL)")
        reply_times = expr(
            "if(is_final_reply AND thread_key IS NOT NULL, array(NULL, sent_at), array(NULL))"
        )
        return (
            enrich(stream_df, self._settings)
            .withColumn("thread_key", thread_key)
            .withColumn("replied_at", explode(reply_times))
            .groupBy(*THREAD_KEYS, "replied_at")
            .agg(
                expr("min(sent_at) FILTER (WHERE is_question) AS asked_at"),
                expr("min(sent_at) FILTER (WHERE is_final_reply) AS answered_at"),
                expr("max(sent_at) AS now"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        has_early_reply = expr(
            "thread_key IS NOT NULL AND (answered_at < asked_at) IS TRUE"
        )
        batch = save(
            batch_df, early_buckets=collect_set(when(has_early_reply, self._bucket()))
        )
        replies_df = batch.frame.filter("replied_at IS NOT NULL").select(
            *THREAD_KEYS, "replied_at", self._bucket()
        )
        self.replies.upsert(replies_df.hint("rebalance", "bucket"), batch_id)

        threads_df = (
            filter_threaded(batch.frame)
            .filter("asked_at IS NOT NULL")
            .select(*THREAD_KEYS, "asked_at", "answered_at")
        )
        if batch.observed["early_buckets"]:
            threads_df = threads_df.filter(~has_early_reply).unionByName(
                self._answers_from_log(threads_df.filter(has_early_reply), batch)
            )
        due_at = add_hours(col("asked_at"), self._due_after_hours).alias("due_at")
        self.alerts.upsert(
            threads_df.select(*THREAD_KEYS, "asked_at", due_at, "answered_at"), batch_id
        )

        event_times_df = batch.frame.select("now")
        if self.clock.exists(before=batch_id):
            event_times_df = event_times_df.union(self.clock.read(before=batch_id))
        self.clock.replace(event_times_df.agg(F.max("now").alias("now")), batch_id)

    def read(self) -> DataFrame:
        is_due = col("due_at") < self.clock.read().scalar()
        return self.alerts.read().filter(
            is_due & expr("answered_at IS NULL OR answered_at > due_at")
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*THREAD_KEYS), lit(self._reply_buckets)).alias("bucket")

    def _answers_from_log(
        self, threads_df: DataFrame, batch: CheckpointedFrame
    ) -> DataFrame:
        join_key = struct(*THREAD_KEYS).alias("thread")
        questions_df = threads_df.select(join_key, "asked_at")
        reply_log_df = self.replies.read().filter(
            col("bucket").isin(*batch.observed["early_buckets"])
        )
        return (
            SkewedJoin(
                reply_log_df.select(join_key, "replied_at"), "thread", ["replied_at"]
            )
            .join(questions_df, batch.bytes)
            .filter("replied_at >= asked_at")
            .unionByName(questions_df, allowMissingColumns=True)
            .groupBy("thread", "asked_at")
            .agg(F.min("replied_at").alias("answered_at"))
            .select("thread.*", "asked_at", "answered_at")
        )
