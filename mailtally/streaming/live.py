"""Base class for streaming jobs with a checkpoint, an output table and idempotent writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailtally.session import session_settings
from mailtally.sources.files import Location

# Mail can be filed months late, so there are no watermarks and state is never evicted. Unless the session
# overrides these defaults, state is stored off-heap in RocksDB and each micro-batch uploads only its changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Renames are already atomic on a mounted file system, where Spark's default manager spawns a process per file.
_MOUNTED_STORAGE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class LiveTable(ABC):
    """A table at ``path`` that a streaming query updates after every micro-batch.

    To resume a stopped query, restart it with the same path. Spark replays the in-flight batch
    with the same rows and batch ID, and ``store`` replaces the output of the first attempt.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, stream_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the streaming query. Keyword arguments, such as ``availableNow=True``, configure the trigger."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        is_mounted = Location(self.spark, self.path).mounted_path() is not None
        defaults = _STATE_STORE_DEFAULTS | (
            _MOUNTED_STORAGE_DEFAULTS if is_mounted else {}
        )
        with session_settings(self.spark, defaults, override=False):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the changed rows that each micro-batch emits."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``changes`` to the output table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""
