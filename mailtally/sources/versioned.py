"""A versioned Parquet table with atomic upserts, for clusters without a table format."""

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from mailtally.operators.ranking import latest_per_key
from mailtally.sources.files import Location

_SINCE_PREFIX = "since"


class _Version(NamedTuple):
    number: int
    kind: str
    folder: str

    @property
    def since(self) -> int:
        """The earliest version number that this version covers."""
        if self.kind.startswith(_SINCE_PREFIX):
            return int(self.kind.removeprefix(_SINCE_PREFIX))
        return 0 if self.kind == "full" else self.number


class VersionedTable:
    """A merge-on-read table stored as a full snapshot plus subsequent upserts.

    Each write goes to a new directory and becomes visible only once its commit marker is in ``_commits``. An
    interrupted run therefore leaves the table unchanged, and an upsert writes only the changed rows.
    After ``max_upserts`` upserts, the next one is compacted with the latest versions, starting at the oldest
    that is no larger than all later ones combined. This keeps reads cheap and rewrites a large table only
    when it doubles in size.

    A table without ``keys`` is append-only. A table partitioned with ``partition_by`` requires an explicit
    ``schema``, with the partition columns last.

    Concurrent writers are not supported. Nothing is ever deleted; ``superseded`` lists what is safe to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_upserts: int = 16,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        self._spark = spark
        self._home = Location(spark, path)
        self._keys = list(keys)
        self._max_upserts = max_upserts
        self._partition_by = list(partition_by)
        self._schema = schema

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version is committed, considering only those below ``before`` if given."""
        return bool(self._live_versions(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as it was before the given version."""
        versions = self._live_versions(before)
        if not versions:
            raise FileNotFoundError(f"No table has been stored at {self._home}.")
        base_df, *upsert_dfs = (self._load(version) for version in versions)
        return self._merged(base_df, upsert_dfs)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``.

        Streaming jobs pass their batch ID as ``version`` so that replaying a batch is idempotent.
        """
        self._commit(df, "full", version)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` by key. Keys must be non-null and unique within ``df``."""
        live_versions = self._live_versions(version)
        if len(live_versions) <= self._max_upserts:
            self._commit(df, "upsert", version)
            return

        sizes = [(self._home / v.folder).total_bytes() for v in live_versions]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(live_versions) - 1,
        )
        base_df, *upsert_dfs = map(self._load, live_versions[start:])
        kind = f"{_SINCE_PREFIX}{live_versions[start].since}" if start else "full"
        merged_df = self._merged(base_df, [*upsert_dfs, df.persist()])
        self._commit(merged_df.hint("rebalance", *self._partition_by), kind, version)
        df.unpersist()

    def compact(self) -> None:
        """Write a full snapshot, e.g. after a very large upsert. Do not use on a table written by a stream."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """List the directories that neither the current nor the previous version needs."""
        live_versions = self._live_versions()
        if not live_versions:
            return []
        latest = live_versions[-1].number
        retained = {
            version.number for version in live_versions + self._live_versions(latest)
        }
        stored_versions = map(_parse, filter(_is_version, self._home.names()))
        return [
            f"{self._home}/{v.folder}"
            for v in stored_versions
            if v.number < latest and v.number not in retained
        ]

    def _merged(self, base_df: DataFrame, upsert_dfs: list[DataFrame]) -> DataFrame:
        if not (upsert_dfs and self._keys):
            return reduce(DataFrame.unionByName, upsert_dfs, base_df)
        sequenced_dfs = (
            df.withColumn("_order", lit(order)) for order, df in enumerate(upsert_dfs)
        )
        changes_df = reduce(DataFrame.unionByName, sequenced_dfs)
        unchanged_df = base_df.join(changes_df.select(*self._keys), self._keys, "anti")
        if len(upsert_dfs) > 1:
            changes_df = latest_per_key(changes_df, self._keys, ["_order"])
        return unchanged_df.unionByName(changes_df.drop("_order")).select(
            *base_df.columns
        )

    def _commit(self, df: DataFrame, kind: str, version_number: int | None) -> None:
        if version_number is None:
            version_number = max(
                (version.number + 1 for version in self._live_versions()), default=0
            )
        version_dir = f"{version_number:010d}-{kind}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._home}/{version_dir}", partitionBy=self._partition_by)
        (self._home / f"_commits/{version_dir}").touch()
        self._schema = df.schema

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """Return the versions not covered by a later one. If a version was written twice, either attempt is used."""
        commit_markers = filter(_is_version, (self._home / "_commits").names())
        live_versions: list[_Version] = []
        for version in {
            version.number: version for version in map(_parse, commit_markers)
        }.values():
            if before is None or version.number < before:
                live_versions = [
                    *(
                        earlier
                        for earlier in live_versions
                        if earlier.number < version.since
                    ),
                    version,
                ]
        return live_versions

    def _load(self, version: _Version) -> DataFrame:
        reader = (
            self._spark.read
            if self._schema is None
            else self._spark.read.schema(self._schema)
        )
        df = reader.parquet(f"{self._home}/{version.folder}")
        self._schema = df.schema
        return df


def _is_version(name: str) -> bool:
    return name[0].isdigit()


def _parse(name: str) -> _Version:
    number, kind, _ = name.split("-")
    return _Version(int(number), kind, name)
