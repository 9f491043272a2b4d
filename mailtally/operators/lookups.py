"""Many-to-one lookups on skewed keys, where a single key may account for a third of all rows.

The join strategy depends on the lookup table's measured size. Small tables are broadcast, which avoids
shuffling the large side. Larger tables use a shuffle join with the hot keys salted.
"""

import math
import sys
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from mailtally.functions.constants import constant_lookup
from mailtally.functions.text import digest
from mailtally.operators.frequent import MIN_SHARE, find_frequent_values
from mailtally.operators.materialize import FIELD_BYTES, total_bytes

BROADCAST_THRESHOLD_KEY = "spark.mailtally.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_MAX_INLINE_BYTES = 8 * 2**20
# Salted chunks hash to arbitrary partitions, so the load only balances if each is much smaller than a partition.
_CHUNKS_PER_PARTITION = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def estimate_lookup_bytes(table: DataFrame) -> int:
    """Estimate a lookup table's size in bytes, stopping the scan once it has too many rows to broadcast."""
    row_limit = (
        max(get_broadcast_threshold(table.sparkSession), 0)
        // (FIELD_BYTES * len(table.columns))
        + 1
    )
    return table.coalesce(1).limit(row_limit).agg(total_bytes(table)).first()[0]


class SkewedJoin:
    """The large, skewed side of a many-to-one join on ``key``.

    ``spread_by`` names columns that vary within a hot key. The salt is their hash, so partitioning is
    deterministic across task retries. Use the object as a context manager to join it to several
    tables: the large side is then shuffled at most once and stays cached until the block exits.
    """

    def __init__(self, fact_df: DataFrame, key: str, spread_by: list[str]):
        self._facts = fact_df
        self._key = key
        self._spread_by = spread_by
        self._reused = False

    def __enter__(self) -> "SkewedJoin":
        self._reused = True
        return self

    def __exit__(self, *exc_info: object) -> None:
        if "_salted_facts" in vars(self):
            self._salted_facts.unpersist()

    def join(self, table: DataFrame, table_bytes: int, how: str = "inner") -> DataFrame:
        """Join a table of at most ``table_bytes``; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``."""
        if table_bytes <= get_broadcast_threshold(table.sparkSession):
            return self._facts.join(broadcast(table), self._key, how)
        replicated_df = table.withColumn(
            "_salt", explode(sequence(lit(0), self._salts - 1))
        ).hint("merge")
        return self._salted_facts.join(replicated_df, [self._key, "_salt"], how).drop(
            "_salt"
        )

    @cached_property
    def _partitions(self) -> int:
        return int(self._facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @cached_property
    def _salts(self) -> Column:
        """The number of salt buckets per key, proportional to its row count in a frequent-items sketch."""
        key_hash = xxhash64(self._key).cast("string")
        chunk_share = max(1 / (_CHUNKS_PER_PARTITION * self._partitions), MIN_SHARE)
        hot_keys = find_frequent_values(
            self._facts, key_hash, share=chunk_share
        ).collect()
        get_salt_count = constant_lookup(
            {
                key: math.ceil(count / total / chunk_share)
                for key, count, total in hot_keys
            },
            "int",
        )
        return coalesce(get_salt_count(key_hash), lit(1))

    @cached_property
    def _salted_facts(self) -> DataFrame:
        salted_df = self._facts.withColumn(
            "_salt", pmod(F.hash(*self._spread_by), self._salts)
        )
        if not self._reused:
            return salted_df
        join_keys = [self._key, "_salt"]
        return (
            salted_df.repartition(self._partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )


class ArrayLookup:
    """Maps the elements of array columns through a lookup table with string ``key`` and ``value`` columns.

    A join has to explode the arrays, regroup them and join them back, which shuffles entire rows.
    To avoid that, a small table is inlined in the query plan as a literal and the arrays are mapped in place.
    """

    def __init__(self, table: DataFrame, table_bytes: int):
        self._table = table.select("key", "value")
        self._bytes = table_bytes

    def translate(
        self, df: DataFrame, spread_by: str, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the array ``output_col`` with the lookup value of each ``input_col`` element, or null if unmatched.

        ``spread_by`` names the column to salt on. It should vary among rows with the same array, but need not be unique.
        """
        if self._bytes <= min(
            _MAX_INLINE_BYTES, get_broadcast_threshold(df.sparkSession)
        ):
            return df.withColumn(output_col, transform(input_col, self._inline_value))

        keyed_df = df.withColumn("_array", digest(input_col))
        arrays_df = keyed_df.select("_array", input_col).dropDuplicates(["_array"])
        translated_df = (
            SkewedJoin(
                arrays_df.select(
                    "_array", posexplode(input_col).alias("position", "key")
                ),
                "key",
                ["_array"],
            )
            .join(self._table, self._bytes, "left")
            .groupBy("_array")
            .agg(
                sort_array(collect_list(struct("position", "value")))["value"].alias(
                    "_values"
                )
            )
        )
        joined_df = SkewedJoin(keyed_df, "_array", [spread_by]).join(
            translated_df, sys.maxsize, "left"
        )
        # Null and empty arrays have no elements to look up, so they pass through unchanged.
        return joined_df.withColumn(output_col, coalesce("_values", input_col)).drop(
            "_array", "_values"
        )

    @cached_property
    def _inline_value(self) -> Callable[[Column], Column]:
        return constant_lookup(dict(self._table.collect()), "string")
