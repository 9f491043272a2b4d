"""Size-balanced sharding using fixed virtual slots and a persisted, versioned slot-to-shard map.

Each record hashes to a fixed slot. Only the map changes, so rebalancing or changing the number of shards
moves a few whole slots and leaves all other records in place. All record-level operations are
DataFrame expressions; the map, with one row per slot, is updated in plain Python on the driver.

Identical texts share a slot and therefore a shard. The exception is a skewed text whose duplicates would overfill
a shard: its rows are salted by ``doc_id``. There are always fewer skewed texts than shards.
"""

import json
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    inline,
    length,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from mailtally.llm.frames import stored, temporary_steps, text_bytes, temp_column_name
from mailtally.sources.versioned import VersionedTable

# Rows are numbered within about this many blocks, so that no task has to sort a whole shard.
_NUMBERED_BLOCKS = 2**14


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, with the hashes of the skewed texts to salt."""

    version: int
    shards: int
    shard_of_slot: tuple[int, ...]
    spread_texts: tuple[int, ...]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``size`` (the text's UTF-8 byte length plus one), ``virtual_slot`` and ``shard`` columns.

        No shuffle is needed. Rows with the same ID and text are indistinguishable and share a slot.
        """
        slot = _assign_slot(
            _text_hash(), _row_hash(), len(self.shard_of_slot), self.spread_texts
        )
        shard_lookup = _nested_literal(self.shard_of_slot, "array<int>")
        docs_with_slot = docs.withColumns({"size": _row_size(), "virtual_slot": slot})
        return docs_with_slot.withColumn("shard", get(shard_lookup, "virtual_slot"))

    def assign_and_number(self, docs: DataFrame) -> DataFrame:
        """Apply ``assign`` and add ``position``, a consecutive 0-based row index within each shard, in hash order."""
        block_col = temp_column_name()
        offset_col = temp_column_name()
        blocks_per_shard = max(_NUMBERED_BLOCKS // self.shards, 1)
        assigned = self.assign(docs).withColumn(
            block_col, pmod(shiftright(_row_hash(), 32), lit(blocks_per_shard))
        )
        block_offset = F.sum("count").over(
            Window.partitionBy("shard").orderBy(block_col)
        ) - col("count")
        offsets = (
            assigned.groupBy("shard", block_col)
            .count()
            .select("shard", block_col, block_offset.alias(offset_col))
        )
        row_number = F.row_number().over(
            Window.partitionBy("shard", block_col).orderBy(_row_hash(), "doc_id")
        )
        return (
            assigned.join(broadcast(stored(offsets, "offsets")), ["shard", block_col])
            .select(assigned["*"], offset_col)
            .withColumn("position", col(offset_col) + row_number - 1)
            .drop(block_col, offset_col)
        )


class ShardLayout:
    """Version history of a slot map, stored at ``path``. Each version stores only the reassigned slots."""

    def __init__(self, spark: SparkSession, path: str, slots: int = 4096):
        self._spark, self._slots = spark, slots
        self._moves = VersionedTable(spark, f"{path}/slots", ["virtual_slot"])
        self._headers = VersionedTable(spark, f"{path}/versions", [])

    def read(self, version: int | None = None) -> SlotMap:
        """Read the given version of the slot map, or the latest by default."""
        header = self._headers.read(None if version is None else version + 1).first()
        slots = sorted(self._moves.read(header.version + 1).collect())
        return SlotMap(
            header.version,
            header.shards,
            tuple(row.shard for row in slots),
            tuple(header.spread_texts),
        )

    def rebalance(
        self, docs: DataFrame, num_shards: int, tolerance: float = 0.005
    ) -> SlotMap:
        """Measure the bytes in each slot, rebalance the latest map, and commit it as the next version.

        Slots move until the largest and smallest shards differ by at most ``tolerance`` times the mean, or no
        move narrows the gap. For an empty table, slots are assigned round-robin.
        """
        previous_map = self.read() if self._headers.exists() else None
        old_shards = (
            previous_map.shard_of_slot
            if previous_map
            else [slot % max(num_shards, 1) for slot in range(self._slots)]
        )
        if not 1 <= num_shards <= len(old_shards):
            raise ValueError(
                f"The number of shards must lie between 1 and the {len(old_shards)} slots."
            )

        slot_bytes, skewed_hashes = _measure_skew(docs, len(old_shards), num_shards)
        new_shards = rebalance_slots(old_shards, slot_bytes, num_shards, tolerance)

        version = previous_map.version + 1 if previous_map else 0
        moves = [
            {"virtual_slot": slot, "shard": shard}
            for slot, shard in enumerate(new_shards)
            if not previous_map or shard != old_shards[slot]
        ]
        self._moves.upsert(self._table(moves, "virtual_slot int, shard int"), version)
        # Write the header last: a version is not committed until its header exists.
        header = [
            {"version": version, "shards": num_shards, "spread_texts": skewed_hashes}
        ]
        self._headers.replace(
            self._table(header, "version int, shards int, spread_texts array<long>"),
            version,
        )
        return SlotMap(version, num_shards, tuple(new_shards), tuple(skewed_hashes))

    def _table(self, rows: list[dict], schema: str) -> DataFrame:
        return self._spark.range(0, 1, 1, 1).select(
            inline(_nested_literal(rows, f"array<struct<{schema}>>"))
        )


def rebalance_slots(
    shard_of_slot: Sequence[int],
    slot_bytes: Mapping[int, int],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Balance bytes across shards while moving few slots. Shards numbered ``num_shards`` or higher are drained."""
    assignment = list(shard_of_slot)
    loads = [0] * num_shards
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]

    def assign_to_shard(slot: int, shard: int) -> None:
        assignment[slot] = shard
        loads[shard] += slot_bytes.get(slot, 0)
        insort(slots_by_shard[shard], (slot_bytes.get(slot, 0), slot))

    def find_least_loaded() -> int:
        return min(
            range(num_shards),
            key=lambda shard: (loads[shard], len(slots_by_shard[shard])),
        )

    for slot in sorted(
        range(len(assignment)),
        key=lambda slot: (assignment[slot] >= num_shards, -slot_bytes.get(slot, 0)),
    ):
        assign_to_shard(
            slot,
            assignment[slot] if assignment[slot] < num_shards else find_least_loaded(),
        )

    allowed_gap = tolerance * sum(loads) / num_shards
    source_shards = set(range(num_shards))
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), find_least_loaded()
        gap = loads[source] - loads[target]
        if gap <= allowed_gap:
            break
        # Moving any slot smaller than the gap narrows it; a slot of exactly half the gap closes it.
        half_gap_index = bisect_left(slots_by_shard[source], (gap / 2, 0))
        candidates = [
            entry
            for entry in slots_by_shard[source][
                max(half_gap_index - 1, 0) : half_gap_index + 1
            ]
            if 0 < entry[0] < gap
        ]
        if not candidates:
            source_shards.remove(source)
            continue
        size, slot = min(candidates, key=lambda entry: abs(entry[0] - gap / 2))
        slots_by_shard[source].remove((size, slot))
        loads[source] -= size
        assign_to_shard(slot, target)
        source_shards.add(target)
    return assignment


def _measure_skew(
    docs: DataFrame, slots: int, num_shards: int
) -> tuple[dict[int, int], list[int]]:
    """Return the bytes per slot and the hashes of skewed texts that need salting, scanning the texts only once."""
    with temporary_steps(docs.sparkSession) as store:
        sizes = store(
            docs.select(
                _text_hash().alias("text"),
                _row_hash().alias("row"),
                _row_size().alias("size"),
            ),
            "sizes",
        )
        mean_shard_bytes = (sizes.agg(F.sum("size")).first()[0] or 0) / num_shards
        skewed_texts = (
            sizes.groupBy("text")
            .agg(F.sum("size").alias("size"))
            .filter(col("size") > mean_shard_bytes)
        )
        skewed_hashes = sorted(row.text for row in skewed_texts.collect())
        slot = _assign_slot(col("text"), col("row"), slots, skewed_hashes)
        return dict(sizes.groupBy(slot).sum("size").collect()), skewed_hashes


def _row_size() -> Column:
    return length(text_bytes()).cast("long") + 1


def _text_hash() -> Column:
    return xxhash64(text_bytes())


def _row_hash() -> Column:
    return xxhash64(_text_hash(), "doc_id")


def _assign_slot(
    text_hash: Column, row_hash: Column, slots: int, skewed_hashes: Sequence[int]
) -> Column:
    return pmod(
        when(text_hash.isin(*skewed_hashes), row_hash).otherwise(text_hash), lit(slots)
    ).cast("int")


def _nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested value as a single literal in the query plan."""
    return from_json(lit(json.dumps(value)), data_type)
