"""Tests for shard balance, contiguous row positions and limited slot movement between shard map versions."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mailtally.llm.sharding import ShardLayout, rebalance_slots
from tests.factories import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    (number, generate_text(number % 1900, 5 + number % 19)) for number in range(2000)
]


def compute_shard_skew(sharded_df) -> float:
    sizes = [size for _, size in sharded_df.groupBy("shard").sum("size").collect()]
    return (max(sizes) - min(sizes)) * len(sizes) / sum(sizes)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    docs_df = documents(
        spark, ROWS + [(-number, generate_text("hot", 14)) for number in range(1, 1000)]
    )
    sharded_df = ShardLayout(spark, str(tmp_path)).rebalance(docs_df, 8).assign(docs_df)
    assert compute_shard_skew(sharded_df) <= 0.005
    shard_count_by_text = Counter(
        text
        for text, _ in collect_sorted_rows(
            sharded_df.select("text", "shard").distinct()
        )
    )
    assert shard_count_by_text.most_common(1) == [(generate_text("hot", 14), 8)]
    assert shard_count_by_text.total() == len(shard_count_by_text) + 7


def test_row_positions_are_contiguous_within_each_shard(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS + EDGE_CASE_ROWS), "size", "shard", "position"
    )
    sharded_df = (
        ShardLayout(spark, str(tmp_path))
        .rebalance(docs_df, 4)
        .assign_and_number(docs_df)
    )
    positions_by_shard = defaultdict(list)
    for shard, position, size, text in collect_sorted_rows(
        sharded_df, "shard", "position", "size", "text"
    ):
        positions_by_shard[shard].append(position)
        assert size == len((text or "").encode()) + 1
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "count") == collect_sorted_rows(
        docs_df, "doc_id", "count"
    )


def test_rebalance_moves_few_slots_and_persists_each_version(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    initial, unchanged, scaled_up, scaled_down = (
        ShardLayout(spark, str(tmp_path)).rebalance(docs_df, num_shards)
        for num_shards in (8, 8, 9, 5)
    )
    assert unchanged.shard_of_slot == initial.shard_of_slot
    assert (
        0
        < sum(
            old != new
            for old, new in zip(initial.shard_of_slot, scaled_up.shard_of_slot)
        )
        < 4096 / 9
    )
    assert set(scaled_down.shard_of_slot) == set(range(5))
    assert (
        compute_shard_skew(scaled_up.assign(docs_df)) <= 0.005
        and compute_shard_skew(scaled_down.assign(docs_df)) <= 0.005
    )

    layout = ShardLayout(spark, str(tmp_path))
    assert (layout.read(0), layout.read(2), layout.read()) == (
        initial,
        scaled_up,
        scaled_down,
    )


@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, 1000)), min_size=8),
    st.integers(1, 8),
)
def test_rebalance_slots_is_locally_optimal(slots, num_shards):
    sizes = dict(enumerate(size for _, size in slots))
    assignments = rebalance_slots(
        [shard for shard, _ in slots], sizes, num_shards, tolerance=0
    )
    loads = [0] * num_shards
    for slot, shard in enumerate(assignments):
        loads[shard] += sizes[slot]
    assert all(
        size == 0 or size >= loads[assignments[slot]] - min(loads)
        for slot, size in sizes.items()
    )


def test_rebalance_accepts_empty_input_and_rejects_zero_shards(spark, tmp_path):
    layout = ShardLayout(spark, str(tmp_path))
    empty_df = documents(spark, [])
    assert layout.rebalance(empty_df, 4).assign_and_number(empty_df).collect() == []
    with pytest.raises(ValueError, match="shards"):
        layout.rebalance(empty_df, 0)
