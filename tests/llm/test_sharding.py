"""Tests that sharding preserves all rows, co-locates duplicates and balances shard sizes."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from airshed.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df


def compute_partition_sizes(sizes: list[int], n_partitions: int) -> list[int]:
    partition_ids = largest_differencing(np.array(sizes, np.int64), n_partitions)
    return sorted(np.bincount(partition_ids, sizes, n_partitions).astype(int).tolist())


def test_largest_differencing_matches_known_partitions():
    assert compute_partition_sizes([8, 7, 6, 5, 4], 2) == [14, 16]
    assert compute_partition_sizes([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert compute_partition_sizes([5], 3) == [0, 0, 5]


def test_largest_differencing_has_less_skew_than_greedy_partitioning():
    sizes = Random(9).sample(range(10**9), 500)
    greedy_sizes = [0] * 6
    for size in sorted(sizes, reverse=True):
        greedy_sizes[greedy_sizes.index(min(greedy_sizes))] += size
    assert 10 * np.ptp(compute_partition_sizes(sizes, 6)) < np.ptp(greedy_sizes)


@pytest.mark.parametrize("groups_per_block", [4096, 40])
def test_shards_are_complete_balanced_and_contiguous(
    spark, tmp_path, as_if_large, groups_per_block
):
    rng = Random(10)
    texts = [f"{n} " + "é" * rng.randint(0, 600) for n in range(1200)] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(texts + ["a much copied text " * 9] * 600),
        (None, None),
        (0, texts[0]),
    ]
    docs_df = make_documents_df(spark, rows)

    if groups_per_block == 4096:
        sharded_df = write_shards(docs_df, 6, str(tmp_path / "shards"))
    else:
        sharded_df = assign_shards(docs_df, 6, groups_per_block)

    result = sharded_df.select(
        "doc_id", "text", "group", "size", "shard", "slot"
    ).collect()
    expected = [(i, text, "clash", len((text or "").encode()) + 8) for i, text in rows]
    assert_same_rows([row[:4] for row in result], expected)
    assert len({(row.text, row.shard) for row in result}) == len(
        {row.text for row in result}
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in result:
        shard_sizes[row.shard] += row["size"]
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(shard_sizes) == list(range(6))
    assert max(shard_sizes.values()) < 1.002 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
