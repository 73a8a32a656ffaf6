"""Split a corpus into shards balanced by byte size, co-locating identical texts.

Uses the multiway largest differencing method of Karmarkar and Karp (1982). Each task partitions a
block of groups into one bundle per shard. The bundles become the groups of the next level, and
this recurses until the remaining groups fit in a single task.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from airshed.operators.joins import join_lookup
from airshed.operators.ordering import with_position
from airshed.workspace import Sized, materialize

GROUPS_PER_BLOCK = 4096
# Bytes per row in addition to the text, i.e. the size of the id.
ROW_OVERHEAD = 8
# Number of blocks passed to the next level unmerged. Bundles are all roughly the same size, so
# these small groups are needed to fine-tune the balance.
_UNMERGED_BLOCKS = 2
_TOP_LEVEL_BLOCKS = 4


def assign_shards(
    docs: DataFrame, n_shards: int, groups_per_block: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """Add `size` in bytes, `shard`, and `slot` (contiguous position in the shard, by `doc_id`).

    Rows with identical text share a shard, even if that causes skew. Null texts form one such
    group and count as zero text bytes. Duplicate rows and rows with a null id each get a slot.
    Existing columns with the three new names are replaced; all others are preserved. With fewer
    groups than shards, some shards are empty. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sized_docs = docs.drop("size", "shard", "slot").select(
        struct("*").alias("row"),
        "doc_id",
        xxhash64("text").alias("group"),
        (zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD).alias("size"),
    )
    groups = materialize(sized_docs.groupBy("group").agg(F.sum("size").alias("size")))
    group_shards = _balance_shards(
        groups, n_shards, max(groups_per_block, 4 * n_shards)
    )
    sharded = join_lookup(sized_docs, group_shards, ["group"])
    ranked = with_position(
        sharded, ["doc_id", "group"], ["shard"], "slot", docs.count()
    )
    return ranked.select("row.*", "size", "shard", "slot")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> DataFrame:
    """Assign shards, write a new Parquet dataset partitioned by shard, and read it back."""
    sharded = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _balance_shards(groups: Sized, n_shards: int, groups_per_block: int) -> Sized:
    """Assign each `group` to a `shard`, balancing total `size` across shards."""
    n_blocks = -(-groups.n_rows // groups_per_block)
    if n_blocks <= _TOP_LEVEL_BLOCKS:
        assignments = _partition_blocks(
            groups.rows.withColumn("block", lit(0).cast("long")), n_shards
        )
        return materialize(assignments.select("group", col("part").alias("shard")))

    blocks = groups.rows.withColumn(
        "block", pmod(xxhash64("group", lit(n_blocks)), n_blocks)
    )
    is_unmerged = col("block") < _UNMERGED_BLOCKS
    unmerged = blocks.filter(is_unmerged).select(
        "group", "size", col("group").alias("bundle")
    )
    merged = _partition_blocks(blocks.filter(~is_unmerged), n_shards).select(
        "group", "size", xxhash64("block", "part", lit(groups.n_rows)).alias("bundle")
    )
    members = materialize(merged.unionByName(unmerged)).rows
    bundles = members.groupBy(col("bundle").alias("group")).agg(
        F.sum("size").alias("size")
    )
    bundle_shards = _balance_shards(materialize(bundles), n_shards, groups_per_block)
    bundle_shards = bundle_shards.view(
        lambda df: df.withColumnRenamed("group", "bundle")
    )
    return materialize(
        join_lookup(members, bundle_shards, ["bundle"]).select("group", "shard")
    )


def _partition_blocks(blocks: DataFrame, n_parts: int) -> DataFrame:
    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("group")
        assignments = largest_differencing(block["size"].to_numpy(), n_parts)
        return block.append_column("part", pa.array(assignments, pa.int32()))

    schema = "group long, size long, block long, part int"
    return blocks.groupBy("block").applyInArrow(partition_block, schema)


def largest_differencing(sizes: np.ndarray, n_parts: int) -> np.ndarray:
    """Assign items to `n_parts` subsets with near-equal sums, breaking ties by lowest index.

    Each item starts as its own partial partition. The two partial partitions with the largest
    spread are repeatedly merged, pairing the largest subset of one with the smallest of the other,
    until only one remains.
    """
    n_items = len(sizes)
    n_nodes = max(2 * n_items - 1, 1)
    sorted_sums = np.zeros((n_nodes, n_parts), np.int64)
    sorted_sums[:n_items, -1] = sizes
    spread_heap = [(-size, item) for item, size in enumerate(sizes.tolist())]
    heapq.heapify(spread_heap)
    merges = []
    for node in range(n_items, 2 * n_items - 1):
        (_, left), (_, right) = heapq.heappop(spread_heap), heapq.heappop(spread_heap)
        sums = sorted_sums[left] + sorted_sums[right, ::-1]
        order = sums.argsort(kind="stable")
        sorted_sums[node] = sums[order]
        heapq.heappush(spread_heap, (int(sums[order[0]] - sums[order[-1]]), node))
        merges.append((node, left, right, order))

    assignments = np.empty((n_nodes, n_parts), np.int32)
    assignments[-1] = np.arange(n_parts)[::-1]
    for node, left, right, order in reversed(merges):
        assignments[left, order] = assignments[node]
        assignments[right] = assignments[left, ::-1]
    return assignments[:n_items, -1]
