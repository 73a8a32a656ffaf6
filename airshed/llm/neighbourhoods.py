"""Initial partitioning for the Jaccard join: group sets by pivots they share rare shingles with.

Unrelated texts are all at distance 1 from each other and from any pivot, so distance alone cannot
partition a corpus. The first split therefore uses prefix filtering (Chaudhuri et al., 2006): under
any global shingle ordering, two sets with similarity at least `t` share a shingle within the first
`1 - t` fraction of each. Rare shingles sort first, and a shingle's pivot is the minimum ID of the
sets containing it. Each set is assigned to the regions of its prefix shingles' pivots, so every
matching pair shares a region, and a set with no shared prefix shingles is assigned to none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline

from airshed.llm.arrays import (
    expand_segments,
    find_sorted,
    pack_binary,
    with_memory_release,
    run_offsets,
    stable_argsort,
    slice_text_batches,
    unpack_binary,
)
from airshed.llm.corpus import DOC_KEY, estimate_bucket_count
from airshed.llm.shingles import ShingleSets

SHINGLES_PER_BUCKET = 2_000_000
# Very common shingles would skew their buckets, so they are detected by sampling and looked up
# map-side. The sample only affects which code path handles a shingle, not the resulting links.
SAMPLED_SHARE = 1 / 64
MIN_SAMPLED_COPIES = 4
MAX_COMMON_SHINGLES = 250_000

_MORE_THAN_ANY_COUNT = 2**60
_LEAST_LONG = -(2**63)

# An equivalence class groups the `n` shingles of a set that have the same `frequency` and `pivot`.
_CLASSES_TYPE = "array<struct<frequency: long, pivot: long, n: long>>"
_PROFILE_SCHEMA = (
    f"doc_id long, version long, set_id long, n_shingles long, common {_CLASSES_TYPE}"
)


@dataclass(frozen=True)
class CommonShingles:
    """Lookup table of up to `MAX_COMMON_SHINGLES` sorted hashes with their frequencies and pivots.

    Common shingles sort last in the global ordering. Their pivots have the sign bit set, so their
    large regions take precedence when a pair appears in several regions.
    """

    hashes: np.ndarray
    frequency: np.ndarray
    pivot: np.ndarray

    @classmethod
    def sampled_from(cls, texts: DataFrame, shingle_words: int) -> "CommonShingles":
        top_shingles = (
            texts.sample(SAMPLED_SHARE, seed=0)
            .mapInArrow(
                partial(_explode_shingles, shingle_words), "hash long, set_id long"
            )
            .groupBy("hash")
            .agg(count("*").alias("n"), F.min("set_id").alias("pivot"))
            .filter(col("n") >= MIN_SAMPLED_COPIES)
            .orderBy(desc("n"), "hash")
            .limit(MAX_COMMON_SHINGLES)
            .toArrow()
        )
        hashes, counts, pivots = (column.to_numpy() for column in top_shingles.columns)
        order = np.argsort(hashes.view(np.uint64))
        return cls(
            hashes.view(np.uint64)[order],
            counts[order] + _MORE_THAN_ANY_COUNT,
            pivots[order] + _LEAST_LONG,
        )


def profile_sets(
    texts: DataFrame, common: CommonShingles, shingle_words: int
) -> DataFrame:
    """Return each row's `DOC_KEY`, `set_id`, `n_shingles` and `common` shingle classes."""
    return texts.mapInArrow(
        partial(_compute_profiles, common, shingle_words), _PROFILE_SCHEMA
    )


def find_pivots(
    texts: DataFrame,
    sets: DataFrame,
    common: CommonShingles,
    shingle_words: int,
    threshold_pct: int,
) -> DataFrame:
    """Return the distinct (`set_id`, `pivot`) pairs from each set's prefix at `threshold_pct`.

    `sets` holds the profile of each distinct set and its number of `copies` in `texts`.
    """
    total_shingles = sets.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    n_buckets = estimate_bucket_count(
        texts.sparkSession, total_shingles, SHINGLES_PER_BUCKET
    )
    rare_classes = (
        texts.mapInArrow(
            partial(_build_postings, common, shingle_words, n_buckets),
            "bucket long, keys binary, set_ids binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            with_memory_release(_shared_classes),
            "set_id long, frequency long, pivot long, n long",
        )
    )
    # Rare shingles are emitted once per copy of a set, so scale the other counts to match.
    copies = col("copies")
    common_classes = sets.select("set_id", "copies", inline("common")).select(
        "set_id", "frequency", "pivot", (col("n") * copies).alias("n")
    )
    suffix_window = Window.partitionBy("set_id").orderBy(
        desc("frequency"), desc("pivot")
    )
    return (
        rare_classes.unionByName(common_classes)
        .groupBy("set_id", "frequency", "pivot")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_from_here", F.sum("n").over(suffix_window))
        .join(sets.select("set_id", "n_shingles", "copies"), "set_id")
        .filter(100 * col("n_from_here") >= threshold_pct * col("n_shingles") * copies)
        .select("set_id", "pivot")
        .distinct()
    )


def _explode_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = ShingleSets.of(batch["text"], shingle_words)
        set_ids = np.repeat(sets.ids(), sets.sizes)
        yield pa.record_batch({"hash": sets.hashes.view(np.int64), "set_id": set_ids})


def _compute_profiles(
    common: CommonShingles, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = ShingleSets.of(batch["text"], shingle_words)
        lookup_indices = find_sorted(common.hashes, sets.hashes)
        common_positions = np.flatnonzero(lookup_indices >= 0)
        classes = _count_rows(
            row=np.searchsorted(sets.bounds, common_positions, "right") - 1,
            frequency=common.frequency[lookup_indices[common_positions]],
            pivot=common.pivot[lookup_indices[common_positions]],
        ).sort_by("row")
        offsets = np.searchsorted(classes["row"].to_numpy(), np.arange(len(batch) + 1))
        classes_by_row = pa.ListArray.from_arrays(
            offsets, classes.drop_columns("row").to_struct_array()
        )
        yield (
            batch.select(DOC_KEY)
            .append_column("set_id", pa.array(sets.ids()))
            .append_column("n_shingles", pa.array(sets.sizes))
            .append_column("common", classes_by_row)
        )


def _build_postings(
    common: CommonShingles,
    shingle_words: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield (shingle key, set ID) postings for rare shingles, one packed row per bucket and batch.

    Within a bucket, shingles are keyed by 32 bits of their hash. Collisions inflate frequencies,
    which only changes the shingle ordering and never loses a match.
    """
    for batch in slice_text_batches(batches):
        sets = ShingleSets.of(batch["text"], shingle_words)
        is_rare = find_sorted(common.hashes, sets.hashes) < 0
        hashes = sets.hashes[is_rare]
        set_ids = np.repeat(sets.ids(), sets.sizes)[is_rare]
        buckets = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
        order = stable_argsort(buckets)
        offsets = run_offsets(buckets[order])
        yield pa.record_batch(
            {
                "bucket": buckets[order[offsets[:-1]]],
                "keys": pack_binary(hashes.astype(np.uint32)[order], offsets),
                "set_ids": pack_binary(set_ids[order], offsets),
            }
        )


def _shared_classes(bucket: pa.Table) -> pa.Table:
    """Return the equivalence classes of a bucket's shingles that occur in several distinct sets."""
    keys, _ = unpack_binary(bucket["keys"], np.uint32)
    order = stable_argsort(keys)
    set_ids = unpack_binary(bucket["set_ids"], np.int64)[0][order]
    offsets = run_offsets(keys[order])
    min_set_ids = np.minimum.reduceat(set_ids, offsets[:-1])
    shared_indices = np.flatnonzero(
        min_set_ids < np.maximum.reduceat(set_ids, offsets[:-1])
    )
    frequency = np.diff(offsets)[shared_indices]
    shingle_indices, positions = expand_segments(frequency)
    # Bin frequencies on a log2 scale to keep the number of classes per set small.
    return pa.table(
        _count_rows(
            set_id=set_ids[offsets[shared_indices][shingle_indices] + positions],
            frequency=np.frexp(frequency - 1)[1].astype(np.int64)[shingle_indices],
            pivot=min_set_ids[shared_indices][shingle_indices],
        )
    )


def _count_rows(**columns: np.ndarray) -> pa.RecordBatch:
    """Group by the given columns and return each distinct row with its count `n`."""
    grouped = pa.table(columns).group_by(list(columns), use_threads=False)
    counts = grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})
    return pa.record_batch(
        {name: counts[name].combine_chunks() for name in [*columns, "n"]}
    )
