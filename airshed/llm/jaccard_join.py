"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated before the join. Candidate sets are grouped into regions by
pivot (`neighbourhoods`). Regions too large for one task are recursively partitioned into Voronoi
cells with triangle-inequality windows, and the recursion continues within each task (`voronoi`).
Matching pairs are never materialized: a region emits a link count and one edge per member.

Shingles and sets are identified by 64-bit hashes, so the result is exact barring hash collisions.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    expr,
    first,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from airshed.llm.arrays import (
    pack_binary,
    with_memory_release,
    slice_text_batches,
    unpack_binary,
)
from airshed.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    estimate_bucket_count,
    prepare_texts,
    join_on_doc_key,
    exclude_documents,
)
from airshed.llm.neighbourhoods import CommonShingles, find_pivots, profile_sets
from airshed.llm.shingles import ShingleSets
from airshed.llm.voronoi import (
    DIRECT_MEMBERS,
    N_PIVOTS,
    Link,
    Member,
    Region,
    join,
    split,
)
from airshed.operators.components import connected_components
from airshed.operators.joins import broadcast_if_small, join_lookup, union_all
from airshed.workspace import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
MEMBERS_PER_TASK = 1_000
# Number of shingles that adds one to a member's weight when sizing tasks.
_SHINGLES_PER_MEMBER = 2_000

_MEMBER_SCHEMA = (
    "region long, set_id long, copies long, shingles binary, tags array<long>"
)
_LINK_SCHEMA = "set_id long, connected_to long, n_links long"


def jaccard_join(
    docs: DataFrame,
    threshold_pct: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    members_per_task: int = MEMBERS_PER_TASK,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold_pct`%.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum ID in its
    connected component) and `n_links` (the number of other rows it matches, including duplicates).

    The threshold is inclusive. Null, empty and blank texts match nothing. Duplicate rows match
    each other. Rows with a null ID are matched normally but never supply a component ID. Empty
    input produces empty output.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    return _cluster_documents(
        docs, threshold_pct, shingle_words, members_per_task
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the minimum `doc_id`, unchanged, from each `jaccard_join` component.

    Null IDs sort last, and ties are broken by hash. Unlinked rows are all kept, even if their IDs
    are shared or null. Exact duplicates are reduced to one row.
    """
    clustered = _cluster_documents(
        docs, MIN_SIMILARITY_PERCENT, SHINGLE_WORDS, MEMBERS_PER_TASK
    )
    is_leader = equal_null("doc_id", "leader.doc_id") & equal_null(
        "version", "leader.version"
    )
    key_counts = clustered.groupBy(
        *DOC_KEY, (isnull("leader") | is_leader).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT leads")).rows
    unique_docs = exclude_documents(docs, duplicate_keys)
    duplicate_leaders = materialize(duplicate_keys.filter("leads").select(*DOC_KEY))
    if not duplicate_leaders.n_rows:
        return unique_docs
    canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    duplicate_groups = join_on_doc_key(with_doc_key(docs), duplicate_leaders).groupBy(
        *DOC_KEY
    )
    return unique_docs.union(duplicate_groups.agg(canonical_row).select("row.*"))


def _cluster_documents(
    docs: DataFrame, threshold_pct: int, shingle_words: int, members_per_task: int
) -> DataFrame:
    """Return each row's `DOC_KEY` and `n_shingles`, plus `n_links` and `leader` if it is linked."""
    texts = prepare_texts(docs)
    common = CommonShingles.sampled_from(texts, shingle_words)
    profiles = materialize(profile_sets(texts, common, shingle_words)).rows

    def find_clusters() -> DataFrame:
        sets = materialize(_distinct_sets(profiles)).rows
        pivots = materialize(
            find_pivots(texts, sets, common, shingle_words, threshold_pct)
        ).rows
        members = _assign_initial_regions(texts, sets, pivots, shingle_words)
        return _cluster_sets(
            sets, _join_regions(members, threshold_pct, members_per_task)
        )

    clusters = materialize_with_cleanup(docs.sparkSession, find_clusters)
    return join_lookup(profiles.drop("common"), clusters, ["set_id"], "left")


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, recording the count (`copies`) and first document (`example`)."""
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOC_KEY)
    return (
        profiles.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("example"),
            first("common").alias("common"),
        )
    )


def _assign_initial_regions(
    texts: DataFrame, sets: DataFrame, pivots: DataFrame, shingle_words: int
) -> DataFrame:
    """Assign each set to one region per shared pivot, tagged with its lower-valued pivots."""
    shared_pivots = pivots.groupBy("pivot").count().filter("count > 1").select("pivot")
    candidates = (
        join_lookup(pivots, materialize(shared_pivots), ["pivot"])
        .groupBy("set_id")
        .agg(sort_array(collect_list("pivot")).alias("pivots"))
        .join(sets, "set_id")
        .select("example.doc_id", "example.version", "set_id", "copies", "pivots")
    )
    shingled = join_on_doc_key(texts, materialize(candidates)).mapInArrow(
        partial(_with_shingles, shingle_words),
        "set_id long, copies long, pivots array<long>, shingles binary",
    )
    return (
        shingled.dropDuplicates(["set_id"])
        .select("*", posexplode("pivots").alias("rank", "region"))
        .withColumn("tags", F.slice("pivots", 1, "rank"))
        .select("region", *Member._fields)
    )


def _with_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = ShingleSets.of(batch["text"], shingle_words)
        passthrough = batch.select(["set_id", "copies", "pivots"])
        yield passthrough.append_column(
            "shingles", pack_binary(sets.hashes, sets.bounds)
        )


def _join_regions(
    members: DataFrame, threshold_pct: int, members_per_task: int
) -> DataFrame:
    """Return all `Link` rows, joining small regions and splitting large ones on each iteration."""
    weight = 1 + expr(f"octet_length(shingles) DIV {8 * _SHINGLES_PER_MEMBER}")
    links, ball_members = [], []
    while True:
        materialized = materialize(members.withColumn("weight", weight)).rows
        members = materialized.filter("weight IS NOT NULL")
        ball_members.append(materialized.filter("weight IS NULL"))
        regions = materialize(_unresolved_regions(members))
        is_large = (col("total") > members_per_task) & (col("n") > DIRECT_MEMBERS)
        total_weights = dict(regions.rows.groupBy(is_large).sum("total").collect())
        unresolved = join_lookup(members, regions, ["region"])

        n_tasks = estimate_bucket_count(
            members.sparkSession, total_weights.get(False, 0), members_per_task
        )
        links.append(
            _join_small_regions(unresolved.filter(~is_large), threshold_pct, n_tasks)
        )
        if True not in total_weights:
            return materialize(
                union_all([*links, _join_balls(union_all(ball_members))])
            ).rows
        n_parts = ceil(col("total") / members_per_task)
        members = _split_large_regions(
            unresolved.filter(is_large).withColumn("n_parts", n_parts), threshold_pct
        )


def _unresolved_regions(members: DataFrame) -> DataFrame:
    """Return the size `n` and `total` weight of multi-member regions with no tag common to all."""
    tags = explode(array_append("tags", lit(None).cast("long")))
    by_region_tag = members.select("region", "weight", tags.alias("tag")).groupBy(
        "region", "tag"
    )
    return (
        by_region_tag.agg(count("*").alias("n"), F.sum("weight").alias("total"))
        .groupBy("region")
        .agg(
            F.max("n").alias("n"),
            F.max("total").alias("total"),
            F.max(when(col("tag").isNull(), 1).otherwise(col("n"))).alias("n_settled"),
        )
        .filter("n > n_settled")
    )


def _join_small_regions(
    members: DataFrame, threshold_pct: int, n_tasks: int
) -> DataFrame:
    def join_task_regions(table: pa.Table) -> pa.Table:
        by_region: dict[int, list[Member]] = {}
        for region_id, member in zip(table["region"].to_pylist(), _from_arrow(table)):
            by_region.setdefault(region_id, []).append(member)
        links = [
            link
            for region in by_region.items()
            for link in join(Region(*region), threshold_pct)
        ]
        return pa.table(
            dict(zip(Link._fields, np.array(links, np.int64).reshape(-1, 3).T))
        )

    tasks = members.select(
        "region", *Member._fields, pmod("region", n_tasks).alias("task")
    )
    return tasks.groupBy("task").applyInArrow(
        with_memory_release(join_task_regions), _LINK_SCHEMA
    )


def _split_large_regions(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Split each region using `n_parts` tasks, replicating the same sampled pivots to each task.

    Members of metric balls are returned with null shingles.
    """

    def split_partition(table: pa.Table) -> pa.Table:
        is_pivot = table["is_pivot"].to_numpy()
        region = Region(
            table["region"][0].as_py(), _from_arrow(table.filter(~is_pivot))
        )
        pivots = _from_arrow(table.filter(is_pivot).sort_by("set_id"))
        return _to_arrow(split(region, pivots, threshold_pct) if region.members else [])

    member_hash = xxhash64("region", "set_id")
    partition_ids = explode(sequence(lit(0), col("n_parts") - 1))
    pivots = (
        members.groupBy("region", "n_parts", pmod(member_hash, N_PIVOTS))
        .agg(min_by(struct(*Member._fields), member_hash).alias("pivot"))
        .select(
            "region",
            "pivot.*",
            partition_ids.alias("part"),
            lit(True).alias("is_pivot"),
        )
    )
    partitioned = members.select(
        "region", *Member._fields, pmod(member_hash, "n_parts"), lit(False)
    )
    by_partition = pivots.union(partitioned).groupBy("region", "part")
    return by_partition.applyInArrow(
        with_memory_release(split_partition), _MEMBER_SCHEMA
    )


def _join_balls(members: DataFrame) -> DataFrame:
    """Compute links by aggregation alone, since every pair within a metric ball matches."""
    members = members.select("region", "set_id", "copies")
    ball_stats = members.groupBy("region").agg(
        F.min("set_id").alias("connected_to"), F.sum("copies").alias("total")
    )
    return join_lookup(members, materialize(ball_stats), ["region"]).select(
        "set_id", "connected_to", (col("total") - col("copies")).alias("n_links")
    )


def _cluster_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` and the component `leader` for each set that has duplicates or links."""
    roots = connected_components(links.select("set_id", "connected_to")).toDF(
        "set_id", "root"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = materialize(
        sets.join(degrees, "set_id", "left")
        .join(roots, "set_id", "left")
        .select(
            "set_id",
            "example",
            coalesce("root", "set_id").alias("root"),
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    ).rows
    leaders = materialize(
        linked_sets.groupBy("root").agg(F.min("example").alias("leader"))
    )
    return join_lookup(linked_sets, leaders, ["root"]).select(
        "set_id", "leader", "n_links"
    )


def _from_arrow(table: pa.Table) -> list[Member]:
    shingles, offsets = unpack_binary(table["shingles"], np.uint64)
    set_ids, copies, tags = (
        table[name].to_pylist() for name in ("set_id", "copies", "tags")
    )
    return list(
        map(
            Member, set_ids, copies, np.split(shingles, offsets[1:-1]), map(tuple, tags)
        )
    )


def _to_arrow(regions: Sequence[Region]) -> pa.Table:
    rows = [
        (
            region_id,
            m.set_id,
            m.copies,
            None if is_ball else m.shingles.tobytes(),
            m.tags,
        )
        for region_id, members, is_ball in regions
        for m in members
    ]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    row_type = pa.struct(list(zip(["region", *Member._fields], types)))
    return pa.Table.from_struct_array(pa.array(rows, row_type))
