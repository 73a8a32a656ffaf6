"""Find cities with near-duplicate sets of readings, using exact Jaccard similarity.

The similarity join finds every similar pair while comparing few candidates:

1. Readings unique to one city cannot overlap, so cities with too many of them are pruned.
2. Cities with identical sets are deduplicated to one representative.
3. Shared readings are numbered by ascending frequency and packed into bitmasks. Two similar
   sets must overlap within their rarest readings (the prefix filter of Xiao et al., "Efficient
   Similarity Joins for Near Duplicate Detection", 2008), so a very frequent reading generates
   no candidate pairs unless its cities have few other readings.
4. Each candidate pair is verified against its full bitmasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from airshed.operators.components import connected_components
from airshed.operators.equality import AIR_SERIES, find_duplicate_sets
from airshed.operators.joins import (
    broadcast_if_small,
    repartition_evenly,
    join_lookup,
    join_skewed,
    union_all,
)
from airshed.operators.ordering import with_position, with_prefix_sum
from airshed.schema import CITY
from airshed.workspace import Sized, materialize

SIMILARITY_THRESHOLD = Fraction(4, 5)
# When grouping, if more cities than this share a mask word, compare them with a hub city first.
CROWD = 32
# Cities still unlinked after this many hubs are compared pairwise, so the limit loses no matches.
MAX_HUBS_PER_WORD = 4

_WORD_BITS = 63


@dataclass(frozen=True)
class _EncodedSets:
    """Bitmask-encoded reading sets of the cities that could meet the similarity threshold.

    `members` maps each `city` and its set `size` to its representative (`leader`).
    `masks` holds each city's shared readings as `bits` per `word`. `rarest` is the prefix index:
    a representative must overlap any smaller match within its probing prefix (`reach`), and any
    larger match within its indexing prefix (`core`).
    """

    threshold: Fraction
    members: Sized
    masks: Sized
    rarest: Sized


def similar_pairs(
    rows: DataFrame,
    threshold: Fraction | float = SIMILARITY_THRESHOLD,
    columns: Sequence[str] = AIR_SERIES,
) -> DataFrame:
    """Return all city pairs with a Jaccard similarity of at least `threshold`.

    Similarity is computed over distinct readings with no missing values.
    """
    sets = _encode_sets(rows, columns, threshold)
    leader, size = col("leader"), col("size")
    duplicated_sets = (
        sets.members.rows.filter(col(CITY) != leader).select(leader, size).distinct()
    )
    pairs = _verify_candidate_pairs(sets, _find_candidate_pairs(sets)).union(
        duplicated_sets.select(leader, leader, size, size)
    )
    for side in ("a", "b"):
        city_lookup = sets.members.view(
            lambda df, side=side: df.select(leader, CITY).toDF(side, f"name_{side}")
        )
        pairs = join_lookup(repartition_evenly(pairs), city_lookup, [side])
    return pairs.filter(
        (col("a") != col("b")) | (col("name_a") < col("name_b"))
    ).select(
        least("name_a", "name_b").alias("city_a"),
        greatest("name_a", "name_b").alias("city_b"),
        "n_shared",
        "n_union",
        (col("n_shared") / col("n_union")).alias("similarity"),
    )


def similar_groups(
    rows: DataFrame,
    threshold: Fraction | float = SIMILARITY_THRESHOLD,
    columns: Sequence[str] = AIR_SERIES,
) -> DataFrame:
    """Label each city with the `representative` and size of its component in the similarity graph.

    A component only needs enough edges to connect it, so cities already known to be in the same
    component are not compared with each other.
    """
    sets = _encode_sets(rows, columns, threshold)
    if hub_edges := _build_hub_edges(sets):
        components = connected_components(union_all(hub_edges))
        edges = (
            _verify_candidate_pairs(
                sets, _find_cross_component_candidates(sets, components)
            )
            .select("a", "b")
            .union(components)
        )
    else:
        edges = _verify_candidate_pairs(sets, _find_candidate_pairs(sets)).select(
            "a", "b"
        )

    labelled = materialize(
        rows.select(CITY)
        .distinct()
        .join(sets.members.rows, CITY, "left")
        .join(connected_components(edges).toDF("leader", "root"), "leader", "left")
        .select(CITY, coalesce("root", "leader", CITY).alias("representative"))
    ).rows
    group_sizes = labelled.groupBy("representative").agg(
        F.count("*").alias("group_size")
    )
    with_sizes = join_skewed(labelled, group_sizes, ["representative"])
    return with_sizes.select(CITY, "representative", "group_size")


def _encode_sets(
    rows: DataFrame, columns: Sequence[str], threshold: Fraction | float
) -> _EncodedSets:
    threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    readings = materialize(rows.select(CITY, *columns).dropna().distinct()).rows
    masks = _shared_masks(readings, columns)

    shared_counts = masks.rows.groupBy(CITY).agg(
        F.sum(bit_count("bits")).alias("n_shared")
    )
    eligible_cities = materialize(
        readings.groupBy(CITY)
        .agg(F.count("*").alias("size"))
        .join(shared_counts, CITY)
        .filter(col("n_shared") >= _ceil_fraction(col("size"), threshold))
        .select(CITY, "size", (col("size") - col("n_shared")).alias("n_own"))
    )
    eligible_masks = join_lookup(masks.rows, eligible_cities, [CITY])
    duplicates = find_duplicate_sets(
        eligible_masks.filter(col("n_own") == 0), ["word", "bits"]
    )
    members = materialize(
        eligible_cities.rows.join(duplicates, CITY, "left").withColumn(
            "leader", coalesce("leader", CITY)
        )
    )
    leader_masks = join_lookup(masks.rows, members, [CITY]).filter(
        col(CITY) == col("leader")
    )
    return _EncodedSets(
        threshold,
        members,
        masks,
        _build_prefix_index(leader_masks, threshold, masks.n_rows),
    )


def _shared_masks(readings: DataFrame, columns: Sequence[str]) -> Sized:
    """Encode readings that occur in multiple cities as a `bits` mask per city and `word`."""
    shared = materialize(
        readings.groupBy(*columns)
        .agg(F.count("*").alias("n_cities"), F.min(xxhash64(CITY)).alias("holder"))
        .filter(col("n_cities") > 1)
    )
    # Break frequency ties by minimum city hash to pack each city's readings into few words.
    numbered = with_position(
        shared.rows, ["n_cities", "holder", *columns], n_rows=shared.n_rows
    )
    return materialize(
        join_skewed(readings, numbered, columns)
        .groupBy(CITY, expr(f"position div {_WORD_BITS}").alias("word"))
        .agg(expr(f"bit_or(shiftleft(1L, int(position % {_WORD_BITS})))").alias("bits"))
    )


def _build_prefix_index(masks: DataFrame, threshold: Fraction, n_rows: int) -> Sized:
    size = col("size")

    def build_prefix_mask(min_overlap: Fraction) -> Column:
        prefix_length = size - _ceil_fraction(size, min_overlap) + 1
        return _lowest_bits(col("bits"), prefix_length - col("n_own") - col("before"))

    with_offsets = with_prefix_sum(
        masks, bit_count("bits"), ["word"], [CITY], n_rows=n_rows
    )
    return materialize(
        with_offsets.select(
            CITY,
            "size",
            "n_own",
            "word",
            build_prefix_mask(threshold).alias("reach"),
            build_prefix_mask(2 * threshold / (1 + threshold)).alias("core"),
        ).filter(col("reach") != 0)
    )


def _ceil_fraction(count: Column, share: Fraction) -> Column:
    """Compute `ceil(count * share)` using integer arithmetic."""
    scaled = count * share.numerator + (share.denominator - 1)
    return call_function("div", scaled, lit(share.denominator))


def _lowest_bits(bits: Column, count: Column) -> Column:
    """Return the lowest `count` set bits of a mask."""
    n_steps = greatest(lit(0), least(count, lit(_WORD_BITS)))
    steps = array_repeat(lit(0), n_steps.cast("int"))
    return bits - aggregate(steps, bits, lambda acc, _: acc.bitwiseAND(acc - 1))


def _select_core_tokens(rarest: DataFrame, *extra: Column) -> DataFrame:
    return rarest.filter(col("core") != 0).select(
        "word",
        col(CITY).alias("other"),
        col("size").alias("other_size"),
        "core",
        *extra,
    )


def _join_candidate_pairs(
    probe_prefixes: DataFrame, index_prefixes: Sized, threshold: Fraction, apart: bool
) -> DataFrame:
    """Return pairs where a set's probing prefix overlaps a slightly smaller set's indexing prefix.

    Probing prefixes are first joined to the distinct indexing prefixes of each word, so two cities
    are paired only if they share a reading there and, if `apart` is set, are in different components.
    """
    join_keys = ["word", "core", "other_root"] if apart else ["word", "core"]
    distinct_prefixes = index_prefixes.view(lambda df: df.select(*join_keys).distinct())
    matches = join_lookup(
        repartition_evenly(probe_prefixes.drop("core")), distinct_prefixes, ["word"]
    )
    matches = matches.filter(
        "reach & core != 0 AND root != other_root" if apart else "reach & core != 0"
    )

    size = col("size")
    other_size = col("other_size")
    is_smaller = (other_size < size) | (
        (other_size == size) & (col("other") < col(CITY))
    )
    return (
        join_lookup(matches, index_prefixes, join_keys)
        .filter(is_smaller & (other_size >= _ceil_fraction(size, threshold)))
        .select(CITY, size, "other", other_size)
    )


def _find_candidate_pairs(sets: _EncodedSets) -> DataFrame:
    return _join_candidate_pairs(
        sets.rarest.rows,
        sets.rarest.view(_select_core_tokens),
        sets.threshold,
        apart=False,
    )


def _find_cross_component_candidates(
    sets: _EncodedSets, components: DataFrame
) -> DataFrame:
    """Like `_find_candidate_pairs`, but never generate pairs within the same component."""
    prefixes = sets.rarest.rows.join(components.toDF(CITY, "root"), CITY, "left")
    prefixes = prefixes.withColumn("root", coalesce("root", CITY))
    index_prefixes = materialize(
        _select_core_tokens(prefixes, col("root").alias("other_root"))
    )
    return _join_candidate_pairs(prefixes, index_prefixes, sets.threshold, apart=True)


def _build_hub_edges(sets: _EncodedSets) -> list[DataFrame]:
    """Link similar cities to a hub per high-frequency word, then repeat for the unlinked ones.

    The hub is the city with the lowest proportion of unique readings.
    """
    hub = struct(col(CITY).alias("other"), col("size").alias("other_size"))
    hub_sort_key = struct(col("n_own") / col("size"), CITY)
    unlinked, hub_edges = sets.rarest.rows, []
    for _ in range(MAX_HUBS_PER_WORD):
        hubs = materialize(
            unlinked.groupBy("word")
            .agg(min_by(hub, hub_sort_key).alias("hub"), F.count("*").alias("n_cities"))
            .filter(col("n_cities") > CROWD)
            .select("word", "hub.*")
        )
        if hubs.n_rows == 0:
            break
        candidates = join_lookup(unlinked, hubs, ["word"]).select(
            CITY, "size", "other", "other_size"
        )
        edges = materialize(
            _verify_candidate_pairs(sets, candidates).select("a", "b")
        ).rows
        hub_edges.append(edges)
        processed = (
            edges.select("a").union(hubs.rows.select("other")).toDF(CITY).distinct()
        )
        unlinked = materialize(unlinked.join(processed, CITY, "left_anti")).rows
    return hub_edges


def _verify_candidate_pairs(sets: _EncodedSets, candidates: DataFrame) -> DataFrame:
    """Return the candidate pairs that meet the threshold, as `a`, `b`, `n_shared` and `n_union`."""
    pairs = materialize(candidates.distinct())
    other_masks = broadcast_if_small(sets.masks).toDF("other", "word", "theirs")
    n_shared = col("n_shared")
    return (
        join_lookup(repartition_evenly(sets.masks.rows), pairs, [CITY])
        .join(other_masks, ["other", "word"])
        .groupBy(CITY, "other", (col("size") + col("other_size")).alias("sizes"))
        .agg(F.sum(bit_count(col("bits").bitwiseAND(col("theirs")))).alias("n_shared"))
        .select(CITY, "other", n_shared, col("sizes") - n_shared)
        .toDF("a", "b", "n_shared", "n_union")
        .filter(n_shared >= _ceil_fraction(col("n_union"), sets.threshold))
    )
