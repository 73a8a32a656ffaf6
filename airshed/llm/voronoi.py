"""Partition regions of shingle sets around pivots, and self-join regions that fit in one task.

Jaccard distance is a metric. If two sets are within `radius` and one is in a pivot's Voronoi cell,
the triangle inequality puts the other in that cell's window, so partitioning loses no pairs
(Jacox and Samet, "Metric Space Similarity Joins", 2008).

Tags deduplicate pairs: two members that share a tag are skipped because another region handles
them. Each pair is therefore processed by exactly one region, even when members are replicated.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from airshed.llm.arrays import combine, find_sorted, mix64, run_offsets, segment_sums

N_PIVOTS = 8
# A region with up to this many members is not split any further.
DIRECT_MEMBERS = 2 * N_PIVOTS

_MATRIX_CELLS = 2**22
_BALL, _REST = -1, -2


class Member(NamedTuple):
    """A distinct shingle set in one region, representing `copies` documents."""

    set_id: int
    copies: int
    shingles: np.ndarray
    tags: tuple[int, ...]

    def tagged(self, tag: int) -> "Member":
        return self._replace(tags=(*self.tags, tag))


class Region(NamedTuple):
    """A group of members to compare. If `is_ball`, all its pairs are already known to match."""

    name: int
    members: Sequence[Member]
    is_ball: bool = False


class Link(NamedTuple):
    """A set's linked document count and connected component representative within one region."""

    set_id: int
    connected_to: int
    n_links: int


def split(region: Region, pivots: Sequence[Member], threshold_pct: int) -> list[Region]:
    """Split a region into subregions, assigning each candidate pair to exactly one of them.

    A member's assignment depends only on itself and the pivots, so tasks can split parts of a
    region independently.
    """
    ball = _find_consensus_ball(region, pivots, threshold_pct)
    ball_ids = {member.set_id for member in ball.members}
    members = [
        m.tagged(ball.name) if m.set_id in ball_ids else m for m in region.members
    ]

    # If most members share a tag, only those without it need to be replicated to other cells.
    pivots_in_ball = _find_consensus_ball(
        Region(region.name, pivots), pivots, threshold_pct
    ).members
    counts = Counter(
        chain([ball.name] * len(pivots_in_ball), *[pivot.tags for pivot in pivots])
    )
    majority_tag = min(
        (tag for tag, n in counts.items() if 2 * n > len(pivots)), default=None
    )
    is_primary = np.array(
        [majority_tag is None or majority_tag in m.tags for m in members]
    )

    cells, in_window = _assign_cells(
        region.name, members, pivots, radius=1 - threshold_pct / 100
    )
    rest = [members[index] for index in np.flatnonzero(~is_primary)]
    subregions = [ball, Region(_subregion_id(region.name, _REST), rest)]
    for cell in range(len(pivots)):
        name = _subregion_id(region.name, cell)
        eligible = cells > cell if majority_tag is None else ~is_primary
        primaries = [
            members[index] for index in np.flatnonzero(is_primary & (cells == cell))
        ]
        replicas = [
            members[i].tagged(name)
            for i in np.flatnonzero(eligible & in_window[:, cell])
        ]
        subregions.append(Region(name, primaries + replicas))
    return [subregion for subregion in subregions if subregion.members]


def join(region: Region, threshold_pct: int) -> Iterator[Link]:
    """Yield the links for a region's pairs, splitting recursively while that saves comparisons."""
    members = region.members
    if region.is_ball:
        total = sum(member.copies for member in members)
        yield from (
            Link(m.set_id, members[0].set_id, total - m.copies) for m in members
        )
    elif n_pairs := _max_candidate_pairs(region):
        if len(members) > DIRECT_MEMBERS:
            pivot_indices = np.argsort(_hash_members(region.name, members))[:N_PIVOTS]
            subregions = split(
                region, [members[index] for index in pivot_indices], threshold_pct
            )
            if 10 * sum(map(_max_candidate_pairs, subregions)) < 9 * n_pairs:
                for subregion in subregions:
                    yield from join(subregion, threshold_pct)
                return
        yield from _compare_directly(members, threshold_pct)


def _find_consensus_ball(
    region: Region, pivots: Sequence[Member], threshold_pct: int
) -> Region:
    """Return the untagged members within half the radius of the pivots' consensus set.

    All pairs of these members match. For near-duplicates of one text, the consensus is that text,
    so most of them never need to be compared.
    """
    shingles, counts = np.unique(
        np.concatenate([p.shingles for p in pivots]), return_counts=True
    )
    untagged = [member for member in region.members if not member.tags]
    overlap, union = _intersection_and_union_sizes(
        untagged, [shingles[2 * counts > len(pivots)]]
    )
    in_ball = 200 * overlap[:, 0] >= (100 + threshold_pct) * union[:, 0]
    return Region(
        _subregion_id(region.name, _BALL),
        [untagged[i] for i in np.flatnonzero(in_ball)],
        True,
    )


def _assign_cells(
    name: int, members: Sequence[Member], pivots: Sequence[Member], radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's cell and a member-by-cell mask of window membership.

    Ties between pivots within `slack` of the nearest are broken by deterministic jitter, so dense
    clusters spread evenly across cells. The windows are widened by `slack` to compensate.
    """
    overlap, union = _intersection_and_union_sizes(
        members, [pivot.shingles for pivot in pivots]
    )
    distances = 1 - overlap / union
    slack = max(radius / 2, 1e-3)
    jitter = combine(
        _hash_members(name, members)[:, None], np.arange(len(pivots), dtype=np.uint64)
    )
    cells = np.argmin(distances + slack * (jitter / 2.0**64), axis=1)
    max_distance = distances.min(axis=1, keepdims=True) + 2 * radius + slack
    return cells, distances <= max_distance + 1e-9


def _intersection_and_union_sizes(
    members: Sequence[Member], sets: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of each member with each of a few `sets`."""
    sizes = np.array([len(member.shingles) for member in members], np.int64)
    shingles = np.concatenate([sets[0][:0], *[member.shingles for member in members]])
    offsets = np.append(0, np.cumsum(sizes))
    overlap = np.column_stack(
        [segment_sums(find_sorted(s, shingles) >= 0, offsets) for s in sets]
    )
    return overlap, sizes[:, None] + list(map(len, sets)) - overlap


def _compare_directly(members: Sequence[Member], threshold_pct: int) -> Iterator[Link]:
    sizes = np.array([len(member.shingles) for member in members])
    overlap = _pairwise_intersection_sizes([member.shingles for member in members])
    adjacency = 100 * overlap >= threshold_pct * (sizes[:, None] + sizes - overlap)
    if any(member.tags for member in members):
        adjacency &= (
            _pairwise_intersection_sizes(
                [np.array(member.tags, np.int64) for member in members]
            )
            == 0
        )
    n_links = adjacency @ np.array([member.copies for member in members])

    unvisited = n_links > 0
    for root in np.argsort([member.set_id for member in members]):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            for index in frontier:
                yield Link(
                    members[index].set_id, members[root].set_id, int(n_links[index])
                )
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with 0 on the diagonal."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    frequencies = np.diff(run_offsets(elements[order]))
    set_indices = set_indices[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)

    overlap = np.zeros((len(sets), len(sets)), np.int64)
    block_width = max(min(_MATRIX_CELLS // len(sets), len(frequencies)), 1)
    for start in range(0, len(frequencies), block_width):
        entries = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros((len(sets), block_width), np.float32)
        incidence[set_indices[entries], columns[entries] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, 0)
    return overlap


def _max_candidate_pairs(region: Region) -> int:
    """Return an upper bound on candidate pairs: those that don't share the most frequent tag."""
    if region.is_ball:
        return 0
    n_members = len(region.members)
    n_tagged = max(
        Counter(chain(*[m.tags for m in region.members])).values(), default=0
    )
    return (n_members * (n_members - 1) - n_tagged * (n_tagged - 1)) // 2


def _hash_members(name: int, members: Sequence[Member]) -> np.ndarray:
    """Return a pseudorandom hash per member that is deterministic across tasks and retries."""
    set_ids = np.array([member.set_id for member in members], np.uint64)
    return combine(set_ids, name % 2**64)


def _subregion_id(name: int, index: int) -> int:
    return int(
        combine(mix64(np.array([name]).view(np.uint64)), index % 2**64).view(
            np.int64
        )[0]
    )
