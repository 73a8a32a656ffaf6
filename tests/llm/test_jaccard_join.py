"""Test the Jaccard join against a brute-force all-pairs comparison."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from airshed.llm import neighbourhoods, voronoi
from airshed.llm.jaccard_join import drop_near_duplicates, jaccard_join
from airshed.llm.voronoi import Member, Region
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_neighbours(sets: list[set], percent: int) -> list[list[int]]:
    return [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]


def join_all_pairs(rows: list[tuple], percent: int = 80) -> list[tuple]:
    shingle_sets = [get_shingles(text) for _, text in rows]
    neighbours = find_neighbours(shingle_sets, percent)
    result = []
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = {index}, {index}
        while (
            frontier := {neighbour for i in frontier for neighbour in neighbours[i]}
            - visited
        ):
            visited |= frontier
        min_doc_id = min(
            (rows[i][0] for i in visited if rows[i][0] is not None), default=None
        )
        result.append(
            (doc_id, len(shingle_sets[index]), min_doc_id, len(neighbours[index]))
        )
    return result


def make_near_duplicate_corpus() -> list[tuple]:
    """Build tight and loose duplicate clusters, a long chain, a shared passage and edge cases."""
    rng = Random(3)
    tight_base, loose_base, chain_doc, passage = (
        generate_words(rng, n) for n in (300, 150, 200, 80)
    )
    texts = [
        replace_random_words(rng, tight_base, rng.randint(0, 5)) for _ in range(60)
    ]
    texts += [
        replace_random_words(rng, loose_base, rng.randint(1, 4)) for _ in range(30)
    ]
    texts += [chain_doc := replace_random_words(rng, chain_doc, 3) for _ in range(20)]
    texts += [
        passage + generate_words(rng, rng.choice([2, 9, 30, 100])) for _ in range(30)
    ]
    # The slices share 80 and 79 of the 100 shingles: exactly at and just below the threshold.
    texts += [
        full_doc := generate_words(rng, 104),
        full_doc[:84],
        full_doc[-83:],
        generate_words(rng, 30_000),
    ]
    rng.shuffle(texts)
    rows = list(
        enumerate(
            [
                *map(" ".join, texts),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE\ttwo three four",
            ]
        )
    )
    return [
        *rows,
        rows[0],
        (None, rows[1][1]),
        (None, "nameless"),
        (2, "another text of id 2"),
    ]


def test_jaccard_join_matches_brute_force(spark):
    rows = make_near_duplicate_corpus()
    assert_same_rows(jaccard_join(make_documents_df(spark, rows)), join_all_pairs(rows))


def test_splitting_regions_across_tasks_does_not_drop_or_duplicate_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(neighbourhoods, "MAX_COMMON_SHINGLES", 400)
    rows = make_near_duplicate_corpus()
    joined = jaccard_join(make_documents_df(spark, rows), members_per_task=40)
    assert_same_rows(joined, join_all_pairs(rows))


@pytest.mark.parametrize("percent", [50, 80, 100])
@pytest.mark.parametrize("seed", range(4))
def test_voronoi_join_counts_each_pair_without_shared_tags_once(seed, percent):
    rng = Random(seed)
    centres = [rng.sample(range(150), 40) for _ in range(seed + 1)]
    sets = [
        set(rng.sample(rng.choice(centres), rng.randint(33, 40))) | {rng.randrange(200)}
        for _ in range(150)
    ]
    tags = [tuple(rng.sample(range(3), rng.choice([0, 0, seed % 3]))) for _ in sets]
    members = [
        Member(i, 1, np.array(sorted(s), np.uint64), tags[i])
        for i, s in enumerate(sets)
    ]

    edge_counts = Counter()
    for partition in voronoi.split(
        Region(seed, members), members[: voronoi.N_PIVOTS], percent
    ):
        for edge in voronoi.join(partition, percent):
            edge_counts[edge.set_id] += edge.n_links

    expected = [
        sum(not set(tags[i]) & set(tags[j]) for j in neighbours)
        for i, neighbours in enumerate(find_neighbours(sets, percent))
    ]
    assert [edge_counts[i] for i in range(len(sets))] == expected


def test_tight_cluster_is_joined_without_pairwise_comparison(monkeypatch):
    monkeypatch.setattr(voronoi, "_compare_directly", None)
    cluster = [
        Member(i, 2, np.array([*range(50), 50 + i], np.uint64), ()) for i in range(2000)
    ]
    edges = list(voronoi.join(Region(0, cluster), 80))
    assert len(edges) == 2000 and {edge.n_links for edge in edges} == {2 * 1999}


def test_keeps_one_row_per_cluster_on_large_input_path(spark, as_if_large):
    words = generate_words(Random(4), 200)
    text = " ".join(words)
    near_duplicate = " ".join(words[1:])
    rows = [
        (5, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (9, text),
        (7, None),
        (8, ""),
    ]
    docs = make_documents_df(spark, rows)
    assert_same_rows(
        drop_near_duplicates(docs), docs.filter("doc_id IN (3, 7, 8)").distinct()
    )
