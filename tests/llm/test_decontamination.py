"""Test the Wu-Manber scan against a brute-force n-gram search."""

import re
from random import Random

import pyarrow as pa
import pytest

from airshed.llm.decontamination import drop_contaminated, find_contamination
from airshed.llm.words import WHITE_SPACE, Words
from airshed.llm.wu_manber import WuManber
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_contamination_reference(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        n = min(13, len(item_words))
        ngrams = {item_words[i : i + n] for i in range(len(item_words) - n + 1)} - {()}
        for i in range(len(words)):
            if words[i : i + n] in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        doc_id,
        len(words),
        sorted(map(str, matched_ids - {None})),
        len(matched_positions),
        contaminated,
    )


def make_benchmark_df(spark, items: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    )


@pytest.mark.parametrize("bytes_per_scan", [2**20, 500])
def test_find_contamination_matches_brute_force(spark, bytes_per_scan):
    rng = Random(6)
    passages = [generate_words(rng, n) for n in (2, 5, 12, 13, 14, 40, 40, 60)]
    items = list(enumerate(map(" ".join, passages), 7))
    items += [
        (2, "ONE"),
        (3, None),
        (4, "?!"),
        (None, "la " * 20),
        (100, items[5][1]),
        items[6],
    ]
    texts = [" ".join(passages[3] + generate_words(rng, n)) for n in (247, 248)]
    texts += [" ".join(passages[3][:6]), " ".join(passages[3][6:])]
    for _ in range(40):
        excerpts = [rng.choice(passages)[rng.randint(0, 2) :][:30] for _ in range(2)]
        words = generate_words(rng, rng.choice([0, 300])) + excerpts[0] + excerpts[1]
        texts.append(rng.choice([" ", ", ", "_\n"]).join(words).title())
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, texts[0]),
        (0, "another text of id 0"),
    ]
    rows += rows[:2]

    docs = make_documents_df(spark, rows)
    result = find_contamination(
        docs, make_benchmark_df(spark, items), bytes_per_scan=bytes_per_scan
    )

    assert_same_rows(
        result.drop("spans"),
        [find_contamination_reference(*row, items) for row in rows],
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert_same_rows(drop_contaminated(docs, make_benchmark_df(spark, [])), docs)


def test_wu_manber_skips_most_words_in_clean_text(monkeypatch):
    rng = Random(7)
    texts = [
        pa.array([" ".join(generate_words(rng, n_words))]) for n_words in (40, 9000)
    ]
    item, text = (Words.split(array, WHITE_SPACE) for array in texts)
    matcher = WuManber(item, item.window_starts(13), 13)
    hashed_positions = []
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words, pos: hashed_positions.extend(pos) or original_hashes(words, pos),
    )

    assert len(matcher.find(text)[0]) == 0
    assert len(hashed_positions) < len(text) / 4
