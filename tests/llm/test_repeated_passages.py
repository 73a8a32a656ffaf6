"""Tests for passage deduplication against a dictionary-based reference implementation."""

import re
from random import Random

import pytest

from airshed.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_passages_reference(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the document ID, remaining words and removed word count for each row."""

    def get_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    first_doc_ids, result = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in get_windows(tokenize(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = tokenize(text)
        windows = enumerate(get_windows(words) if doc_id is not None else [])
        removed = {
            i + k
            for i, window in windows
            if first_doc_ids[window] < doc_id
            for k in range(window_size)
        }
        result.append(
            (doc_id, [w for i, w in enumerate(words) if i not in removed], len(removed))
        )
    return result


def assert_matches_reference(
    spark, rows: list[tuple], window_size: int, **options
) -> None:
    result = remove_repeated_passages(
        make_documents_df(spark, rows), window_size, **options
    ).collect()
    actual = [(row.doc_id, tokenize(row.text), row.n_removed_words) for row in result]
    assert_same_rows(actual, remove_passages_reference(rows, window_size))


@pytest.mark.parametrize("suffixes_per_sort", [10_000, 6])
def test_keeps_duplicate_passages_only_in_first_document(spark, suffixes_per_sort):
    rng = Random(5)
    source, texts = generate_words(rng, 400), []
    for length in [49, 50, 51, 60, 120, 300] * 5:
        start = rng.randrange(len(source) - length)
        passage = replace_random_words(
            rng, source[start : start + length], rng.randint(0, 1)
        )
        texts.append(
            generate_words(rng, rng.choice([0, 40]))
            + passage
            + generate_words(rng, length % 7)
        )
    texts += [
        long_doc := generate_words(rng, 30_000),
        long_doc[29_000:],
        generate_words(rng, 60) * 3,
    ]
    rows = list(
        enumerate(
            [rng.choice(" \n\t").join(t) for t in texts] + EDGE_CASE_TEXTS * 2, -5
        )
    )
    rows += [rows[20], (None, rows[4][1]), (3, rows[5][1])]
    assert_matches_reference(spark, rows, 50, suffixes_per_sort=suffixes_per_sort)


@pytest.mark.parametrize("length", [1, 9])
def test_large_data_paths_handle_ties_and_periodic_texts(spark, as_if_large, length):
    rng = Random(length)
    rows = [
        (i, " ".join(rng.choices("ab", [3, 1], k=rng.randint(0, 60))))
        for i in range(40)
    ]
    assert_matches_reference(spark, rows, length, suffixes_per_sort=60)


def test_preserves_remaining_text_and_other_columns(spark, capsys):
    rows = enumerate(
        ["a b c", " x\ta b\nc \n y  z\n", "é \n a b c \n", "a b c", None], 1
    )
    result_df = remove_repeated_passages(make_documents_df(spark, rows), 3)
    assert_same_rows(
        result_df.selectExpr("doc_id", "text", "removed_spans.start", "spans", "`a.b`"),
        [
            (1, "a b c", [], "clash", "clash"),
            (2, " x\ty  z\n", [1], "clash", "clash"),
            (3, "é", [1], "clash", "clash"),
            (4, "", [0], "clash", "clash"),
            (5, None, [], "clash", "clash"),
        ],
    )
    result_df.filter("text != ''").explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
