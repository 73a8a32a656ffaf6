"""Tests for sequence packing and chunked token counts against full-text library tokenization."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airshed.llm.encoders import tokenizer_file
from airshed.llm.packing import (
    assemble_sequences,
    pack_documents,
    place_pieces,
    shortest_pack_first,
)
from airshed.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from airshed.llm.token_counts import count_tokens
from airshed.schema import InputError
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_words


def make_corpus() -> list[tuple]:
    rng = Random(8)
    texts = [" ".join(generate_words(rng, rng.randint(1, 90))) for _ in range(150)]
    texts += [
        " ".join(generate_words(rng, 9000)),
        "\U0001f600日本" * 300,
        " " * 900,
        "a\n" * 500,
    ]
    return [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, "nameless"),
        (0, "another text of id 0"),
    ]


def test_packed_sequences_round_trip_all_documents(spark, as_if_large):
    rows = make_corpus() + make_corpus()[:3]
    path = tokenizer_file(PACKING_TOKENIZER)
    packed_df = pack_documents(make_documents_df(spark, rows), path, 128)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128).collect()
    }

    sequence_lengths, actual = Counter(), Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        assert len(ids) == 128
        for position, token in enumerate(
            ids[piece.offset :][: piece.length].tolist(), piece.start
        ):
            actual[piece.doc_id, piece.doc_tokens, position, token] += 1

    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    assert actual == expected
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sequence_lengths.total() > 0.98 * 128 * len(sequence_lengths)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12) | st.integers(1, 5)))
@settings(deadline=None, derandomize=True)
def test_packing_patterns_cover_length_histogram(histogram):
    packed_counts = Counter()
    patterns = shortest_pack_first(histogram, 32)
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * copies for length, copies in pattern.runs)
            <= 32
        )
        for length, copies in pattern.runs:
            packed_counts[length] += copies * pattern.count
    assert packed_counts == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_assigns_piece_to_shortest_sequence():
    patterns = shortest_pack_first({7: 1, 6: 1, 2: 1}, 10)
    assert {pattern.runs for pattern in patterns} == {((7, 1),), ((6, 1), (2, 1))}


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(InputError, match="between 1 and 8"):
        place_pieces(spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), 8)


@pytest.mark.parametrize(("chunk_bytes", "overlap_bytes"), [(16_384, 64), (50, 3)])
def test_chunked_token_counts_match_full_text_counts(spark, chunk_bytes, overlap_bytes):
    rows = make_corpus() + make_corpus()[148:152]
    path = tokenizer_file(COUNTING_TOKENIZER)
    tokenizer = SentencePieceProcessor(model_file=str(path))

    counts_df = count_tokens(
        make_documents_df(spark, rows), path, chunk_bytes, overlap_bytes
    )

    expected = [
        (i, len((t or "").encode()), len(tokenizer.encode(t or ""))) for i, t in rows
    ]
    assert_same_rows(counts_df.drop("n_chunks"), expected)
    n_chunks = dict(counts_df.select("n_bytes", "n_chunks").collect())
    assert n_chunks[len(rows[150][1].encode())] > 1
    assert n_chunks[70_000] == 1
