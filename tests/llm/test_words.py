"""Tests that vectorised splitting, hashing and encoding match per-text processing."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airshed.llm.encoders import ByteLevelEncoder, SentencePieceEncoder, tokenizer_file
from airshed.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from airshed.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words
from airshed.schema import InputError
from tests.llm.samples import EDGE_CASE_TEXTS

FRAGMENTS = [*" \n\t.,!?;'", "  ", "a", "The", "'s", "ll", "12", "é", " ", "▁"]
FRAGMENTS += ["\x00", "\x1c", "\x85", "abcdefgh", "<|endoftext|>", "<s>", "\U0001f600"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)
TEXTS = st.lists(TEXT, min_size=1, max_size=5)


@pytest.mark.parametrize(
    ("separators", "pattern"),
    [
        (WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (NOT_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "not alphanumeric"],
)
@given(texts=TEXTS)
@settings(deadline=None, derandomize=True)
def test_split_matches_regex_and_hashes_words_by_content(separators, pattern, texts):
    words = Words.split(pa.array(texts), separators, lower=True)
    expected = [re.findall(pattern.encode(), text.encode().lower()) for text in texts]
    tokens = words.spellings(words.window_starts(1)).to_pylist()

    assert words.counts.tolist() == list(map(len, expected))
    assert tokens == sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@pytest.fixture(scope="module", params=["byte level", "sentence piece"])
def encoders(request):
    if request.param == "byte level":
        path = tokenizer_file(PACKING_TOKENIZER)
        tokenizer = Tokenizer.from_file(str(path))
        return (
            ByteLevelEncoder(path.read_bytes()),
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        )
    path = tokenizer_file(COUNTING_TOKENIZER)
    return (
        SentencePieceEncoder(path.read_bytes()),
        SentencePieceProcessor(model_file=str(path)).encode,
    )


@given(texts=TEXTS | st.just(EDGE_CASE_TEXTS[1:7]))
@settings(deadline=None, derandomize=True, max_examples=400)
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(reference_encode, texts)
    )


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(InputError, match="byte-level BPE"):
        ByteLevelEncoder(tokenizer_file("word_bpe_49k.json").read_bytes())
