"""Run a public tokenizer inside a Spark task, caching token IDs to avoid re-encoding words.

Texts are split only at boundaries that no token can span, so concatenating the fragments' token
IDs gives exactly the IDs of the full text. Each distinct fragment is tokenized once and cached.
"""

import json
import os
import re
import string
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airshed.llm.arrays import sizes_to_offsets, pack_binary, unpack_binary
from airshed.schema import InputError

TOKEN_ID = np.dtype("<u4")
FRAGMENT_CACHE_SIZE = 250_000

# Pre-tokenization pattern that byte-level BPE applies before merging.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NON_LATIN_PATTERN = r"[^\x00-\u024F]"
_MAX_FAST_FRAGMENT_LENGTH = 256
# SentencePiece's symbol for a space.
_SPACE_MARK = "▁"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _char_class_byte(char: str) -> int:
    """Return a two-byte character's lead byte (which identifies its script), else the last byte."""
    encoded = char.encode()
    return encoded[0 if len(encoded) == 2 else -1]


class _FragmentEncoder(ABC):
    """Base encoder that splits texts into fragments and caches their token IDs.

    `can_split[a, b]` allows a split between a character with `_char_class_byte` `a` and byte `b`.
    """

    def __init__(self, can_split: np.ndarray):
        self._can_cut = can_split.ravel()
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text offsets, without adding special tokens."""
        data, text_offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        class_bytes = data.astype(np.uint16)
        two_byte_starts = np.flatnonzero(data >> 5 == 0b110)
        class_bytes[two_byte_starts + 1] = data[two_byte_starts]
        is_boundary[1:-1] = self._can_cut.take(class_bytes[:-1] << 8 | data[1:])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pack_binary(data, boundaries).view(pa.string()).dictionary_encode()
        encoded = self._recall(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, fragment_offsets = unpack_binary(encoded.take(fragments.indices), TOKEN_ID)
        return ids, fragment_offsets[np.searchsorted(boundaries, text_offsets)]

    def _recall(self, fragments: list[str]) -> pa.Array:
        if len(self._known) > FRAGMENT_CACHE_SIZE:
            self._known.clear()
        encoded = list(map(self._known.get, fragments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if cache_misses:
            id_lists = self._encode_fragments(
                [fragments[index] for index in cache_misses]
            )
            packed_ids = pack_binary(
                id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
            )
            for index, ids in zip(
                cache_misses, packed_ids.to_numpy(zero_copy_only=False)
            ):
                encoded[index] = self._known[fragments[index]] = ids
        return pa.array(encoded, pa.large_binary())

    @abstractmethod
    def _encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        """Return each fragment's token IDs, encoded as if it appeared in the middle of a text."""


class ByteLevelEncoder(_FragmentEncoder):
    """A byte-level BPE of the `tokenizers` library, from the contents of its JSON file.

    Fragments of ordinary Latin text are merged by `tiktoken` with the same vocabulary, which is
    several times faster. `tokenizers` takes the others, since the two libraries may disagree on
    what is a letter, and takes all if the ids don't follow the order of the merges.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        if not required.items() <= pre_tokenizer.items() or config["normalizer"]:
            raise InputError(
                "The tokenizer must be a byte-level BPE that leaves its text as it is"
            )
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._fast = _as_tiktoken(config["model"])
        fallback_patterns = (
            [_NON_LATIN_PATTERN, *map(re.escape, added_tokens)] if self._fast else []
        )
        self._needs_library = re.compile("|".join(fallback_patterns)).search
        super().__init__(self._word_ends(added_tokens))

    @staticmethod
    def _word_ends(added_tokens: list[str]) -> np.ndarray:
        """Build the lookup table of safe split points, excluding those inside added tokens.

        The pre-tokenizer always splits visible characters from following whitespace, and letters
        from following punctuation.
        """
        can_split = np.zeros((256, 256), bool)
        can_split[ord("!") : ord("~") + 1, list(b" \n")] = True
        can_split[0xC3:0xE0, list(b" \n")] = True
        can_split[np.ix_(list(string.ascii_letters.encode()), list(b".,!?;"))] = True
        for left, right in chain(*map(pairwise, added_tokens)):
            can_split[_char_class_byte(left), right.encode()[0]] = False
        return can_split

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_fragments(self, fragments: list[str]) -> pa.Array:
        encoded = [
            (
                self._library.encode(fragment, add_special_tokens=False).ids
                if len(fragment) > _MAX_FAST_FRAGMENT_LENGTH
                or self._needs_library(fragment)
                else self._fast.encode_ordinary(fragment)
            )
            for fragment in fragments
        ]
        return pa.array(encoded, pa.list_(pa.uint32()))


def _as_tiktoken(model: dict) -> tiktoken.Encoding | None:
    """Convert a BPE model to `tiktoken`; return None unless merge `n` yields token ID 256 + `n`."""
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if [model["vocab"].get(token) for token in merged_tokens] != list(
        range(256, 256 + len(merged_tokens))
    ):
        return None
    # Byte-level BPE maps visible bytes to themselves and the rest to code points from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merged_tokens)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class SentencePieceEncoder(_FragmentEncoder):
    """Encoder built from a serialized, lossless SentencePiece model with byte fallback."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self._prefix = " " if processor.normalize("a") != "a" else ""
        probe = "  " + "".join(map(chr, range(1, 0x3100))) + "  "
        is_lossless = processor.normalize(probe) == (self._prefix + probe).replace(
            " ", _SPACE_MARK
        )
        if not is_lossless or not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise InputError(
                "The SentencePiece model must have byte fallback and not normalize"
            )

        self._n_chars = np.zeros(len(processor), np.int64)
        self._bridged: set[tuple[str, str]] = set()
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(token_id):
                # Count a byte-fallback character once, at its UTF-8 lead byte.
                self._n_chars[token_id] = not 0x80 <= int(piece[1:-1], 16) < 0xC0
            else:
                self._n_chars[token_id] = len(piece)
                self._bridged.update(pairwise(piece))
        # Prepending a sentinel that never merges keeps the model's leading space off the fragment.
        mergeable_chars = {" ", *chain(*self._bridged)}
        self._shield = next(
            char for char in map(chr, count(ord("\n"))) if char not in mergeable_chars
        )
        super().__init__(self._word_ends())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
        return super().encode(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def token_starts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and character offsets of one text's tokens that start a character."""
        n_chars = self._n_chars[ids]
        token_indices = np.flatnonzero(n_chars)
        return token_indices, sizes_to_offsets(n_chars)[token_indices] - len(
            self._prefix
        )

    def never_joins(self, pair: str) -> bool:
        """Return True if no vocabulary piece contains this pair of adjacent characters.

        In that case no merge spans the pair, so the text on each side is encoded independently
        of the other.
        """
        return tuple(pair.replace(" ", _SPACE_MARK)) not in self._bridged

    def _word_ends(self) -> np.ndarray:
        can_split = np.zeros((256, 256), bool)
        can_split[:, list(b" \n.,!?;")] = True
        for pair in self._bridged:
            left, right = ({char, char.replace(_SPACE_MARK, " ")} for char in pair)
            left_bytes = list(map(_char_class_byte, left))
            right_bytes = [char.encode()[0] for char in right]
            can_split[np.ix_(left_bytes, right_bytes)] = False
        return can_split

    def _encode_fragments(self, fragments: list[str]) -> pa.Array:
        prefixed = [self._shield + fragment for fragment in fragments]
        encoded = pa.array(
            self._processor.encode(prefixed, num_threads=1), pa.list_(pa.uint32())
        )
        return pc.list_slice(encoded, len(self._processor.encode(self._shield)))
