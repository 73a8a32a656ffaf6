"""Pack tokenized documents into fixed-length training sequences.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The packing plan is built from a histogram of piece lengths, so its
size depends on the sequence length rather than the corpus size. Each piece is then assigned a
slot based on its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from airshed.llm.arrays import (
    sizes_to_offsets,
    expand_segments,
    pack_binary,
    slice_text_batches,
)
from airshed.llm.corpus import prepare_texts
from airshed.llm.encoders import TOKEN_ID, ByteLevelEncoder
from airshed.operators.ordering import with_position
from airshed.schema import InputError
from airshed.workspace import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 0

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


class Pattern(NamedTuple):
    """A layout shared by `count` sequences, with `runs` of (piece length, number of pieces)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, copies: int, count: int) -> "Pattern":
        return Pattern(
            self.used + length * copies, (*self.runs, (length, copies)), count
        )


class _SlotRange(NamedTuple):
    """The rank range and starting position of same-length pieces assigned to one pattern."""

    slot_length: int
    first_rank: int
    last_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece a sequence and offset.

    Null or empty text yields only the EOS token, and long text is never truncated. Duplicate rows
    and rows with a null id are packed normally. Pieces of the same length are ordered by `doc_id`.
    Empty input returns an empty DataFrame.
    """
    return place_pieces(
        split_into_pieces(docs, tokenizer_path, sequence_length), sequence_length
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split each document's tokens, plus `EOS_TOKEN_ID`, into full-length pieces and a remainder.

    `tokenizer_path` points to a byte-level BPE JSON file. Each piece has a `doc_id`, its `start`
    offset in the document, its `length`, the document's token count `doc_tokens`, and `token_ids`
    encoded as little-endian unsigned 32-bit integers.
    """
    definition = Path(tokenizer_path).read_bytes()
    return prepare_texts(docs).mapInArrow(
        partial(_tokenize_and_split, definition, sequence_length), _PIECE_SCHEMA
    )


def _tokenize_and_split(
    definition: bytes, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = ByteLevelEncoder(definition)
    for batch in slice_text_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        doc_idx, piece_idx = expand_segments(-(-doc_tokens // sequence_length))
        start = piece_idx * sequence_length
        length = np.minimum(doc_tokens[doc_idx] - start, sequence_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "token_ids": pack_binary(
                    np.insert(token_ids, offsets[1:], EOS_TOKEN_ID),
                    sizes_to_offsets(length),
                ),
            }
        )


def place_pieces(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add contiguous, zero-based `sequence_id` and `offset` to rows with `doc_id, start, length`.

    Existing columns with those two names are replaced; all other columns are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select("doc_id", "start", "length", struct("*").alias("piece"))
    )
    # Group all out-of-range lengths under null to bound the histogram size.
    valid_length = when(col("length").between(1, sequence_length), col("length"))
    histogram = dict(materialized.rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"Every piece must have between 1 and {sequence_length} tokens"
        )

    slots = _build_slot_table(shortest_pack_first(histogram, sequence_length))
    ranked = with_position(
        materialized.rows, ["doc_id", "start"], ["length"], "rank", materialized.n_rows
    )
    join_condition = expr(
        "length = slot_length AND rank BETWEEN first_rank AND last_rank"
    )
    return ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(slots)), join_condition
    ).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def shortest_pack_first(
    histogram: Mapping[int, int], sequence_length: int
) -> list[Pattern]:
    """Pack `histogram[length]` pieces per length, longest first, into the least-filled sequences.

    If no existing sequence has room, open new ones and fill them with as many pieces as fit.
    """
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            if patterns and patterns[0].used + length <= sequence_length:
                target, copies = heapq.heappop(patterns), 1
            else:
                copies = min(sequence_length // length, n_remaining)
                target = Pattern(0, (), n_remaining // copies)
            n_filled = min(target.count, n_remaining // copies)
            heapq.heappush(patterns, target.extended(length, copies, n_filled))
            if n_filled < target.count:
                heapq.heappush(patterns, target._replace(count=target.count - n_filled))
            n_remaining -= n_filled * copies
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build the `_SlotRange` lookup table. With at most two patterns per length, it stays small."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        copies_by_length, offset = Counter(), 0
        for length, copies in pattern.runs:
            copies_by_length[length] += copies
        for length, copies in copies_by_length.items():
            rank_range = (
                next_rank[length],
                next_rank[length] + copies * pattern.count - 1,
            )
            slots.append(
                _SlotRange(length, *rank_range, copies, first_sequence, offset)
            )
            next_rank[length] += copies * pattern.count
            offset += length * copies
        first_sequence += pattern.count
    columns = np.array(slots, np.int64).reshape(-1, len(_SlotRange._fields)).T
    return pa.table(dict(zip(_SlotRange._fields, columns)))


def assemble_sequences(
    placed_pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its zero-padded `token_ids` and its piece `lengths`."""
    pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.length").alias("lengths"),
        )
        .withColumn(
            "token_ids", expr(f"rpad(token_ids, {sequence_length * TOKEN_ID.itemsize})")
        )
    )
