"""Exact SentencePiece token counts, with large documents split across tasks.

Large documents are split into overlapping chunks that are encoded independently. Tokens near a
chunk's edges may be wrong, so adjacent chunks are merged at a stable boundary in their overlap: a
position where both start a token and that no token in the vocabulary can span. If an overlap has
no such boundary, the document is retried with larger overlaps, ultimately as a single chunk.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    every,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    map_keys,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from airshed.llm.arrays import slice_text_batches
from airshed.llm.corpus import DOC_KEY, prepare_texts, join_on_doc_key
from airshed.llm.encoders import SentencePieceEncoder
from airshed.operators.joins import union_all
from airshed.operators.reshape import with_computed_once
from airshed.workspace import materialize

CHUNK_BYTES = 16 * 2**10
OVERLAP_BYTES = 64
_OVERLAP_GROWTH_FACTOR = 8
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# `head` and `tail` map the byte offset of each stable boundary in an overlap to the number of
# tokens that precede it in the chunk.
_ENCODED_SCHEMA = (
    "doc_id long, version long, n_bytes long, start long,"
    " n_tokens long, head map<long, long>, tail map<long, long>"
)


def count_tokens(
    docs: DataFrame,
    model_path: str | Path,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_chunks` for each input row.

    The count equals that of encoding the whole text with the SentencePiece model at `model_path`,
    excluding BOS and EOS tokens. The chunk and overlap sizes only affect how the work is split.

    Null or empty text has zero tokens. Duplicate rows and rows with a null id are counted like
    any other. Empty input returns no rows.
    """
    if min(chunk_bytes, overlap_bytes) < 1:
        raise ValueError("Chunks and overlaps need at least one byte")
    definition = Path(model_path).read_bytes()
    pending = texts = prepare_texts(docs)
    results = []
    while True:
        chunks = _split_into_chunks(pending, chunk_bytes, overlap_bytes)
        encode = partial(_encode_chunks, definition, overlap_bytes)
        encoded = materialize(chunks.mapInArrow(encode, _ENCODED_SCHEMA)).rows
        unchunked = encoded.filter(isnull("tail"))
        chunked = encoded.filter(isnotnull("tail"))
        merged = materialize(_merge_chunk_counts(chunked))
        # Each input row has exactly one first chunk, so this join preserves duplicate rows.
        counts = join_on_doc_key(chunked.filter("start = 0").select(*DOC_KEY), merged)
        results += [unchunked.withColumn("n_chunks", lit(1)), counts.filter("aligned")]
        unaligned = materialize(merged.rows.filter("NOT aligned").select(*DOC_KEY))
        if not unaligned.n_rows:
            return union_all(results).select(
                "doc_id", "n_bytes", "n_tokens", "n_chunks"
            )
        pending = join_on_doc_key(texts, unaligned)
        overlap_bytes *= _OVERLAP_GROWTH_FACTOR
        chunk_bytes = max(chunk_bytes, overlap_bytes)


def _split_into_chunks(
    texts: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Chunk and repartition large texts. Texts that fit in one chunk are not shuffled."""
    width = chunk_bytes + overlap_bytes
    n_bytes = octet_length("text").cast("long")
    unchunked = texts.select(
        *DOC_KEY,
        n_bytes.alias("n_bytes"),
        lit(0).cast("long").alias("start"),
        col("text").cast("binary").alias("chunk"),
    )
    starts = sequence(lit(0), col("n_bytes") - overlap_bytes - 1, lit(chunk_bytes))

    def chunk_at(start: Column) -> Column:
        chunk = substring("chunk", (start + 1).cast("int"), width)
        return struct(start.alias("start"), chunk.alias("chunk"))

    needs_split = col("n_bytes") > width
    # Cast the text to binary once; otherwise Spark would repeat the cast for every chunk.
    chunked = (
        with_computed_once(unchunked.filter(needs_split), "chunk", col("chunk"))
        .select(*DOC_KEY, "n_bytes", inline(transform(starts, chunk_at)))
        .repartition(*DOC_KEY, "start")
    )
    return unchunked.filter(~needs_split).unionByName(chunked)


def _encode_chunks(
    definition: bytes, overlap_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = SentencePieceEncoder(definition)
    for batch in slice_text_batches(batches, "chunk"):
        chunks = batch["chunk"].to_pylist()
        # Ignoring errors only drops multi-byte characters that are split by a chunk boundary.
        texts = [chunk.decode(errors="ignore") for chunk in chunks]
        token_ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        heads = [None] * len(chunks)
        tails = [None] * len(chunks)
        records = zip(chunks, batch["start"].to_pylist(), batch["n_bytes"].to_pylist())
        for row, (chunk, start, n_bytes) in enumerate(records):
            if len(chunk) < n_bytes:
                start += len(chunk) - len(chunk.lstrip(_CONTINUATION_BYTES))
                chunk_token_ids = token_ids[bounds[row] : bounds[row + 1]]
                heads[row], tails[row] = _stable_boundaries(
                    encoder, texts[row], chunk_token_ids, start, overlap_bytes
                )
        map_type = pa.map_(pa.int64(), pa.int64())
        yield (
            batch.drop_columns("chunk")
            .append_column("n_tokens", pa.array(np.diff(bounds)))
            .append_column("head", pa.array(heads, map_type))
            .append_column("tail", pa.array(tails, map_type))
        )


def _stable_boundaries(
    encoder: SentencePieceEncoder,
    text: str,
    token_ids: np.ndarray,
    start: int,
    margin: int,
) -> list[list[tuple[int, int]]]:
    """Return (byte offset, token index) for the stable boundaries near each end of a chunk."""
    data = np.frombuffer(text.encode(), np.uint8)
    char_to_byte = start + np.flatnonzero(data & 0xC0 != 0x80)
    indices, offsets = encoder.token_starts(token_ids)
    return [
        [
            (int(char_to_byte[offset]), index)
            for index, offset in zip(
                indices[in_margin].tolist(), offsets[in_margin].tolist()
            )
            if offset > 0 and encoder.never_joins(text[offset - 1 : offset + 1])
        ]
        for in_margin in (offsets < margin, offsets > len(text) - margin)
    ]


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum each document's token counts between the boundaries shared by adjacent chunks.

    `aligned` is true if every pair of adjacent chunks shares a stable boundary.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", boundary) - try_element_at(
        "next_head", boundary
    )
    chunk_tokens = when(col("next_head").isNull(), col("n_tokens")).otherwise(
        net_tokens
    )
    return (
        encoded.dropDuplicates([*DOC_KEY, "start"])
        .withColumn("next_head", lead("head").over(doc_window))
        .groupBy(*DOC_KEY, "n_bytes")
        .agg(
            F.sum(chunk_tokens).alias("n_tokens"),
            count("*").alias("n_chunks"),
            every(chunk_tokens.isNotNull()).alias("aligned"),
        )
    )
