"""Deduplicate passages across documents using a sparse suffix array.

Each window of `min_words` words is anchored at its minimiser (Roberts et al., 2004): the word
n-gram with the smallest hash. Identical windows have the same anchor offset, and adjacent windows
usually share an anchor, so only about one suffix in twenty is kept.

1. Count anchors by n-gram hash (the `run` column) and drop those found in only one document.
2. Shuffle the remaining suffixes with their surrounding context. Each task sorts its suffixes,
   compares neighbours, and extends matches left and right. This step compares words, not hashes.
3. Salt skewed n-grams (the `share` column) that have too many suffixes for one task. Nearly all
   their duplicates are found within a salted partition; the first occurrences from each partition
   are then compared across partitions by 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from airshed.llm.arrays import (
    sizes_to_offsets,
    expand_segments,
    pack_binary,
    with_memory_release,
    run_offsets,
    stable_argsort,
    slice_text_batches,
    unpack_binary,
)
from airshed.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    estimate_bucket_count,
    prepare_texts,
    join_on_doc_key,
)
from airshed.llm.spans import SPANS_TYPE, total_span_length, merge_spans
from airshed.llm.words import WHITE_SPACE, Words, rolling_reduce
from airshed.operators.joins import join_lookup
from airshed.workspace import Sized, materialize, materialize_with_cleanup, measure_size

MIN_WORDS = 50
SUFFIXES_PER_SORT = 10_000
WINDOW_BYTES_PER_TASK = 32 * 2**20

_ANCHOR_SCHEMA = "doc_id long, version long, run long, position long"
_SUFFIX_SCHEMA = (
    "doc_id long, version long, run long, lead long, context string, starts array<long>"
)
_SPAN_SCHEMA = "doc_id long, version long, start long, end long"
_WINDOW = np.dtype(
    [("hash", "<u8"), ("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4")]
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_sort: int = SUFFIXES_PER_SORT,
) -> DataFrame:
    """Remove passages of at least `min_words` words that also appear under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. A passage is removed along with its
    trailing whitespace, or its leading whitespace if it ends the text. Other text is unchanged.

    Returns all input rows and columns, plus `removed_spans` (word positions in the original text)
    and `n_removed_words`, which replace existing columns with those names. An exact duplicate of
    an earlier document becomes empty. Null, empty and short texts, rows with a null id, and
    repeats within one document are unchanged. Rows with the same id are never deduplicated against
    each other, so duplicate rows get the same result. Empty input returns an empty DataFrame.
    """
    keyed_docs = with_doc_key(docs.drop("removed_spans", "n_removed_words"))
    find_spans = partial(find_repeated_spans, docs, min_words, suffixes_per_sort)
    joined = join_on_doc_key(
        keyed_docs, materialize_with_cleanup(docs.sparkSession, find_spans), "left"
    )
    docs_with_spans = joined.select(
        col("row").withField("text", lit("")).alias("row"),
        coalesce("spans", array().cast(SPANS_TYPE)).alias("removed_spans"),
        "row.text",
    )
    return (
        docs_with_spans.mapInArrow(_remove_spans, docs_with_spans.schema.toNullable())
        .withColumn("row", col("row").withField("text", col("text")))
        .select(
            "row.*",
            "removed_spans",
            total_span_length("removed_spans").alias("n_removed_words"),
        )
    )


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_sort: int = SUFFIXES_PER_SORT,
) -> DataFrame:
    """Return the `DOC_KEY` and `spans` to remove for each document with duplicate passages."""
    if min_words < 1:
        raise ValueError("A passage has at least one word")
    texts = prepare_texts(docs).dropna(subset="doc_id")
    anchors = materialize(
        texts.mapInArrow(partial(_extract_anchors, min_words), _ANCHOR_SCHEMA)
    ).rows
    shared_ngrams = materialize(
        anchors.groupBy("run")
        .agg(
            count("*").alias("n"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
        .select("run", "n")
    )
    by_document = join_lookup(anchors, shared_ngrams, ["run"]).groupBy(*DOC_KEY)
    positions = materialize(by_document.agg(collect_set("position").alias("positions")))
    suffixes = join_on_doc_key(texts, positions).mapInArrow(
        partial(_extract_suffixes, min_words), _SUFFIX_SCHEMA
    )

    compared = materialize(
        _sort_and_compare_suffixes(
            suffixes, shared_ngrams, min_words, suffixes_per_sort
        )
    )
    spans = compared.rows.filter("start < end").drop("unsettled")
    spans = spans.unionByName(
        _resolve_cross_partition_repeats(compared.rows, min_words)
    )
    doc_spans = spans.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return doc_spans.withColumn("spans", merge_spans(col("spans")))


def _sort_and_compare_suffixes(
    suffixes: DataFrame, ngram_counts: Sized, min_words: int, suffixes_per_sort: int
) -> DataFrame:
    """Return each suffix's duplicate span and, for salted n-grams, its `unsettled` windows."""

    def compare_bucket(table: pa.Table) -> pa.Table:
        return _compare_suffixes(table, min_words)

    n_suffixes = ngram_counts.rows.agg(F.sum("n")).first()[0] or 0
    n_buckets = estimate_bucket_count(
        suffixes.sparkSession, n_suffixes, suffixes_per_sort
    )
    n_salts = ceil(4 * col("n") / suffixes_per_sort).alias("n_shares")
    skewed_ngrams = materialize(
        ngram_counts.rows.filter(col("n") > suffixes_per_sort).select("run", n_salts)
    )
    return (
        join_lookup(suffixes, skewed_ngrams, ["run"], "left")
        .withColumn("share", pmod(xxhash64("doc_id", "starts"), "n_shares"))
        .withColumn("sort", pmod(xxhash64("run", "share"), n_buckets))
        .drop("run", "n_shares")
        .groupBy("sort")
        .applyInArrow(
            with_memory_release(compare_bucket), f"{_SPAN_SCHEMA}, unsettled binary"
        )
    )


def _resolve_cross_partition_repeats(compared: DataFrame, min_words: int) -> DataFrame:
    """Return spans for the unresolved windows that also occur in an earlier document.

    For any given window, each salted partition contributes occurrences from only one document.
    """

    def bucket_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, _ = unpack_binary(batch["unsettled"], _WINDOW)
            windows = windows[stable_argsort(windows["hash"] % n_buckets)]
            buckets = (windows["hash"] % n_buckets).view(np.int64)
            offsets = run_offsets(buckets)
            yield pa.record_batch(
                {"bucket": buckets[offsets[:-1]], "rows": pack_binary(windows, offsets)}
            )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        windows, _ = unpack_binary(bucket["rows"], _WINDOW)
        duplicates = windows[_occurs_in_earlier_doc(windows["hash"], windows["doc_id"])]
        start = duplicates["start"].astype(np.int64)
        span_cols = {"start": start, "end": start + min_words}
        return pa.table({key: duplicates[key] for key in DOC_KEY} | span_cols)

    unresolved = measure_size(
        compared.select("unsettled").filter(octet_length("unsettled") > 0)
    )
    n_buckets = estimate_bucket_count(
        compared.sparkSession, unresolved.n_bytes, WINDOW_BYTES_PER_TASK
    )
    by_bucket = unresolved.rows.mapInArrow(
        bucket_windows, "bucket long, rows binary"
    ).groupBy("bucket")
    return by_bucket.applyInArrow(with_memory_release(find_duplicates), _SPAN_SCHEMA)


@dataclass(frozen=True)
class _Anchors:
    """Anchors in a batch of texts. Each covers `n_windows` windows, starting at word `first`."""

    words: Words
    at: np.ndarray
    run: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, min_words: int) -> "_Anchors":
        """Compute the batch's anchors, restricted to its `positions` column if present."""
        words = Words.split(batch["text"], WHITE_SPACE)
        ngram_size = -(-min_words // 4)
        ngram_hashes = rolling_reduce(words.hashes(), ngram_size)
        # Store the position in the low bits so the minimum also gives the leftmost argmin.
        sort_keys = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        window_starts = words.window_starts(min_words)
        minimisers = rolling_reduce(sort_keys, min_words - ngram_size + 1, np.minimum)[
            window_starts
        ]
        offsets = run_offsets(minimisers)
        word_idx = (minimisers[offsets[:-1]] & 0xFFFFFFFF).view(np.int64)
        selection = slice(None)
        if "positions" in batch.column_names:
            text_idx, _ = expand_segments(
                pc.list_value_length(batch["positions"]).to_numpy()
            )
            requested_idx = (
                words.bounds[text_idx] + batch["positions"].flatten().to_numpy()
            )
            selection = np.searchsorted(word_idx, np.sort(requested_idx))
        columns = (
            word_idx,
            ngram_hashes[word_idx].view(np.int64),
            window_starts[offsets[:-1]],
            np.diff(offsets),
        )
        return cls(words, *[column[selection] for column in columns])

    def rows(
        self, batch: pa.RecordBatch, word_idx: np.ndarray, **columns
    ) -> pa.RecordBatch:
        """Build a record batch of the document key for each word in `word_idx`, plus `columns`."""
        doc_keys = batch.select(DOC_KEY).take(self.words.text_of(word_idx))
        return pa.record_batch({key: doc_keys[key] for key in DOC_KEY} | columns)

    def in_text(self, word_idx: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to positions within each text."""
        return word_idx - self.words.bounds[self.words.text_of(word_idx)]


def _extract_anchors(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        anchors = _Anchors.of(batch, min_words)
        yield anchors.rows(
            batch, anchors.at, run=anchors.run, position=anchors.in_text(anchors.at)
        )


def _extract_suffixes(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix's `context` (its windows' text) and `lead` (word count before the anchor).

    A context that repeats within a document is emitted once, with all its positions in `starts`.
    """
    for batch in slice_text_batches(batches):
        anchors = _Anchors.of(batch, min_words)
        suffixes = anchors.rows(
            batch,
            anchors.at,
            run=anchors.run,
            lead=anchors.at - anchors.first,
            context=anchors.words.passages(
                anchors.first, anchors.n_windows + min_words - 1
            ),
            starts=anchors.in_text(anchors.first),
        )
        grouped = pa.table(suffixes).group_by(
            suffixes.column_names[:-1], use_threads=False
        )
        deduplicated = grouped.aggregate([("starts", "list")]).rename_columns(
            {"starts_list": "starts"}
        )
        yield from deduplicated.select(suffixes.column_names).to_batches()


class _SortedRuns:
    """Sorted word id sequences with their longest common prefix (LCP) array."""

    def __init__(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ):
        offsets = np.arange(lengths.max() + 1)
        in_bounds = offsets < lengths[:, None]
        runs = np.where(
            in_bounds, ids.take(starts[:, None] + step * offsets, mode="clip"), -1
        )
        self._order = np.argsort(runs.view(f"V{runs.strides[0]}").ravel())
        sorted_runs = runs[self._order]
        matches_previous = (sorted_runs[1:] == sorted_runs[:-1]) & (
            sorted_runs[1:] >= 0
        )
        self._common = np.concatenate([[-1], matches_previous.argmin(axis=1)])

    def classes(self, n_words: int) -> np.ndarray:
        """Return an equivalence class id for each sequence, based on its first `n_words` words."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = np.cumsum(self._common < n_words)
        return class_ids


def _compare_suffixes(suffixes: pa.Table, min_words: int) -> pa.Table:
    """Return one row per suffix occurrence that has a duplicate span or unresolved windows."""
    contexts = suffixes["context"].combine_chunks()
    n_left = suffixes["lead"].to_numpy()
    in_bounds, is_duplicate = _find_repeated_windows(
        contexts, n_left, suffixes["doc_id"].to_numpy(), min_words
    )
    # Every window of a suffix contains its anchor, so the duplicates form one contiguous span.
    offsets = np.arange(in_bounds.shape[1])
    left_extent = (is_duplicate * offsets).max(axis=1)
    right_extent = (is_duplicate * (min_words - offsets)).max(axis=1)

    starts = suffixes["starts"].combine_chunks()
    suffix_idx, _ = expand_segments(pc.list_value_length(starts).to_numpy())
    occurrences = suffixes.select(DOC_KEY).take(suffix_idx)
    anchor_pos = starts.flatten().to_numpy() + n_left[suffix_idx]

    is_salted = pc.is_valid(suffixes["share"]).to_numpy()
    occurrence_idx, offset = np.nonzero(
        (in_bounds & ~is_duplicate & is_salted[:, None])[suffix_idx]
    )
    words = Words.split(pc.if_else(is_salted, contexts, ""), WHITE_SPACE)
    window_starts = (words.bounds[:-1] + n_left)[suffix_idx[occurrence_idx]] - offset
    hashes = rolling_reduce(words.hashes(), min_words)[window_starts]
    doc_keys = [occurrences[key].to_numpy()[occurrence_idx] for key in DOC_KEY]
    unresolved = np.rec.fromarrays(
        [hashes, *doc_keys, anchor_pos[occurrence_idx] - offset], _WINDOW
    )
    n_unresolved = np.bincount(occurrence_idx, minlength=len(suffix_idx))
    return (
        occurrences.append_column(
            "start", pa.array(anchor_pos - left_extent[suffix_idx])
        )
        .append_column("end", pa.array(anchor_pos + right_extent[suffix_idx]))
        .append_column(
            "unsettled", pack_binary(unresolved, sizes_to_offsets(n_unresolved))
        )
        .filter(right_extent[suffix_idx] + n_unresolved > 0)
    )


def _find_repeated_windows(
    contexts: pa.Array, n_left: np.ndarray, doc_ids: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return in-bounds and duplicate window masks, indexed by [suffix, words before the anchor]."""
    word_lists = pc.ascii_split_whitespace(contexts)
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    context_offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    n_right = np.diff(context_offsets) - n_left
    right_runs = _SortedRuns(word_ids, context_offsets[:-1] + n_left, n_right, 1)
    left_runs = _SortedRuns(word_ids, context_offsets[:-1] + n_left - 1, n_left, -1)

    offsets = np.arange(n_left.max() + 1)
    in_bounds = (offsets <= n_left[:, None]) & (min_words - offsets <= n_right[:, None])
    is_duplicate = np.zeros_like(in_bounds)
    for offset, mask in enumerate(in_bounds.T):
        window_keys = left_runs.classes(offset) << 32 | right_runs.classes(
            min_words - offset
        )
        is_duplicate[mask, offset] = _occurs_in_earlier_doc(
            window_keys[mask], doc_ids[mask]
        )
    return in_bounds, is_duplicate


def _occurs_in_earlier_doc(window_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    _, key_idx = np.unique(window_keys, return_inverse=True)
    min_doc_ids = np.full(len(window_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, key_idx, doc_ids)
    return doc_ids > min_doc_ids[key_idx]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by `removed_spans` from each row's `text`."""
    for batch in slice_text_batches(batches):
        has_spans = pc.greater(pc.list_value_length(batch["removed_spans"]), 0)
        affected = batch.filter(has_spans)
        words = Words.split(affected["text"], WHITE_SPACE)
        indexed_spans = enumerate(affected["removed_spans"].to_pylist())
        cleaned = pa.array(
            [_text_without_spans(words, *entry) for entry in indexed_spans],
            batch["text"].type,
        )
        texts = pc.replace_with_mask(batch["text"], has_spans, cleaned)
        yield batch.drop_columns("text").append_column("text", texts)


def _text_without_spans(words: Words, row_idx: int, spans: list[dict]) -> bytes:
    text_end = words.text_ends[row_idx]
    starts = np.append(
        words.starts[words.bounds[row_idx] : words.bounds[row_idx + 1]], text_end
    )
    span_offsets = [starts[span[key]] for span in spans for key in ("start", "end")]
    retained_ranges = batched([words.text_starts[row_idx], *span_offsets, text_end], 2)
    cleaned = b"".join(
        words.data[start:end].tobytes() for start, end in retained_ranges
    )
    return cleaned.rstrip(WHITE_SPACE) if span_offsets[-1] == text_end else cleaned
