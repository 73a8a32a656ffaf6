"""Detect evaluation benchmark contamination in training documents.

The documents are never shuffled: the benchmark is sent to the executors in size-bounded chunks,
and each chunk requires one Wu-Manber scan of the corpus. A single chunk needs no shuffle at all.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    octet_length,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from airshed.llm.arrays import expand_segments, run_offsets, slice_text_batches
from airshed.llm.corpus import (
    DOC_KEY,
    prepare_texts,
    join_on_doc_key,
    exclude_documents,
)
from airshed.llm.spans import SPANS_TYPE, total_span_length, merge_spans
from airshed.llm.words import NOT_ALPHANUMERIC, Words, rolling_reduce
from airshed.llm.wu_manber import WuManber
from airshed.operators.joins import union_all
from airshed.operators.ordering import with_prefix_sum
from airshed.workspace import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BENCHMARK_BYTES_PER_SCAN = 16 * 2**20

_HITS_SCHEMA = f"doc_id long, version long, n_words long, spans {SPANS_TYPE}, item_ids array<string>"
_MATCH_COLUMNS = ("spans", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    bytes_per_scan: int = BENCHMARK_BYTES_PER_SCAN,
) -> DataFrame:
    """Find the word spans in each document that match a benchmark window (word n-gram).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    `window_words` consecutive words of an item (`item_id`, `text`); a shorter item is one window.

    Returns one row per input row with `doc_id`, `n_words`, the matched `spans`, the matched word
    count `n_hit`, the sorted matching `item_ids` (as strings), and a `contaminated` flag that is
    true when at least `contaminated_percent` percent of the words match.

    Null or empty text has no words, so such an item has no windows. Items with a null id still
    match but are omitted from `item_ids`, which is deduplicated. Duplicate documents and those
    with a null id are scanned normally. An empty benchmark matches nothing, and empty `docs`
    produces an empty result.
    """
    matches = _scan_for_matches(docs, benchmark, window_words, bytes_per_scan)
    return matches.drop("version").withColumn(
        "contaminated", _meets_hit_threshold(contaminated_percent)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows flagged by `find_contamination`; keep all others unchanged, regardless of id."""
    matches = _scan_for_matches(docs, benchmark, WINDOW_WORDS, BENCHMARK_BYTES_PER_SCAN)
    return exclude_documents(
        docs, matches.filter(_meets_hit_threshold(CONTAMINATED_PERCENT))
    )


def _meets_hit_threshold(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _scan_for_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, bytes_per_scan: int
) -> DataFrame:
    """Scan the documents once per benchmark chunk and merge the matches.

    The first scan returns every row. Later scans run sequentially and materialize only their hits.
    """
    texts = prepare_texts(docs)
    scans = (
        texts.mapInArrow(partial(_scan, items, window_words), _HITS_SCHEMA)
        for items in _split_benchmark(benchmark, bytes_per_scan)
    )
    matches = next(scans)
    if extra_scans := [
        materialize(scan.filter(size("spans") > 0)).rows for scan in scans
    ]:
        agg_exprs = [
            flatten(collect_set(name)).alias(f"more_{name}") for name in _MATCH_COLUMNS
        ]
        extra_matches = materialize(
            union_all(extra_scans).groupBy(*DOC_KEY).agg(*agg_exprs)
        )
        matches = join_on_doc_key(matches, extra_matches, "left").withColumns(
            {
                name: coalesce(concat(name, f"more_{name}"), name)
                for name in _MATCH_COLUMNS
            }
        )
    return matches.select(
        *DOC_KEY,
        "n_words",
        merge_spans(col("spans")).alias("spans"),
        sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
    ).withColumn("n_hit", total_span_length("spans"))


def _split_benchmark(benchmark: DataFrame, bytes_per_scan: int) -> Iterator[pa.Table]:
    """Yield one or more benchmark chunks, each of at most `bytes_per_scan` plus one item."""
    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    keyed_df = items.distinct().withColumn("key", xxhash64("item_id", "text"))
    n_bytes = octet_length("text") + zeroifnull(octet_length("item_id")) + 8
    offsets_df = materialize(with_prefix_sum(keyed_df, n_bytes, ["key"])).rows
    chunk_col = expr(f"before DIV {bytes_per_scan}")
    for chunk_id in sorted(
        row[0] for row in offsets_df.select(chunk_col).distinct().collect()
    ) or [0]:
        yield offsets_df.filter(chunk_col == chunk_id).select(
            "item_id", "text"
        ).toArrow()


class _WindowIndex:
    """An inverted index from distinct benchmark windows of one length to their source items."""

    def __init__(self, items: Words, starts: np.ndarray, length: int):
        hashes = rolling_reduce(items.hashes(), length)[starts]
        order = np.argsort(hashes, kind="stable")
        self.length = length
        self._bounds = run_offsets(hashes[order])
        self._items = items.text_of(starts[order])
        self._matcher = WuManber(items, starts[order][self._bounds[:-1]], length)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's starting word index and the matching (text, item) index pairs."""
        starts, windows = self._matcher.find(words)
        text_idx, window_idx = np.unique(
            np.stack([words.text_of(starts), windows]), axis=1
        )
        hit_idx, pos = expand_segments(np.diff(self._bounds)[window_idx])
        return starts, np.stack(
            [text_idx[hit_idx], self._items[self._bounds[window_idx[hit_idx]] + pos]]
        )


def _build_window_indexes(
    texts: pa.ChunkedArray, window_words: int
) -> list[_WindowIndex]:
    """Build one index per window length, so short items don't limit the other Wu-Manber shifts."""
    if not len(texts):
        return []
    items = Words.split(texts.combine_chunks(), NOT_ALPHANUMERIC, lower=True)
    starts_by_length = {
        n: items.bounds[:-1][items.counts == n] for n in range(1, window_words)
    }
    starts_by_length[window_words] = items.window_starts(window_words)
    return [
        _WindowIndex(items, starts, length)
        for length, starts in starts_by_length.items()
        if len(starts)
    ]


def _scan(
    items: pa.Table, window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indexes = _build_window_indexes(items["text"], window_words)
    item_ids = items["item_id"].combine_chunks()
    for batch in slice_text_batches(batches):
        words = Words.split(batch["text"], NOT_ALPHANUMERIC, lower=True)
        hits = [np.empty((2, 0), np.int64)]
        pairs = [np.empty((2, 0), np.int64)]
        for index in indexes:
            starts, text_item_pairs = index.find(words)
            hits.append(np.stack([starts, starts + index.length]))
            pairs.append(text_item_pairs)

        hit_bounds = np.unique(np.hstack(hits), axis=1)
        hit_rows = words.text_of(hit_bounds[0])
        spans = pa.StructArray.from_arrays(
            list(hit_bounds - words.bounds[hit_rows]), ["start", "end"]
        )
        text_idx, item_idx = np.unique(np.hstack(pairs), axis=1)
        yield (
            batch.select(DOC_KEY)
            .append_column("n_words", pa.array(words.counts))
            .append_column("spans", _lists_by_row(spans, hit_rows, len(batch)))
            .append_column(
                "item_ids", _lists_by_row(item_ids.take(item_idx), text_idx, len(batch))
            )
        )


def _lists_by_row(
    values: pa.Array, sorted_row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    offsets = np.searchsorted(sorted_row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
