"""Run the corpus operators on a data directory, with reference DuckDB SQL where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from airshed.llm.corpus import read_corpus_table
from airshed.llm.decontamination import find_contamination
from airshed.llm.encoders import tokenizer_file
from airshed.llm.html_extraction import extract_main_text
from airshed.llm.jaccard_join import jaccard_join
from airshed.llm.packing import split_into_pieces, place_pieces
from airshed.llm.quality_classifier import score_quality
from airshed.llm.quality_rules import classify_quality
from airshed.llm.repeated_passages import remove_repeated_passages
from airshed.llm.sharding import write_shards
from airshed.llm.token_counts import count_tokens
from airshed.llm.url_filter import UrlRule, filter_urls, outcomes_from_documents
from airshed.workspace import new_output_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
N_SHARDS = 24
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and classification under the fixed and learned rules."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classified = classify_quality(docs, labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and token id checksum of each document piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    checksum = crc32("token_ids").alias("ids_crc32")
    return place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""


def sharding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 24 shards balanced by byte size and return a manifest of the rows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = write_shards(
        docs, N_SHARDS, f"{output_dir or new_output_dir(spark, 'shards')}/shards"
    )
    return shards.select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 4,096-token context limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS n, unnest(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' ')
    )) AS passage
    FROM split WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS first, unnest(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' ')
    )) AS passage
    FROM split, (SELECT DISTINCT n FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT id, CAST(item_id AS VARCHAR) AS item, unnest(range(first, first + n)) AS word
        FROM passages JOIN windows USING (n, passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE kind = 'document'
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using `source` as the host and `lang` as the path."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, host=col("source"), path=col("lang"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


PASSAGE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+[\x20\x09-\x0D]*') AS spaced
    FROM documents
), windows AS (
    SELECT *, string_agg(word, ' ') OVER fifty AS passage, count(*) OVER fifty = 50 AS is_whole
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
            unnest(spaced) AS spaced
        FROM split
    )
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, spaced, bool_or(is_whole AND doc_id > first_holder) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT *, min(doc_id) OVER (PARTITION BY passage) AS first_holder FROM windows)
), spans AS (
    SELECT doc_id, {'start': min(place), 'end': max(place) + 1} AS span
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS stretch
        FROM judged WHERE removed
    )
    GROUP BY doc_id, stretch
), rests AS (
    SELECT doc_id, string_agg(if(removed, '', spaced), '' ORDER BY place) AS rest,
        arg_max(removed, place) AS lost_end, count(*) FILTER (removed) AS n_removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id,
    regexp_replace(regexp_extract(text, '^[\x20\x09-\x0D]*') || coalesce(rest, ''),
        if(lost_end, '[\x20\x09-\x0D]+$', '$'), '') AS text,
    ARRAY(SELECT span FROM spans WHERE spans.doc_id = documents.doc_id ORDER BY span)
        AS removed_spans,
    coalesce(n_removed, 0) AS n_removed_words
FROM documents LEFT JOIN rests USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on `URL_RULES` or the labels of documents on its host."""
    pages, docs, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    outcomes = outcomes_from_documents(extract_main_text(pages), docs, labels)
    return filter_urls(pages, outcomes, URL_RULES)
