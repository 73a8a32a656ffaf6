"""Tests for the corpus queries and pipeline on sample and empty tables."""

import re
from contextlib import nullcontext
from html import unescape
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airshed.llm import queries
from airshed.llm.corpus import REQUIRED_COLUMNS
from airshed.llm.encoders import tokenizer_file
from tests.compare import assert_same_rows
from tests.failures import losing_shuffle_files
from tests.llm.samples import replace_random_words, generate_words
from tests.side_by_side import get_cached_result

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.packing,
        queries.near_duplicates,
        queries.sharding,
        queries.token_counts,
        queries.decontamination,
        queries.quality_scores,
        queries.main_texts,
        queries.passage_dedup,
        queries.url_verdicts,
        corpus_pipeline.run,
    )
}


def write_data_dir(
    output_dir: Path, schema_dir: str, **rows_by_table: list[tuple]
) -> str:
    for name in REQUIRED_COLUMNS:
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, small_sample_dir) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty-corpus"), small_sample_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(request, spark, empty_dir, name):
    assert (
        get_cached_result(
            request, lambda query: QUERIES[query](spark, empty_dir).collect()
        )
        == []
    )


@pytest.mark.parametrize(
    ("query", "sql", "finding"),
    [
        (queries.decontamination, queries.DECONTAMINATION_SQL, "contaminated"),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL, "n_links"),
        (queries.passage_dedup, queries.PASSAGE_DEDUP_SQL, "removed_spans"),
    ],
    ids=["decontamination", "near_duplicates", "passage_dedup"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql, finding):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        expected = pa.table(connection.sql(sql))
    assert any(expected[finding].to_pylist())
    assert_same_rows(query(spark, sample_dir), expected)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, sample_dir), expected)


@pytest.mark.parametrize("conditions", [nullcontext, losing_shuffle_files])
def test_pipeline_applies_every_stage(spark, tmp_path, small_sample_dir, conditions):
    rng = Random(11)
    original, passage, unique, benchmark, clean = (
        generate_words(rng, n) for n in (300, 60, 200, 30, 900)
    )
    words_by_doc = {
        1: original + passage,
        2: original + passage,
        3: replace_random_words(rng, original, 2) + passage,
        4: unique[:100] + passage + unique[100:],
        5: passage,
        6: generate_words(rng, 50) + benchmark,
        7: ["spam"] * 50,
        8: clean,
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
    rows = [(doc_id, text, None, None, len(text)) for doc_id, text in texts.items()]
    rows += [rows[-1], (9, None, None, None, None), (10, "", "en", "a", 0)]
    benchmark_rows = [(0, " ".join(benchmark))]
    data_dir = write_data_dir(
        tmp_path, small_sample_dir, documents=rows, benchmark=benchmark_rows
    )

    with conditions(spark):
        pieces = (
            corpus_pipeline.run(spark, data_dir).orderBy("doc_id", "start").collect()
        )

    tokens_by_doc = {}
    for piece in pieces:
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.PACKING_TOKENIZER)))
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == {1: texts[1], 4: " ".join(unique), 8: texts[8]}
