"""Test that operators returning full rows preserve nested metadata on large-input code paths."""

from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import expr, struct, to_json

from airshed.llm.decontamination import drop_contaminated
from airshed.llm.jaccard_join import drop_near_duplicates
from airshed.llm.quality_rules import drop_low_quality
from airshed.llm.repeated_passages import remove_repeated_passages
from airshed.llm.sharding import assign_shards
from airshed.operators.reshape import create_small_dataframe
from tests.llm.samples import make_documents_df, make_labels_df, generate_words
from tests.side_by_side import get_cached_result

METADATA = {
    "headers": "map('etag', string(doc_id), 'age', NULL)",
    "links": "array(named_struct('rank', doc_id, 'query', map('page', 1)), NULL)",
    "raw": "parse_json(concat('{\"id\": ', doc_id, '}'))",
    "crawled_at": "timestamp_micros(1699155000123456 + doc_id)",
}
N_COPIES = 30
EXPECTED_ROW_COUNTS = {
    "quality": N_COPIES + 1,
    "near_duplicates": 2,
    "passages": N_COPIES + 1,
    "contamination": N_COPIES + 1,
    "shards": N_COPIES + 1,
}


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_preserves_map_variant_and_timestamp_columns(request, spark, as_if_large, name):
    duplicate_text, unique_text = (
        " ".join(generate_words(Random(seed), 80)) for seed in (15, 16)
    )
    docs = make_documents_df(
        spark, enumerate([duplicate_text] * N_COPIES + [unique_text])
    )
    docs = docs.withColumns({column: expr(value) for column, value in METADATA.items()})
    empty_benchmark = create_small_dataframe(spark, [], "item_id long, text string")
    operators = {
        "quality": partial(drop_low_quality, labels=make_labels_df(spark, [])),
        "near_duplicates": drop_near_duplicates,
        "passages": remove_repeated_passages,
        "contamination": partial(drop_contaminated, benchmark=empty_benchmark),
        "shards": partial(assign_shards, n_shards=2),
    }
    metadata = to_json(struct("doc_id", *METADATA))

    result = get_cached_result(
        request, lambda case: operators[case](docs).select(metadata).collect()
    )

    assert len(result) == EXPECTED_ROW_COUNTS[name]
    assert set(result) <= set(docs.select(metadata).collect())
