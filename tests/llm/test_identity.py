"""Test that each row is filtered on its own text, even when its ID is null or not unique."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from airshed.llm.corpus import with_doc_key, exclude_documents
from airshed.llm.decontamination import drop_contaminated
from airshed.llm.jaccard_join import drop_near_duplicates
from airshed.llm.quality_rules import drop_low_quality
from tests.compare import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    make_labels_df,
    generate_words,
)


def make_clean_rows() -> list[tuple]:
    rng = Random(12)
    return [
        (doc_id, " ".join(generate_words(rng, 200))) for doc_id in (1, 2, 2, None, None)
    ]


def test_quality_filter_keeps_clean_rows_with_same_id(spark):
    docs = make_documents_df(
        spark, [*make_clean_rows(), (1, "spam " * 50), (None, "short"), (None, None)]
    )
    assert_same_rows(
        drop_low_quality(docs, make_labels_df(spark, [])),
        make_documents_df(spark, make_clean_rows()),
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_decontamination_keeps_clean_rows_with_same_id(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    item = " ".join(generate_words(Random(13), 30))
    benchmark = spark.range(1).select(
        col("id").alias("item_id"), lit(item).alias("text")
    )
    docs = make_documents_df(spark, [*make_clean_rows(), (1, item), (None, item)])
    assert_same_rows(
        drop_contaminated(docs, benchmark), make_documents_df(spark, make_clean_rows())
    )


def test_deduplication_keeps_dissimilar_rows_with_same_id(spark):
    rows = make_clean_rows()
    near_duplicate = " ".join(replace_random_words(Random(14), rows[0][1].split(), 1))
    docs = make_documents_df(
        spark, [*rows, (2, near_duplicate), (None, rows[0][1]), rows[1], rows[4]]
    )
    assert_same_rows(drop_near_duplicates(docs), make_documents_df(spark, rows))


def test_doc_keys_do_not_collide_for_many_null_ids(spark):
    docs = spark.range(400_000).selectExpr(
        "id", "bigint(NULL) doc_id", "md5(string(id)) text"
    )
    retained_docs = exclude_documents(docs, with_doc_key(docs.filter("id % 2 = 0")))
    assert retained_docs.groupBy(col("id") % 2).count().collect() == [(1, 200_000)]
