"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are materialized as Parquet in
the shared directory, so losing an executor never requires recomputing more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from airshed.llm.corpus import read_corpus_table
from airshed.llm.decontamination import drop_contaminated
from airshed.llm.encoders import tokenizer_file
from airshed.llm.jaccard_join import drop_near_duplicates
from airshed.llm.packing import pack_documents
from airshed.llm.quality_rules import drop_low_quality
from airshed.llm.queries import PACKING_TOKENIZER
from airshed.llm.repeated_passages import remove_repeated_passages
from airshed.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents and drop documents left empty as a result."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    is_modified = col("n_removed_words") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("original.n_chars"))
    updated = (
        col("original").withField("text", col("text")).withField("n_chars", n_chars)
    )
    retained_docs = deduped.filter(~is_modified | (col("text") != ""))
    return retained_docs.select(updated.alias("updated")).select("updated.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk of token IDs with its checksum and position in a training sequence."""
    chunks = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("passage_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents in `sf_dir` and return the packed token chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs
