"""Small test corpora. All text, including the malformed samples, is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One two three FOUR",
    "café CAFÉ café 日本語 \U0001f600 no break wide",
    "nul\x00inside a\x1fb ▁mark ▁▁ <s> <|endoftext|>  two  spaces \n\nend.\n",
    "x" * 70_000,
    "la " * 400,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "version row piece group size shard slot spans removed_spans n_words words carried rank"
    " length start host path rule alpha quality blocks set_id kept _key _bucket _salt a.b"
).split()


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate random words with a negligible chance of repeated 5-grams."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "é",
        "or",
        "pe",
        "vin",
        "da",
        "st",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.getrandbits(40)}" if i in positions else w for i, w in enumerate(words)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id`, `text` and columns with conflicting names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
