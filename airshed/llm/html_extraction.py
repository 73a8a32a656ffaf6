"""Extract the main text of web pages by classifying their text blocks.

Features follow Kohlschütter et al., "Boilerplate Detection using Shallow Text Features"
(2010): the word count and link density of a block and its two neighbours. Three markup context
flags are added, because counts alone cannot distinguish an ad or a user comment from an article
paragraph. The decision tree is evaluated as a Spark expression, so classification needs no
shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from airshed.llm.arrays import slice_text_batches
from airshed.llm.html_blocks import Block, extract_text_blocks
from airshed.llm.html_examples import generate_example_pages
from airshed.models.mllib import tree_nodes
from airshed.operators.joins import ensure_parallelism
from airshed.schema import InputError, build_schema
from airshed.workspace import materialize

MAX_DEPTH = 8

_BLOCK_TYPES = pa.string(), pa.int32(), pa.float64(), pa.bool_(), pa.bool_()
_BLOCKS_TYPE = pa.list_(pa.struct(list(zip(Block._fields, _BLOCK_TYPES))))


@dataclass(frozen=True)
class BlockTree:
    """Decision tree that classifies blocks as main text or boilerplate, with nodes keyed by ID."""

    nodes: dict[int, Row]

    @classmethod
    def fit(cls, labelled_pages: DataFrame, max_depth: int = MAX_DEPTH) -> "BlockTree":
        """Train on the blocks of `html`, labelling those equal to a `main_text` line positive."""
        main_lines = split(coalesce("main_text", lit("")), "\n")
        examples = transform(
            "blocks",
            lambda block, index: struct(
                array(*_block_features(index)).alias("features"),
                array_contains(main_lines, block["text"]).cast("double").alias("label"),
            ),
        )
        training_data = materialize(
            _with_blocks(labelled_pages, ["main_text"]).select(inline(examples))
        )
        if not training_data.n_rows:
            raise InputError("The labelled pages have no text to learn from")
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, impurity="entropy", seed=0
        )
        model = classifier.fit(
            training_data.rows.withColumn("features", array_to_vector("features"))
        )
        return cls({node.id: node for node in tree_nodes(model).collect()})

    def accepts(self, features: Sequence[Column], node_id: int = 0) -> Column:
        node = self.nodes[node_id]
        if node.leftChild < 0:
            return lit(node.prediction == 1)
        goes_left = (
            features[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        )
        left, right = (
            self.accepts(features, child) for child in (node.leftChild, node.rightChild)
        )
        return when(goes_left, left).otherwise(right)


def extract_main_text(pages: DataFrame, tree: BlockTree | None = None) -> DataFrame:
    """Return `page_id`, `url` and `text` (newline-separated main blocks) for each input row.

    If `tree` is omitted, one is trained on the synthetic pages from `html_examples`.

    The HTML is parsed in full, even if it is very long or malformed. Null, empty and
    boilerplate-only pages produce empty text. Null IDs and URLs pass through, duplicate rows are
    preserved, and empty input produces empty output.
    """
    tree = tree or BlockTree.fit(generate_example_pages(pages.sparkSession))
    main_blocks = F.filter(
        "blocks", lambda _, index: tree.accepts(_block_features(index))
    )
    return _with_blocks(
        ensure_parallelism(pages.select("page_id", "url", "html")), ["page_id", "url"]
    ).select("page_id", "url", array_join(main_blocks["text"], "\n").alias("text"))


def _block_features(index: Column) -> list[Column]:
    """Build the feature columns for `blocks[index]`, using 0 for missing neighbours."""
    block_window = [get("blocks", index + offset) for offset in (0, -1, 1)]
    shallow_features = [
        block[name] for block in block_window for name in ("n_words", "link_density")
    ]
    in_article = block_window[0]["in_article"]
    context_flags = [
        block_window[0]["in_furniture"],
        in_article,
        col("has_article") & ~in_article,
    ]
    return [
        zeroifnull(feature.cast("double"))
        for feature in [*context_flags, *shallow_features]
    ]


def _with_blocks(pages: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    schema = build_schema(
        pages.select(*passthrough_cols).schema, blocks=from_arrow_type(_BLOCKS_TYPE)
    )
    has_article = exists(
        "blocks", lambda block: block["in_article"] & ~block["in_furniture"]
    )
    parsed_pages = pages.select(*passthrough_cols, "html").mapInArrow(
        _parse_html_batches, schema
    )
    return parsed_pages.withColumn("has_article", has_article)


def _parse_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html"):
        blocks = [extract_text_blocks(html or "") for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column(
            "blocks", pa.array(blocks, _BLOCKS_TYPE)
        )
