"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path graph
converges in a logarithmic number of steps, and the edge count never grows. No step collects a
node's neighbours in one task: they are partially aggregated, and high-degree nodes are salted
in joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from airshed.operators.joins import join_lookup
from airshed.workspace import Sized, materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no row of their own in the output.
    """
    edges = materialize(_canonicalize_edges(raw_edges))
    while not _is_star_forest(edges.rows):
        edges = materialize(_canonicalize_edges(_large_star(edges)))
        edges = materialize(_canonicalize_edges(_small_star(edges)))
    return edges.rows


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `root`; drop self-loops and duplicates."""
    edges = raw_edges.toDF("a", "b").filter(col("a") != col("b"))
    return (
        edges.select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "root")
        .distinct()
    )


def _min_neighbours(edges: Sized, key_col: str) -> Sized:
    """Map each `node` (as `key_col`) to its minimum neighbour `least`, a subset of the edges."""
    return edges.view(
        lambda df: df.groupBy("node").agg(F.min("root")).toDF(key_col, "least")
    )


def _large_star(edges: Sized) -> DataFrame:
    """Replace each edge's `root` with that node's minimum smaller neighbour, if it has one."""
    joined_df = join_lookup(
        edges.rows, _min_neighbours(edges, "root"), ["root"], "left"
    )
    return joined_df.select("node", coalesce("least", "root"))


def _small_star(edges: Sized) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = join_lookup(edges.rows, _min_neighbours(edges, "node"), ["node"])
    return joined_df.select(source_node, "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    is_violation = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
