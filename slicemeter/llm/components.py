"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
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

from slicemeter.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``pairs`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star; the iteration count is logarithmic in the length of
    the longest chain. Minima are aggregated map-side and joined back, so no single task collects
    all the edges of a high-degree node.
    """
    src_col, dst_col = pairs.columns
    edges = materialize(
        pairs.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct(),
        "links",
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task-local edge list to at most one edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _with_min_root(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``least``: the minimum root of the node in ``join_key``, defaulting to the node itself.

    The minima are materialized first because Spark's skew join handling requires plain inputs.
    """
    min_roots = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    joined = edges.join(materialize(min_roots, "minima"), join_key, "left")
    return joined.withColumn("least", coalesce("least", join_key))


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_root(edges, "root").select("node", col("least").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    new_edges = _with_min_root(edges, "node").select(
        new_node.alias("node"), col("least").alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return not degrees.filter((col("has_root") == 1) & (col("n") > 1)).count()
