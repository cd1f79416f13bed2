"""Connected components via distributed union-find, using only DataFrame operations."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.scratch import ScratchTables

_LINKS_PER_TASK = 2_000_000


def find_roots(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's minimum id.

    ``links`` is an undirected edge list with two id columns. Duplicate edges and self-loops are
    ignored. Iterations alternate between merging each node's parents and compressing paths (the
    small-star and large-star steps of Kiveris et al., 2014). The edge count never grows, a chain of
    n nodes takes O(log n) iterations, and high-degree nodes are only aggregated or joined on.
    """
    id_cols = links.columns
    edges = links.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges, n_edges = scratch.store_with(edges.where("node != root"), F.count("*"))
    n_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism, n_edges // _LINKS_PER_TASK
    )
    for step in cycle((_merge_parents, _compress_paths)):
        parents, n_forks = scratch.store_with(
            _find_parents(edges).coalesce(n_partitions), F.count_if("forks")
        )
        if not n_forks:
            return parents.select("node", F.col("parent").alias("root"))
        edges = scratch.store(step(edges, parents).coalesce(n_partitions))


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour as ``parent``, if it is smaller than the node.

    ``forks`` is true when the node has more than one distinct neighbour.
    """
    symmetric_edges = edges.union(edges.select("root", "node"))
    nodes = symmetric_edges.groupBy("node").agg(
        F.min("root").alias("parent"), (F.min("root") < F.max("root")).alias("forks")
    )
    return nodes.where("parent < node")


def _merge_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent (small-star)."""
    joined = edges.join(parents, "node")
    return joined.selectExpr("if(root = parent, node, root) AS node", "parent AS root")


def _compress_paths(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's parent, if any (large-star)."""
    joined = edges.join(parents.withColumnRenamed("node", "root"), "root", "left")
    return joined.select("node", F.coalesce("parent", "root").alias("root"))
