"""Distributed connected components for graphs of any size.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond")
alternate until every component is a star rooted at its smallest node. The number of iterations is
logarithmic in the longest path, and the edge count never grows. High-degree nodes need only a
pre-aggregated minimum and a skewed join that adaptive query execution can split.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.joins import join_lookup
from auditlake.session import stage

MAX_BATCHES_PER_CHUNK = 100
"""Maximum number of Arrow batches of edges (10,000 rows by default) a task holds in memory."""


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its smallest reachable node, as `component`.

    `links` has two bigint columns, in either order, and may contain duplicates. Isolated nodes
    and the smallest node of each component are omitted from the result.
    """
    endpoint_cols = links.columns
    edges = links.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = stage(_contract_local_edges(edges.filter("node > parent").distinct()))
    while not _is_star_forest(edges):
        edges = stage(_contract_local_edges(_small_star(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    joined = join_lookup(edges, min_parents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = join_lookup(edges, min_parents, ["node"], "inner")
    reparented = joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return reparented.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(has_parent) = 1 AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").count() == 0


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges in each chunk of a partition into stars, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, MAX_BATCHES_PER_CHUNK)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, endpoints = np.unique(np.concatenate(columns), return_inverse=True)
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
            has_parent = nodes[root] != nodes
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
            )

    return edges.mapInArrow(contract_partition, "node long, parent long")
