"""Connected components of a graph stored as a DataFrame of edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from leafmill.llm.corpus import store
from leafmill.runtime.balancing import lookup_join
from leafmill.runtime.scratch import release

EDGES_SCHEMA = "node long, component long"


def connected_components(
    edge_list: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each node with the smallest node id in its connected component.

    ``edge_list`` is a materialized DataFrame with two long columns. Returns ``node`` and
    ``component``, omitting the root of each component. In each iteration, tasks contract about
    ``edges_per_task`` edges each into stars. Every node then takes its smallest neighbor as parent
    and is relinked to its grandparent (pointer jumping), while all other edges are relinked to the
    parents of their endpoints. No step collects a node's adjacency list.
    """
    edges = edge_list.toDF("node", "component")
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        star_edges = edges.repartition(num_partitions).mapInArrow(
            _contract_edges, EDGES_SCHEMA
        )
        star_edges = store(star_edges.distinct() if num_partitions > 1 else star_edges)
        release(edges)
        if num_partitions == 1:
            return star_edges
        edges = _relink_to_parents(star_edges)
        if edges is None:
            return star_edges
        release(star_edges)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node reachable through this partition's edges."""
    endpoints = np.hstack(
        [np.zeros((2, 0), np.int64), *(batch.columns for batch in batches)]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    non_roots = np.flatnonzero(nodes[root] != nodes)
    yield pa.record_batch(
        {"node": nodes[non_roots], "component": nodes[root[non_roots]]}
    )


def _relink_to_parents(edges: DataFrame) -> DataFrame | None:
    """Return the next iteration's edges, or None if every node already links only to its root."""
    parents = store(edges.groupBy("node").agg(F.min("component").alias("parent")))
    lower_parents = parents.toDF("component", "lower_parent")
    joined = lookup_join(edges, parents, "node")
    joined = store(
        lookup_join(joined, lower_parents, "component", "left", census=edges)
    )
    is_parent_edge = col("component") == col("parent")
    next_edges = None
    if not joined.filter(~is_parent_edge | col("lower_parent").isNotNull()).isEmpty():
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        dst = coalesce("lower_parent", "component")
        endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("component")
        next_edges = store(joined.filter(src != dst).select(*endpoints).distinct())
    release(parents, joined)
    return next_edges
