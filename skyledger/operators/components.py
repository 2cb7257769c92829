"""Connected components by iterative graph contraction.

Each iteration assigns random priorities to the nodes and merges each node into the node with the
lowest priority value that it is known to be connected to. On average, this shrinks any graph,
including long chains, by a constant fraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Computing local components within each bounded chunk of edges converges
much faster in practice, and resolves the remaining graph once it fits in a single chunk.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from skyledger.operators.skew import salted_join
from skyledger.sources.scratch import IntermediateTables, materialize

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node in its ``component``."""
    with IntermediateTables() as tables:
        mappings = []
        while (num_chunks := ceil(edges.count() / chunk_size)) > 1:
            local_roots = _find_local_roots(
                edges.coalesce(num_chunks),
                f"xxhash64({{}}, {len(mappings)})",
                chunk_size,
            )
            representative = min_by("component", "priority").alias("component")
            mappings.append(
                tables.keep(local_roots.groupBy("node").agg(representative))
            )
            previous_edges, edges = edges, tables.keep(
                _contract_edges(edges, mappings[-1])
            )
            tables.release(previous_edges)
        labels = _find_local_roots(edges.coalesce(1), "{}", chunk_size).drop("priority")
        if mappings:
            labels = _relabel_by_min_node(
                tables.keep(reduce(_compose_labels, reversed(mappings), labels))
            )
        return materialize(labels)


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, then drop self-loops and duplicate edges."""
    degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    for endpoint, other_endpoint in ("ab", "ba"):
        keyed_edges = edges.withColumnRenamed(endpoint, "node")
        joined = salted_join(
            keyed_edges, mapping, ["node"], other_endpoint, sizes=degrees
        )
        edges = joined.selectExpr(other_endpoint, f"component AS {endpoint}")
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Propagate component labels from later iterations to the nodes of an earlier iteration."""
    final_labels = later.selectExpr("node AS component", "component AS final")
    joined = salted_join(earlier, final_labels, ["component"], "node", "left")
    return joined.selectExpr("node", "coalesce(final, component) AS component")


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(
        F.min("node").alias("name"), count("*").alias("count")
    )
    joined = salted_join(labels, min_nodes, ["component"], "node", sizes=min_nodes)
    return joined.selectExpr("node", "name AS component")


def _find_local_roots(
    edges: DataFrame, priority_template: str, chunk_size: int
) -> DataFrame:
    """Within each chunk, map every node to the reachable node with the lowest priority value."""

    def label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_priority, b_priority = map(
            np.asarray, pa.Table.from_batches(chunk).columns
        )
        nodes, first_index, inverse = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priorities = np.r_[a_priority, b_priority][first_index]
        order = np.argsort(priorities, stable=True)
        left, right = np.argsort(order)[inverse].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[left] != parent[right]).any():
            edge_roots = parent[left], parent[right]
            np.minimum.at(parent, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        roots = order[parent]
        return pa.record_batch(
            {
                "node": nodes[order],
                "component": nodes[roots],
                "priority": priorities[roots],
            }
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield label_chunk(chunk)
                chunk = []
        if chunk:
            yield label_chunk(chunk)

    priorities = (
        f"{priority_template.format(col)} AS {col}_priority" for col in ("a", "b")
    )
    with_priorities = edges.selectExpr("a", "b", *priorities)
    return with_priorities.mapInArrow(
        label_partition, "node bigint, component bigint, priority bigint"
    )
