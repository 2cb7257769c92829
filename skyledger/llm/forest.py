"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each prefix tree is stored as a sorted sequence of labels, so the labels under a node are contiguous
and each label shares its longest prefixes with its neighbours. The labels are range-partitioned,
which spreads a skewed node across tasks like any other key range.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from skyledger.llm.arrays import flatten_bytes

Counts = Column | np.ndarray


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and index parameters for near-duplicate detection."""

    percent: int = 75  # Minimum Jaccard similarity of a near-duplicate pair.
    shingle_words: int = 5
    trees: int = 32
    max_depth: int = 8
    leaf_size: int = (
        4  # Nodes with more documents than this are split on the next digit.
    )
    miss_rate: float = (
        1e-5  # Maximum false negative rate for a pair right at the threshold.
    )

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.leaf_size < 2 or not self.min_depth:
            raise ValueError(
                f"{self} cannot keep its miss rate; check percent or add trees."
            )

    @property
    def min_depth(self) -> int:
        """The longest prefix length that keeps the false negative rate within ``miss_rate``."""
        miss_rates = (
            math.pow(1 - (self.percent / 100) ** depth, self.trees)
            for depth in range(1, self.max_depth + 1)
        )
        return sum(rate <= self.miss_rate for rate in miss_rates)

    def links(
        self, intersection_size: Counts, size: Counts, other_size: Counts
    ) -> Counts:
        """Check whether two shingle sets meet the Jaccard threshold, using integer arithmetic."""
        return (100 + self.percent) * intersection_size >= self.percent * (
            size + other_size
        )


def walk_trees(sketches: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Scan each tree's sorted labels once and return candidate pairs and region members.

    Candidate pairs ``a < b`` share a prefix of ``depth`` digits. They are either in the same leaf
    or adjacent within a node at ``min_depth``. Each document appears in fewer than
    ``2 * leaf_size`` pairs per tree.

    Region members ``a, region`` belong to a node at ``min_depth`` for which not all pairs were
    emitted, because the node was split further or may continue in another batch.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["doc_id"].to_numpy()
            sizes = batch["size"].to_numpy()
            digits = (
                flatten_bytes(batch["label"])[0].view(np.uint16).reshape(len(batch), -1)
            )
            adjacent_depths = _common_prefix_depth(digits, 1)
            leaf_depth = _leaf_depths(adjacent_depths, config)
            for step in range(1, config.leaf_size):
                depth = _common_prefix_depth(digits, step)
                idx = np.flatnonzero(
                    depth >= (leaf_depth[:-step] if step > 1 else config.min_depth)
                )
                left_sizes = sizes[idx]
                right_sizes = sizes[idx + step]
                idx = idx[
                    config.links(
                        np.minimum(left_sizes, right_sizes), left_sizes, right_sizes
                    )
                ]
                a, b = np.sort([ids[idx], ids[idx + step]], axis=0)
                yield _to_record_batch(
                    a, b, depth[idx], pa.nulls(len(idx), pa.binary())
                )

            node_ids = _assign_node_ids(adjacent_depths, config.min_depth)
            incomplete = (
                (leaf_depth > config.min_depth)
                | (node_ids == 0)
                | (node_ids == node_ids[-1])
            )
            region = pc.binary_slice(
                batch["label"].filter(incomplete), 0, 2 + 2 * config.min_depth
            )
            nulls = pa.nulls(len(region), pa.int64())
            yield _to_record_batch(
                ids[incomplete], nulls, nulls, region.cast(pa.binary())
            )

    label_bytes = 2 + 2 * config.max_depth
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {config.trees - 1})) AS tree")
        .selectExpr(
            f"substring(labels, tree * {label_bytes} + 1, {label_bytes}) AS label",
            "doc_id",
            "size",
        )
        .repartitionByRange("label", "doc_id")
        .sortWithinPartitions("label", "size", "doc_id")
        .mapInArrow(scan_partition, "a bigint, b bigint, depth bigint, region binary")
    )


def _to_record_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["a", "b", "depth", "region"])


def _common_prefix_depth(digits: np.ndarray, step: int) -> np.ndarray:
    """Return the common prefix length of labels ``step`` rows apart, or -1 across trees."""
    return (
        np.logical_and.accumulate(digits[:-step] == digits[step:], axis=1).sum(axis=1)
        - 1
    )


def _assign_node_ids(adjacent_depths: np.ndarray, depth: int) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(adjacent_depths < depth)])


def _leaf_depths(adjacent_depths: np.ndarray, config: LSHForestConfig) -> np.ndarray:
    """Return the smallest depth at which each label's node has at most ``leaf_size`` documents."""
    depths = np.full(len(adjacent_depths) + 1, config.min_depth)
    for depth in range(config.min_depth, config.max_depth + 1):
        node_ids = _assign_node_ids(adjacent_depths, depth)
        depths += np.bincount(node_ids)[node_ids] > config.leaf_size
    return depths
