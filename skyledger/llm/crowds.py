"""Exact search for near-duplicate edges missed in dense regions of the LSH forest.

When a region is split into deeper leaves, two near-duplicates may never become neighbours: for
example, a page and its bare template among thousands of other pages built from that template.
Similarity bounds prune almost every member. The remaining candidates are compared in tiles of
bounded size, which emit only enough edges to connect them rather than all matching pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from skyledger.llm.forest import LSHForestConfig
from skyledger.operators.skew import salted_join
from skyledger.sources.scratch import IntermediateTables
from skyledger.sources.tables import empty_table

# Target number of shingles on each side of a tile. Every document counts as at least 256.
SHINGLES_PER_TILE = 1 << 18
_MIN_WEIGHT = 256
_MATRIX_COLUMNS = 4096
_EDGE_SCHEMA = "a bigint, b bigint"


def hidden_links(
    members: DataFrame,
    labels: DataFrame,
    shingle_sets: DataFrame,
    config: LSHForestConfig,
    intermediates: IntermediateTables,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return edges ``a, b`` connecting components with near-duplicate ``members`` in one region."""
    unresolved_members = intermediates.keep(
        _find_unresolved_regions(members.join(labels, "doc_id"), intermediates)
    )
    if unresolved_members.isEmpty():
        return empty_table(shingle_sets.sparkSession, _EDGE_SCHEMA)
    shingle_sets = intermediates.keep(
        shingle_sets.join(
            unresolved_members.select("doc_id", "component").distinct(), "doc_id"
        )
    )
    candidates = intermediates.keep(
        unresolved_members.join(
            _count_shared_shingles(shingle_sets, config, intermediates), "doc_id"
        )
    )
    group_stats = intermediates.keep(
        candidates.groupBy("crowd")
        .agg(
            F.min("size").alias("smallest"),
            count("*").alias("count"),
            expr("min(component) < max(component) AS divided"),
        )
        .filter("divided")
    )
    if group_stats.isEmpty():
        return empty_table(shingle_sets.sparkSession, _EDGE_SCHEMA)
    filtered_candidates = intermediates.keep(
        salted_join(
            candidates, group_stats, ["crowd"], "doc_id", sizes=group_stats
        ).filter(config.links(col("shared"), col("size"), col("smallest")))
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, config)

    return (
        _assign_tiles(filtered_candidates, config, intermediates, tile_shingles)
        .join(shingle_sets, "doc_id")
        .selectExpr("crowd", "inline(tiles)", "component", "size", "shingles")
        .groupBy("crowd", "anchor_block", "probe_block")
        .applyInArrow(find_edges, _EDGE_SCHEMA)
    )


def _find_unresolved_regions(
    members: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Return members of multi-component regions, keyed by the largest component as ``crowd``.

    The same documents share a region in most trees, so this key avoids comparing them once per tree.
    """
    regions = intermediates.keep(
        members.groupBy("region", "component")
        .count()
        .groupBy("region")
        .agg(
            expr("min_by(component, struct(-count, component)) AS crowd"),
            count("*").alias("components"),
            F.sum("count").alias("count"),
        )
        .filter("components > 1")
    )
    unresolved_members = salted_join(
        members, regions, ["region"], "doc_id", sizes=regions
    )
    return unresolved_members.select("crowd", "doc_id", "component").distinct()


def _count_shared_shingles(
    shingle_sets: DataFrame, config: LSHForestConfig, intermediates: IntermediateTables
) -> DataFrame:
    """Count shingles ``shared`` with other components, keeping documents with enough to match."""
    postings = shingle_sets.selectExpr(
        "doc_id", "size", "component", "explode(shingles) AS shingle"
    )
    shared_shingles = intermediates.keep(
        postings.groupBy("shingle")
        .agg(
            count("*").alias("count"),
            expr("min(component) < max(component) AS crosses"),
        )
        .filter("crosses")
    )
    return (
        salted_join(
            postings,
            shared_shingles,
            ["shingle"],
            "doc_id",
            "left_semi",
            sizes=shared_shingles,
        )
        .groupBy("doc_id")
        .agg(F.min("size").alias("size"), count("*").alias("shared"))
        .filter(config.links(col("shared"), col("size"), col("shared")))
    )


def _assign_tiles(
    candidates: DataFrame,
    config: LSHForestConfig,
    intermediates: IntermediateTables,
    tile_shingles: int,
) -> DataFrame:
    """Assign each document to the tiles in which it is compared.

    The smaller document of a matching pair must be an anchor: one that shares enough shingles to
    match a document of its own size. Every anchor block is paired with every probe block, unless
    both belong to the largest component (``crowd``), whose blocks have negative ids.
    """
    docs = candidates.withColumns(
        {
            "probe": lit(True),
            "anchor": config.links(col("shared"), col("size"), col("size")),
            "inside": expr("component = crowd"),
            "outside": expr("component <> crowd"),
            "weight": greatest("size", lit(_MIN_WEIGHT)),
        }
    )
    block_count_exprs = [
        expr(
            f"ceil(sum(if({role} AND {side}, weight, 0)) / {tile_shingles}) AS {role}s_{side}"
        )
        for role in ("anchor", "probe")
        for side in ("inside", "outside")
    ]

    def build_tiles_sql(role: str, other_role: str) -> str:
        block_by_role = {
            role: f"if(inside, -1 - pmod(xxhash64(doc_id), {role}s_inside),"
            f" pmod(xxhash64(doc_id), {role}s_outside))",
            other_role: "block",
        }
        first_block = f"if(inside, 0, -{other_role}s_inside)"
        return f"""if({role} AND {first_block} < {other_role}s_outside,
            transform(sequence({first_block}, {other_role}s_outside - 1), block -> named_struct(
                'role', '{role}', 'anchor_block', {block_by_role["anchor"]}, 'probe_block', {block_by_role["probe"]}
            )), array())"""

    block_counts = intermediates.keep(docs.groupBy("crowd").agg(*block_count_exprs))
    tiles_expr = f"concat({build_tiles_sql('anchor', 'probe')}, {build_tiles_sql('probe', 'anchor')}) AS tiles"
    return salted_join(docs, block_counts, ["crowd"], "doc_id").selectExpr(
        "crowd", "doc_id", tiles_expr
    )


def _find_tile_edges(tile: pa.Table, config: LSHForestConfig) -> pa.Table:
    anchors, probes = (
        tile.filter(pc.equal(tile["role"], role)) for role in ("anchor", "probe")
    )
    anchor_components = anchors["component"].to_numpy()
    probe_components = probes["component"].to_numpy()
    overlap_counts = _intersection_sizes(anchors["shingles"], probes["shingles"])
    is_match = config.links(
        overlap_counts, anchors["size"].to_numpy()[:, None], probes["size"].to_numpy()
    )
    is_match &= anchor_components[:, None] != probe_components

    edges = set()
    merged_labels = probe_components.copy()
    for anchor in np.flatnonzero(is_match.any(axis=1)):
        matched_labels = np.unique(merged_labels[is_match[anchor]])
        edges.update((anchor_components[anchor], label) for label in matched_labels)
        merged_labels[np.isin(merged_labels, matched_labels)] = matched_labels[0]
    a, b = np.array(sorted(edges), np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Count the shingles shared by each left/right pair of sets by multiplying incidence matrices."""
    left = left.combine_chunks()
    right = right.combine_chunks()
    common_shingles = pa.array(
        np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), _MATRIX_COLUMNS):
        build_matrix = partial(
            _build_incidence_matrix,
            columns=common_shingles.slice(start, _MATRIX_COLUMNS),
        )
        sizes += (build_matrix(left) @ build_matrix(right).T).astype(np.int64)
    return sizes


def _build_incidence_matrix(shingle_sets: pa.Array, columns: pa.Array) -> np.ndarray:
    col_indices = pc.index_in(shingle_sets.flatten(), columns).fill_null(-1).to_numpy()
    row_indices = np.repeat(
        np.arange(len(shingle_sets)), shingle_sets.value_lengths().to_numpy()
    )
    matrix = np.zeros((len(shingle_sets), len(columns)), np.float32)
    matrix[row_indices[col_indices >= 0], col_indices[col_indices >= 0]] = 1
    return matrix
