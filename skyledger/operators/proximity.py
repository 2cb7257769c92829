"""Exact proximity searches that avoid all-pairs comparison, even for densely clustered points.

Points have a unique ``id`` and a position ``at``. They are grouped into cubic grid cells, each
summarised by a *bounding box*: its point count, bounds and the few ``members`` with the lowest
ids. Searches compare against members only. If a box holds more points and cannot be pruned by its
bounds, the search continues in cells a quarter as wide. A cell's ``parent`` is the cell four times
as wide, so every join is an equi-join matching at most 64 boxes. A cell also belongs to one time
bucket, ``slot``, which is 0 for purely spatial searches.
"""

from functools import reduce
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from skyledger.functions.sphere import (
    AXES,
    box_distance_sql,
    chord_length,
    distance_sql,
)
from skyledger.operators.cleaning import keep_first
from skyledger.operators.components import connected_components
from skyledger.operators.skew import MAX_ROWS_PER_KEY, salted_join
from skyledger.sources.scratch import IntermediateTables, materialize

MEMBERS_PER_BOX = 32
_SPLIT_FACTOR = 4


def find_nearest_neighbours(
    points: DataFrame, k: int, max_metres: int, box_size: int = MEMBERS_PER_BOX
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours in range, as ``id, neighbour_id, metres``.

    Distances are rounded to metres, and ties are broken by the lower id.
    """
    # Subdividing cannot separate coincident points, so the members alone must supply k neighbours.
    box_size = max(box_size, k + 1)
    with IntermediateTables() as intermediates:
        return intermediates.retain(
            _search_nearest(points, k, max_metres, box_size, intermediates)
        )


def _search_nearest(
    points: DataFrame,
    k: int,
    max_metres: int,
    box_size: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    points = intermediates.keep(points.select("id", "at", lit(0).alias("slot")))
    cell_width = chord_length(max_metres + 1)
    searches = points.select(
        "id",
        "at",
        _explode_nearby_parent_cells(
            "at", "at", cell_width, reach=cell_width, later_slots=0
        ).alias("parent"),
        lit(max_metres).alias("reach"),
        lit(None).cast("bigint").alias("seen_up_to"),
    )
    nearest = None
    while True:
        boxes = intermediates.keep(_build_bounding_boxes(points, cell_width, box_size))
        matched_boxes = (
            salted_join(
                searches, boxes, ["parent"], "id", limit=MAX_ROWS_PER_KEY // box_size
            )
            .withColumn("gap", expr(box_distance_sql("at", "at", "low", "high")))
            .filter("gap <= reach")
        )
        new_candidates = (
            matched_boxes.selectExpr(
                "id", "at", "reach", "seen_up_to", "explode(members) AS other"
            )
            .filter("other.id <> id AND coalesce(other.id > seen_up_to, true)")
            .withColumn("metres", expr(distance_sql("at", "other.at")))
            .filter("metres <= reach")
            .selectExpr("id", "other.id AS neighbour_id", "metres")
        )
        candidates = (
            new_candidates if nearest is None else new_candidates.union(nearest)
        )
        superseded = nearest, searches, boxes
        nearest = intermediates.keep(
            keep_first(candidates, ["metres", "neighbour_id"], ["id"], k)
        )
        if boxes.filter("crowded").isEmpty():
            return nearest
        searches = intermediates.keep(_find_pending_searches(matched_boxes, nearest, k))
        intermediates.release(*superseded)
        if searches.isEmpty():
            return nearest
        cell_width /= _SPLIT_FACTOR


def _find_pending_searches(
    matched_boxes: DataFrame, nearest: DataFrame, k: int
) -> DataFrame:
    """Return searches for boxes whose unvisited points could still enter a point's top ``k``."""
    kth_neighbours = (
        nearest.groupBy("id")
        .agg(
            count("*").alias("found"),
            F.max(struct("metres", "neighbour_id")).alias("last"),
        )
        .filter(col("found") == k)
    )
    can_improve = (
        "gap < last.metres OR (gap = last.metres AND last_member < last.neighbour_id)"
    )
    return (
        matched_boxes.filter("crowded")
        .join(kth_neighbours, "id", "left")
        .filter(f"last IS NULL OR {can_improve}")
        .selectExpr(
            "id",
            "at",
            "cell AS parent",
            "coalesce(last.metres, reach) AS reach",
            "last_member AS seen_up_to",
        )
    )


def cluster_by_proximity(
    points: DataFrame,
    max_metres: int,
    max_slots: int = 0,
    box_size: int = MEMBERS_PER_BOX,
) -> DataFrame:
    """Label each point with its connected ``component`` in the proximity graph.

    Two points are linked if they lie within ``max_metres`` and their integer time bucket ``slot``
    differs by at most ``max_slots``. Cells are small enough that all points in a cell are linked,
    so the graph has one node per cell and a single close pair confirms an edge.
    """
    points = materialize(points)
    cell_width = chord_length(max_metres + 0.25) / sqrt(3)
    cells = materialize(_build_bounding_boxes(points, cell_width, box_size))
    nearby_parents = _explode_nearby_parent_cells(
        "a.low", "a.high", cell_width, chord_length(max_metres + 1), max_slots
    )
    pairs = (
        cells.selectExpr("struct(*) AS a", "cell.slot")
        .select("a", nearby_parents.alias("parent"))
        .join(cells.selectExpr("parent", "struct(*) AS b"), "parent")
        .filter("a.cell.slot < b.cell.slot OR a.node < b.node")
        .selectExpr("struct(a.node AS a, b.node AS b) AS edge", "a", "b")
    )
    with IntermediateTables() as intermediates:
        edges = _confirm_edges(
            pairs, points, cell_width, max_metres, box_size, intermediates
        )
        components = connected_components(edges)
    labels = cells.join(components, "node", "left").selectExpr(
        "cell", "coalesce(component, node) AS component"
    )
    return salted_join(
        points.withColumn("cell", _grid_cell(cell_width)), labels, ["cell"], "id"
    ).drop("cell")


def _confirm_edges(
    pairs: DataFrame,
    points: DataFrame,
    cell_width: float,
    max_metres: int,
    box_size: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return edges where a point in box ``a`` is within ``max_metres`` of a point in box ``b``."""
    boxes_in_range = (
        f"{box_distance_sql('a.low', 'a.high', 'b.low', 'b.high')} <= {max_metres}"
    )
    points_in_range = f"{distance_sql('p.at', 'q.at')} <= {max_metres}"
    is_linked = (
        f"exists(a.members, p -> exists(b.members, q -> {points_in_range})) AS linked"
    )
    key_exprs = ("edge", "a.cell AS a_cell", "b.cell AS b_cell")
    has_more = "a.crowded OR b.crowded AS more"
    confirmed_edges = []
    while True:
        checked_pairs = intermediates.keep(
            pairs.filter(boxes_in_range).selectExpr(*key_exprs, has_more, is_linked)
        )
        confirmed_edges.append(checked_pairs.filter("linked").select("edge"))
        pending_pairs = checked_pairs.filter("more AND NOT linked").join(
            confirmed_edges[-1], "edge", "left_anti"
        )
        if pending_pairs.isEmpty():
            return reduce(DataFrame.union, confirmed_edges).select("edge.*")
        cell_width /= _SPLIT_FACTOR
        boxes = intermediates.keep(_build_bounding_boxes(points, cell_width, box_size))
        pairs = pending_pairs
        for endpoint in ("a", "b"):
            children = boxes.selectExpr(
                f"parent AS {endpoint}_cell", f"struct(*) AS {endpoint}"
            )
            pairs = pairs.join(children, f"{endpoint}_cell")


def _grid_cell(cell_width: float) -> Column:
    indexes_sql = ", ".join(
        f"floor(at.{axis} / {cell_width!r}D) AS {axis}" for axis in AXES
    )
    return expr(f"struct(slot, {indexes_sql})")


def _explode_nearby_parent_cells(
    low: str, high: str, cell_width: float, reach: float, later_slots: int
) -> Column:
    """Generate one row per parent cell within ``reach`` of a box, at most eight per slot."""
    parent_width = f"{cell_width * _SPLIT_FACTOR!r}D"
    index_ranges = {"s": f"slot, slot + {later_slots}"}
    for axis in AXES:
        bounds = (f"{low}.{axis} - {reach!r}D", f"{high}.{axis} + {reach!r}D")
        index_ranges[axis] = ", ".join(
            f"floor(({bound}) / {parent_width})" for bound in bounds
        )
    # Build four nested SQL loops, innermost first.
    keys_sql = "array(named_struct('slot', s, 'x', x, 'y', y, 'z', z))"
    for index, index_range in index_ranges.items():
        keys_sql = f"flatten(transform(sequence({index_range}), {index} -> {keys_sql}))"
    return expr(f"explode({keys_sql})")


def _build_bounding_boxes(
    points: DataFrame, cell_width: float, box_size: int
) -> DataFrame:
    """Return each cell's bounds, lowest id (``node``), members and overflow flag (``crowded``)."""
    indexed_points = points.withColumns(
        {
            "cell": _grid_cell(cell_width),
            "parent": _grid_cell(cell_width * _SPLIT_FACTOR),
        }
    )
    bounds = indexed_points.groupBy("cell", "parent").agg(
        F.min("id").alias("node"),
        (count("*") > box_size).alias("crowded"),
        struct(*(F.min(f"at.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"at.{axis}").alias(axis) for axis in AXES)).alias("high"),
    )
    members = (
        keep_first(indexed_points, ["id"], ["cell", "parent"], box_size)
        .groupBy("cell", "parent")
        .agg(
            expr("collect_list(struct(id, at)) AS members"),
            F.max("id").alias("last_member"),
        )
    )
    return bounds.join(members, ["cell", "parent"])
