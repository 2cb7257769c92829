"""Compare spatial searches with brute force. Small box sizes force subdivision, as dense data would."""

import random
from collections import defaultdict
from itertools import combinations
from math import asin, cos, radians, sin, sqrt

import pytest

from skyledger.functions.sphere import to_cartesian
from skyledger.operators.components import connected_components
from skyledger.operators.proximity import cluster_by_proximity, find_nearest_neighbours
from tests.builders import make_df, collect_rows


def haversine_metres(a: tuple, b: tuple) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = (map(radians, point[1:3]) for point in (a, b))
    haversine = sin((lat_b - lat_a) / 2) ** 2
    haversine += cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    return round(2 * 6_371_000 * asin(min(1, sqrt(haversine))))


def find_five_nearest(places: list[tuple], radius_metres: int) -> list[tuple]:
    return sorted(
        (a[0], neighbour_id, distance)
        for a in places
        for distance, neighbour_id in sorted(
            (haversine_metres(a, b), b[0]) for b in places if b is not a
        )[:5]
        if distance <= radius_metres
    )


def make_points_df(spark, places: list[tuple]):
    schema = "id bigint, latitude double, longitude double, slot int"
    return make_df(spark, places, schema).withColumn("at", to_cartesian())


def group_by_label(labels: list[tuple]) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def find_connected_components(nodes: list[int], edges: list[tuple]) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return set(components.values())


@pytest.fixture(scope="module")
def places() -> list[tuple]:
    rng = random.Random(3)
    coords = [
        (rng.uniform(-0.9, 0.9), sign * rng.uniform(179.2, 180))
        for sign in [-1, 1] * 75
    ]
    coords += [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [
        (rng.gauss(lat, 0.02), rng.gauss(10, 0.02)) for lat in [45, 45.24, 45.6] * 40
    ]
    coords += (
        [(45.0, 10.0)] * 20 + [(90.0, float(lon)) for lon in range(10)] + [(-60.0, 0.0)]
    )
    ids = rng.sample(range(-500, 500), len(coords))
    return [
        (point_id, *coord, rng.choice([0, 0, 1, 3]))
        for point_id, coord in zip(ids, coords)
    ]


@pytest.fixture(scope="module")
def points(spark, places):
    return make_points_df(spark, places)


@pytest.mark.parametrize("box_size", [4, 1000])
def test_nearest_neighbours_match_brute_force(points, places, box_size):
    neighbours = find_nearest_neighbours(points, 5, 30_000, box_size)
    assert sorted(collect_rows(neighbours)) == find_five_nearest(places, 30_000)


def test_rounded_distance_ties_are_broken_by_lowest_id(spark):
    rng = random.Random(7)
    dense_points = [
        (point_id, rng.uniform(0, 4e-5), rng.uniform(0, 4e-5), 0)
        for point_id in range(80)
    ]
    neighbours = find_nearest_neighbours(
        make_points_df(spark, dense_points), 5, 20, box_size=6
    )
    assert sorted(collect_rows(neighbours)) == find_five_nearest(dense_points, 20)


@pytest.mark.parametrize("box_size, max_slots", [(1, 1), (1000, 0)])
def test_proximity_clusters_match_brute_force(points, places, box_size, max_slots):
    edges = [
        (a[0], b[0])
        for a, b in combinations(places, 2)
        if abs(a[3] - b[3]) <= max_slots and haversine_metres(a, b) <= 20_000
    ]
    labels = collect_rows(
        cluster_by_proximity(points, 20_000, max_slots, box_size), "id", "component"
    )
    assert len(labels) == len(places)
    assert group_by_label(labels) == find_connected_components(
        [place[0] for place in places], edges
    )


def test_connected_components_of_chain_and_star_with_small_batches(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, -n) for n in range(1, 60)]
        + [(900, 901)] * 2
    )
    random.Random(1).shuffle(edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    labels = collect_rows(
        connected_components(
            make_df(session, edges, "a bigint, b bigint"), chunk_size=8
        )
    )
    assert {component for _, component in labels} == {-59, 0, 900}
    assert group_by_label(labels) == find_connected_components(
        [node for edge in edges for node in edge], edges
    )
