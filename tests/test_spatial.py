"""Grid-based spatial searches match brute force, including in dense areas, near a pole and across the antimeridian."""

import math
import random

import pytest

from furrow.functions.geo import EARTH_RADIUS_M, place
from furrow.operators.components import connected_components
from furrow.operators.spatial import nearest_neighbours, pairs_within, with_cluster
from tests.comparing import assert_same_rows, collect_rows


def generate_positions() -> dict[str, tuple[float, float]]:
    rng = random.Random(5)

    def sample_around(
        latitude: float, longitude: float, degrees: float, count: int
    ) -> list[tuple[float, float]]:
        offsets = [
            (rng.uniform(-degrees, degrees), rng.uniform(-degrees, degrees))
            for _ in range(count)
        ]
        return [
            (latitude + dlat, (longitude + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    dense = (
        sample_around(40, -3, 0.0002, 60)
        + sample_around(40.0017, -3, 0.0002, 60)
        + sample_around(40.0036, -3, 0.0002, 60)
    )
    polar = [(89.999, rng.uniform(-180, 180)) for _ in range(10)]
    positions = (
        dense
        + polar
        + sample_around(40, -3, 0.03, 60)
        + sample_around(10, 180, 0.002, 20)
        + [(41.0, -2.0)] * 10
        + [(5.0, 5.0)]
    )
    return {f"s{n}": position for n, position in enumerate(positions)}


POSITIONS = generate_positions()


def haversine_metres(a: str, b: str) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = POSITIONS[a], POSITIONS[b]
    cos_lat_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(delta) / 2) for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
    )


def collect_groups(labelled_df) -> set[frozenset]:
    groups = {}
    for member, label in collect_rows(labelled_df):
        groups.setdefault(str(label), set()).add(member)
    return set(map(frozenset, groups.values()))


@pytest.fixture(scope="module")
def points(spark):
    df = spark.createDataFrame(
        [(name, *position) for name, position in POSITIONS.items()],
        ["name", "latitude", "longitude"],
    )
    return (
        df.withColumn("place", place())
        .selectExpr("name", "'any' AS kind", "place")
        .checkpoint()
    )


def test_pairs_within_radius(points):
    pairs_df = pairs_within(points, points, 300.0, rows_per_shard=20).select(
        "origin.name", "target.name"
    )
    assert_same_rows(
        pairs_df,
        [(a, b) for a in POSITIONS for b in POSITIONS if haversine_metres(a, b) <= 300],
    )


def test_nearest_neighbours(points):
    expected = []
    for name in POSITIONS:
        neighbours = sorted(
            (haversine_metres(name, other), other)
            for other in POSITIONS
            if other != name
        )
        expected += [
            (name, *neighbour, rank)
            for rank, neighbour in enumerate(neighbours[:3], 1)
            if neighbour[0] <= 2000
        ]
    assert_same_rows(nearest_neighbours(points, "name", "kind", 3, 2000.0), expected)


@pytest.mark.parametrize("comparable_pairs", [4, 10_000])
def test_clusters(points, comparable_pairs):
    expected: set[frozenset] = set()
    for name in POSITIONS:
        nearby_clusters = {
            cluster
            for cluster in expected
            if any(haversine_metres(name, member) <= 150 for member in cluster)
        }
        expected = expected - nearby_clusters | {
            frozenset([name]).union(*nearby_clusters)
        }
    assert (
        collect_groups(
            with_cluster(points, 150.0, comparable_pairs).select("name", "cluster")
        )
        == expected
    )


def test_long_chain_forms_single_component(spark):
    edges_df = (
        spark.range(1000)
        .filter("id != 699")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    assert collect_groups(connected_components(edges_df)) == {
        frozenset(range(700)),
        frozenset(range(700, 1001)),
    }
