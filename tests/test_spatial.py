"""Test distance joins and connected components against brute force, covering dense clusters, poles and the antimeridian."""

import math
import random
import statistics

import pytest

from airledger.operators.colocation import with_monitor_mean
from airledger.operators.components import connected_components
from airledger.operators.neighbourhoods import neighbour_medians
from airledger.operators.spatial import (
    single_linkage_clusters,
    nearest_within,
    pairs_within,
    with_grid_nodes,
)
from airledger.runtime import create_small_df
from airledger.schemas import BOOLEAN, DOUBLE, LONG, build_schema
from tests.made_up import collect_tuples

POINT_SCHEMA = build_schema(location_id=LONG, lat=DOUBLE, lon=DOUBLE)
TARGET_SCHEMA = build_schema(other_id=LONG, other_lat=DOUBLE, other_lon=DOUBLE)


def reference_distance_km(point_a, point_b):
    """Compute great-circle distance from the angle between unit vectors, independently of the library's formula."""

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                1,
                math.dist(to_unit_vector(*point_a[-2:]), to_unit_vector(*point_b[-2:]))
                / 2,
            )
        )
    )


def make_clustered_points(seed, *clusters):
    """Generate (id, lat, lon) points from clusters given as (count, centre, half-width in degrees)."""
    rng = random.Random(seed)
    positions = [
        (
            min(90.0, lat + rng.uniform(-half_width, half_width)),
            (lon + rng.uniform(-half_width, half_width) + 180) % 360 - 180,
        )
        for count, (lat, lon), half_width in clusters
        for _ in range(count)
    ]
    rng.shuffle(positions)
    return [(point_id, *position) for point_id, position in enumerate(positions)]


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


BOUNDARY_CLUSTERS = [
    (30, (10, 180), 0.4),
    (30, (89.9, 0), 0.3),
    (10, (89.95, 170), 0.1),
    (20, (0, 0), 0),
]


def test_pairs_within_radius_match_brute_force(spark):
    points = make_clustered_points(1, *BOUNDARY_CLUSTERS)
    targets = make_clustered_points(2, *BOUNDARY_CLUSTERS)
    pairs_df = pairs_within(
        create_small_df(spark, points, POINT_SCHEMA),
        create_small_df(spark, targets, TARGET_SCHEMA),
        20,
    )
    expected = [
        (point[0], target[0])
        for point in points
        for target in targets
        if reference_distance_km(point, target) <= 20
    ]
    assert collect_tuples(pairs_df, "location_id", "other_id") == expected


def test_nearest_target_in_and_around_dense_cluster(spark):
    points = make_clustered_points(
        3,
        *BOUNDARY_CLUSTERS,
        (60, (48, 2), 0.8),
        (60, (48, 2), 0.01),
        (5, (-40, 60), 1),
    )
    targets = make_clustered_points(
        4,
        *BOUNDARY_CLUSTERS,
        (40, (48, 2), 0.8),
        (900, (48, 2), 0.02),
        (200, (48.001, 2), 0),
    )
    nearest_df = nearest_within(
        create_small_df(spark, points, POINT_SCHEMA),
        create_small_df(spark, targets, TARGET_SCHEMA),
        50,
    )
    actual = {
        (lat, lon): (target_id, km)
        for lat, lon, target_id, km in collect_tuples(nearest_df)
    }
    for point in points:
        km, target_id = min(
            (round(reference_distance_km(point, target), 6), target[0])
            for target in targets
        )
        assert actual.get(point[1:]) == (
            (target_id, pytest.approx(km, abs=1e-6)) if km <= 50 else None
        )


def test_neighbour_medians_in_dense_clusters_at_boundaries_and_in_sparse_areas(spark):
    rng = random.Random(7)
    clusters = [
        (500, (48, 2), 0.004),
        (300, (48, 2), 0),
        (200, (48.18, 2), 0.004),
        (150, (48, 2), 0.3),
        (1, (5, 5), 0),
    ]
    stations = [
        (*point, rng.choice([20.0, rng.uniform(0, 100)]), day)
        for day, day_clusters in enumerate(
            [clusters + BOUNDARY_CLUSTERS, BOUNDARY_CLUSTERS]
        )
        for point in make_clustered_points(8, *day_clusters)
    ]
    expected = []
    for station in stations:
        candidates = [
            other for other in stations if other != station and other[4] == station[4]
        ]
        values = [
            other[3]
            for other in candidates
            if reference_distance_km(station[:3], other[:3]) <= 20
        ]
        expected.append(
            (
                station[4],
                station[0],
                len(values),
                statistics.median(values) if values else None,
            )
        )
    result_df = neighbour_medians(
        create_small_df(
            spark, stations, build_schema(POINT_SCHEMA, value=DOUBLE, day=LONG)
        ),
        20,
        ["day"],
    )
    assert collect_tuples(
        result_df, "day", "location_id", "n_neighbours", "neighbour_median"
    ) == sorted(expected)


def test_monitor_mean_uses_monitors_within_radius_of_each_device_in_dense_cluster(
    either_spark,
):
    rng = random.Random(9)
    clusters = [
        (200, (48, 2), 0.0002),
        (100, (48.009, 2), 0.0002),
        (50, (0, 0), 0),
        (60, (48, 2), 0.03),
    ]
    stations = [
        (*point, rng.random() < 0.6) for point in make_clustered_points(10, *clusters)
    ]
    values = {
        (location_id, hour): rng.uniform(0, 50)
        for location_id, *_ in stations
        for hour in (0, 1)
        if rng.random() < 0.8
    }

    def expected_monitor_mean(device, hour):
        monitors = [
            other
            for other in stations
            if other[3] and reference_distance_km(device[:3], other[:3]) <= 1
        ]
        monitor_values = [
            values[location_id, hour]
            for location_id, *_ in monitors
            if (location_id, hour) in values
        ]
        return (
            pytest.approx(statistics.fmean(monitor_values)) if monitor_values else None
        )

    hourly_rows = [(*key, value) for key, value in values.items()]
    hourly_df = create_small_df(
        either_spark,
        hourly_rows,
        build_schema(location_id=LONG, hour=LONG, value=DOUBLE),
    )
    result_df = with_monitor_mean(
        hourly_df,
        create_small_df(
            either_spark, stations, build_schema(POINT_SCHEMA, is_monitor=BOOLEAN)
        ),
        1,
    )
    assert collect_tuples(result_df, "location_id", "hour", "monitor_value") == [
        (location_id, hour, expected_monitor_mean(stations[location_id], hour))
        for location_id, hour in values
        if not stations[location_id][3]
    ]


def test_single_linkage_clusters_group_transitively_connected_stations(spark):
    stations = make_clustered_points(
        5,
        (250, (48, 2), 0.025),
        (150, (48.03, 2), 0.001),
        (40, (0, 0), 0),
        (30, (10, 180), 0.006),
    )
    edges = [
        (a[0], b[0])
        for a in stations
        for b in stations
        if a < b and reference_distance_km(a, b) <= 0.3
    ]
    expected = reference_components(
        [location_id for location_id, *_ in stations], edges
    )
    assert 5 < len(set(expected.values())) < 200
    assert (
        dict(
            collect_tuples(
                single_linkage_clusters(
                    create_small_df(spark, stations, POINT_SCHEMA), 0.3
                )
            )
        )
        == expected
    )


def test_connected_components_handle_long_chain_star_and_cycles(spark):
    rng = random.Random(6)
    chain = rng.sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 700)],
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    labels = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_df(spark, edges, build_schema(one=LONG, other=LONG))
    )
    assert collect_tuples(components_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_grid_nodes_within_radius_match_brute_force(spark):
    points = [
        (0, 48.13, 2.0),
        (1, -16.5, 179.99),
        (2, -16.5, -180.0),
        (3, 89.9, 10.0),
        (4, -90.0, 0.0),
        (5, 89.6, 3.0),
    ]
    nodes_df = with_grid_nodes(create_small_df(spark, points, POINT_SCHEMA), 30, 4)
    assert collect_tuples(nodes_df, "location_id", "node_row", "node_col") == [
        (point[0], row, col)
        for point in points
        for row in range(-359, 360)
        if abs(row / 4 - point[1]) < 1
        for col in range(-720, 720)
        if reference_distance_km(point, (row / 4, col / 4)) <= 30
    ]
