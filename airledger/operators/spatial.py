"""Distance joins, implemented as equi-joins on the cells of a 3D grid.

Query points have ``lat`` and ``lon`` columns; targets have ``other_lat`` and ``other_lon``.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.geo import EARTH_RADIUS_KM, to_cartesian, distance_km
from airledger.operators.components import connected_components, add_component_labels
from airledger.operators.joins import lookup
from airledger.runtime import materialize

# Distances equal to within a millimetre are treated as ties.
TIE_TOLERANCE_KM = 1e-6

# The nearest-neighbour search subdivides any cell with more targets than this.
_MAX_LEAF_TARGETS = 64
_SPLIT_FACTOR = 4

# Patch edge length as a fraction of the search radius.
_PATCH_SHARE = 1 / 64


def _point_xyz() -> dict[str, Column]:
    return to_cartesian(F.col("lat"), F.col("lon"))


def _target_xyz() -> dict[str, Column]:
    return to_cartesian(F.col("other_lat"), F.col("other_lon"))


def target_distance() -> Column:
    """Return the distance in km between the row's point and its target."""
    return distance_km(
        F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")
    )


def _cell(position: dict[str, Column], edge_km: float) -> Column:
    return F.struct(
        *[F.floor(coord / edge_km).alias(axis) for axis, coord in position.items()]
    )


def point_cell(edge_km: float) -> Column:
    """Return the grid cell containing the row's point."""
    return _cell(_point_xyz(), edge_km)


def explode_cells_in_range(
    points: DataFrame, radius_km: float, edge_km: float
) -> DataFrame:
    """Explode each point into one row per ``_cell`` that may contain a target within ``radius_km``."""
    radius_km += TIE_TOLERANCE_KM
    cells = points
    for axis, coord in _point_xyz().items():
        indices = F.sequence(
            F.floor((coord - radius_km) / edge_km),
            F.floor((coord + radius_km) / edge_km),
        )
        cells = cells.withColumn(f"_{axis}", F.explode(indices))
    return cells.select(
        *points.columns,
        F.struct(*[F.col(f"_{axis}").alias(axis) for axis in "xyz"]).alias("_cell"),
    )


def pairs_within(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    *,
    crowded_targets: bool = False,
) -> DataFrame:
    """Join points to targets within ``radius_km`` that match on the ``on`` keys, and add ``distance_km``.

    To handle skew, a dense cell's points are distributed across tasks. Set ``crowded_targets`` to
    distribute its targets instead.
    """
    edge_km = 2 * radius_km
    probes = explode_cells_in_range(points, radius_km, edge_km)
    indexed = targets.withColumn("_cell", _cell(_target_xyz(), edge_km))
    skewed_side, replicated_side = (
        (indexed, probes) if crowded_targets else (probes, indexed)
    )
    candidates = lookup(skewed_side, replicated_side, [*on, "_cell"], "inner").drop(
        "_cell"
    )
    return candidates.withColumn("distance_km", target_distance()).filter(
        F.col("distance_km") <= radius_km
    )


def patch_neighbours(
    points: DataFrame, targets: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Run ``pairs_within`` on dense data by grouping nearby points into one ``_patch``.

    Returns the points with their patch, and the candidate targets of each patch. A ``_shared`` target is
    within ``radius_km`` of every point in the patch. The rest are near the boundary and must be checked per point.
    """
    edge_km = radius_km * _PATCH_SHARE
    points = points.withColumn("_patch", point_cell(edge_km))
    representative = F.min(F.struct("lat", "lon"))
    extents = [F.max(coord) - F.min(coord) for coord in _point_xyz().values()]
    diagonal = F.sqrt(sum(extent * extent for extent in extents))
    patches = points.groupBy(*on, "_patch").agg(
        representative["lat"].alias("lat"),
        representative["lon"].alias("lon"),
        F.when(F.count("*") > 1, 1.01 * diagonal + TIE_TOLERANCE_KM)
        .otherwise(0.0)
        .alias("_width"),
    )
    distance = F.col("distance_km")
    margin = F.col("_width")
    candidates = pairs_within(
        patches, targets, radius_km + 2 * edge_km, on, crowded_targets=True
    ).filter(distance - margin <= radius_km)
    return points, materialize(
        candidates.select(
            *targets.columns,
            "_patch",
            (distance + margin <= radius_km).alias("_shared"),
        )
    )


def nearest_within(
    points: DataFrame, targets: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return the nearest target's ``other_id`` and ``distance_km`` for each distinct position and ``on`` key.

    Ties are broken by the smaller id, and positions with no target within ``radius_km`` are omitted. Dense
    areas cost no more than sparse ones, because a point is only joined to the targets of sparse cells. Dense
    cells are subdivided, and subcells that cannot contain the point's nearest target are pruned.
    """
    point_keys = ["lat", "lon", *on]
    cell_keys = [*on, "_cell"]
    edge_km = 2 * radius_km
    targets = targets.groupBy("other_lat", "other_lon", *on).agg(
        F.min("other_id").alias("other_id")
    )
    probes = explode_cells_in_range(
        points.select(*point_keys).distinct(), radius_km, edge_km
    ).withColumn("_reach", F.lit(float(radius_km)))
    candidate_dfs = []
    while True:
        targets = targets.withColumn("_cell", _cell(_target_xyz(), edge_km))
        boxes = _bounding_boxes(targets, cell_keys)
        if edge_km < TIE_TOLERANCE_KM or boxes.filter("_dense").isEmpty():
            candidate_dfs.append(lookup(probes, targets, cell_keys, "inner"))
            break
        boxes = materialize(boxes)
        probes = materialize(
            _prune_cells(lookup(probes, boxes, cell_keys, "inner"), point_keys)
        )
        dense_cells = boxes.filter("_dense").select(*cell_keys)
        sparse_targets = lookup(targets, dense_cells, cell_keys, "left_anti")
        candidate_dfs.append(
            lookup(
                probes.filter(~F.col("_dense")).drop("_dense"),
                sparse_targets,
                cell_keys,
                "inner",
            )
        )
        targets = materialize(lookup(targets, dense_cells, cell_keys, "left_semi"))
        edge_km /= _SPLIT_FACTOR
        subcells = targets.select(
            *cell_keys, _cell(_target_xyz(), edge_km).alias("_part")
        ).distinct()
        probes = lookup(probes.filter("_dense"), subcells, cell_keys, "inner").select(
            *point_keys, F.col("_part").alias("_cell"), "_reach"
        )
    distances = reduce(DataFrame.unionByName, candidate_dfs).withColumn(
        "distance_km", target_distance()
    )
    sort_key = F.struct(
        F.rint(F.col("distance_km") / TIE_TOLERANCE_KM), "other_id", "distance_km"
    )
    nearest = (
        distances.filter(F.col("distance_km") <= radius_km)
        .groupBy(*point_keys)
        .agg(F.min(sort_key).alias("best"))
    )
    return nearest.select(*point_keys, "best.other_id", "best.distance_km")


def _bounding_boxes(targets: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Return each cell's density flag, the bounding box of its targets, and one sample target position."""
    position = _target_xyz()
    return targets.groupBy(*cell_keys).agg(
        (F.count("*") > _MAX_LEAF_TARGETS).alias("_dense"),
        F.min(F.struct(*[coord.alias(axis) for axis, coord in position.items()])).alias(
            "_sample"
        ),
        *[F.min(coord).alias(f"_min_{axis}") for axis, coord in position.items()],
        *[F.max(coord).alias(f"_max_{axis}") for axis, coord in position.items()],
    )


def _prune_cells(probes: DataFrame, point_keys: Sequence[str]) -> DataFrame:
    """Drop cells whose bounding box is farther from the point than the search radius or its nearest known target."""

    def norm(components: list[Column]) -> Column:
        return F.sqrt(sum(component * component for component in components))

    position = _point_xyz()
    sample_distance = norm(
        [coord - F.col("_sample")[axis] for axis, coord in position.items()]
    )
    axis_gaps = [
        F.greatest(F.col(f"_min_{axis}") - coord, coord - F.col(f"_max_{axis}"))
        for axis, coord in position.items()
    ]
    box_distance = norm([F.greatest(gap, F.lit(0.0)) for gap in axis_gaps])
    bounded = probes.withColumn(
        "_reach",
        F.least("_reach", F.min(sample_distance).over(Window.partitionBy(*point_keys))),
    )
    return bounded.filter(
        box_distance <= F.col("_reach") + 2 * TIE_TOLERANCE_KM
    ).select(*point_keys, "_cell", "_reach", "_dense")


def single_linkage_clusters(stations: DataFrame, radius_km: float) -> DataFrame:
    """Label each ``location_id`` with its ``component``: the smallest id reachable in hops of at most ``radius_km``.

    The grid is fine enough that all stations in a cell are within ``radius_km`` of each other, so each cell
    is a single graph node. One hop is enough to connect two cells, so station pairs are never enumerated.
    """
    indexed = stations.select(
        "location_id", "lat", "lon", point_cell(radius_km / 1.75).alias("_home")
    )
    representative = F.min(F.struct("location_id", "lat", "lon"))
    cells = materialize(
        indexed.groupBy("_home").agg(
            representative["location_id"].alias("node"),
            representative["lat"].alias("other_lat"),
            representative["lon"].alias("other_lon"),
            F.count("*").alias("_size"),
        )
    )
    members = materialize(
        lookup(indexed, cells.select("_home", "node"), ["_home"], "inner").drop("_home")
    )

    # Any point within radius_km of a cell member is within twice that distance of the cell's representative.
    representatives = cells.select(
        F.col("node").alias("other_node"), "other_lat", "other_lon", "_size"
    )
    candidates = pairs_within(
        members.select("node", "lat", "lon").distinct(), representatives, 2 * radius_km
    )
    candidates = materialize(candidates.filter(F.col("node") < F.col("other_node")))
    edges = candidates.filter(F.col("distance_km") <= radius_km).select(
        "node", "other_node"
    )
    unresolved = candidates.filter(
        (F.col("distance_km") > radius_km) & (F.col("_size") > 1)
    )
    if not unresolved.isEmpty():
        targets = members.select("location_id", "lat", "lon", "node").toDF(
            "other_id", "other_lat", "other_lon", "other_node"
        )
        unresolved = lookup(
            unresolved, edges.distinct(), ["node", "other_node"], "left_anti"
        )
        matches = nearest_within(unresolved, targets, radius_km, on=["other_node"])
        edges = edges.union(
            unresolved.join(matches, ["lat", "lon", "other_node"], "left_semi").select(
                *edges.columns
            )
        )
    return add_component_labels(members, "node", connected_components(edges)).select(
        "location_id", "component"
    )


def with_grid_nodes(
    points: DataFrame, radius_km: float, nodes_per_degree: int
) -> DataFrame:
    """Pair each point with the grid nodes within ``radius_km``, adding ``node_row``, ``node_col`` and ``distance_km``.

    Nodes lie at integer multiples of ``1 / nodes_per_degree`` degrees of latitude and longitude, excluding the poles.
    """
    lat, lon = F.col("lat"), F.col("lon")
    max_row = 90 * nodes_per_degree - 1
    n_cols = 360 * nodes_per_degree
    angular_radius = (radius_km + TIE_TOLERANCE_KM) / EARTH_RADIUS_KM

    def index_bounds(centre: Column, degrees: Column | float) -> tuple[Column, Column]:
        return tuple(
            F.floor((centre + sign * degrees) * nodes_per_degree).cast("int")
            for sign in (-1, 1)
        )

    # A search circle that contains a pole covers every longitude.
    sin_delta_lon = math.sin(angular_radius) / F.cos(F.radians(lat))
    west, east = index_bounds(
        lon,
        F.when(sin_delta_lon < 1, F.degrees(F.asin(sin_delta_lon))).otherwise(180.0),
    )
    nodes = (
        points.withColumn(
            "node_row",
            F.explode(F.sequence(*index_bounds(lat, math.degrees(angular_radius)))),
        )
        .filter(F.abs("node_row") <= max_row)
        .withColumn(
            "_col", F.explode(F.sequence(west, F.least(east, west + n_cols - 1)))
        )
        .withColumn(
            "node_col", F.pmod(F.col("_col") + n_cols // 2, F.lit(n_cols)) - n_cols // 2
        )
    )
    distance = distance_km(
        lat,
        lon,
        F.col("node_row") / nodes_per_degree,
        F.col("node_col") / nodes_per_degree,
    )
    return (
        nodes.drop("_col")
        .withColumn("distance_km", distance)
        .filter(F.col("distance_km") <= radius_km)
    )
