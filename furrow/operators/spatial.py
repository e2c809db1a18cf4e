"""Exact spatial neighbour searches on Earth-centred grids of cubic cells.

Inputs must have a ``place`` column built by ``furrow.functions.geo.place``.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.geo import distance_m
from furrow.functions.numeric import evaluate_once
from furrow.operators.components import connected_components
from furrow.operators.joins import join_aggregates, union_by_name
from furrow.operators.ranking import top_n_per_group
from furrow.operators.skew import get_shuffle_partitions
from furrow.sources.files import checkpoint_reliably

_AXES = "xyz"

# Just over sqrt(3), so any two points in a cell of side d / _DIAGONAL are within distance d.
_DIAGONAL = 1.75

# Maximum number of times a search radius is halved; 24 reduces two kilometres to a tenth of a millimetre.
_HALVINGS = 24

ROWS_PER_SHARD = 500
COMPARABLE_PAIRS = 10_000
_MAX_SPLITS = 15


def pairs_within(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: Column | float,
    keys: Sequence[str] = (),
    rows_per_shard: int | None = None,
) -> DataFrame:
    """Join origins to the targets that have equal ``keys`` and lie within ``radius_m``.

    Returns ``origin`` and ``target`` (each a struct of the whole row) and ``distance_m``.
    Grid cells are twice as wide as the radius, so an origin probes at most eight. If both
    sides can be dense in one cell, set ``rows_per_shard`` to spread its work over all tasks.
    """
    padded_radius = F.lit(radius_m) * 1.000001
    join_keys = [*keys, "cube"]
    probes = origins.withColumns(
        {"reach": padded_radius, **{axis: F.col("place")[axis] for axis in _AXES}}
    )
    for axis in _AXES:
        first_cell, last_cell = (
            f"floor(({axis} {sign} reach) / (2 * reach))" for sign in "-+"
        )
        probes = probes.withColumn(
            axis, F.expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
    probes = probes.select(
        *keys,
        F.struct(*origins.columns).alias("origin"),
        F.struct(*_AXES).alias("cube"),
    )
    indexed_targets = targets.select(
        *keys,
        F.struct("*").alias("target"),
        _grid_cell(2 * padded_radius).alias("cube"),
    )
    candidates = (
        _salted_block_join(probes, indexed_targets, join_keys, rows_per_shard)
        if rows_per_shard
        else probes.join(indexed_targets, join_keys)
    )
    with_distance = candidates.withColumn(
        "distance_m", evaluate_once(distance_m("origin.place", "target.place"))
    )
    return with_distance.filter(F.col("distance_m") <= radius_m).select(
        "origin", "target", "distance_m"
    )


def _salted_block_join(
    probes: DataFrame,
    indexed_targets: DataFrame,
    join_keys: list[str],
    rows_per_shard: int,
) -> DataFrame:
    """Join each grid cell in blocks, each pairing one origin shard with one target shard."""
    sides = ("origin", "target")
    shard_counts = (
        union_by_name([probes, indexed_targets])
        .groupBy(join_keys)
        .agg(
            *(
                F.expr(f"ceil(count({side}) / {rows_per_shard}) AS {side}_shards")
                for side in sides
            )
        )
    )
    shard_counts = shard_counts.filter("origin_shards > 0 AND target_shards > 0")
    block_keys = [*join_keys, *(f"{side}_shard" for side in sides)]

    def assign_blocks(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        salted = join_aggregates(df, shard_counts, join_keys).selectExpr(
            *df.columns,
            f"pmod(xxhash64({this_side}.place), {this_side}_shards) AS {this_side}_shard",
            f"explode(sequence(0, {other_side}_shards - 1)) AS {other_side}_shard",
        )
        # Blocks are small but expensive to join, so fix the partition count to stop AQE from coalescing them.
        return salted.repartition(get_shuffle_partitions(df), *block_keys)

    return assign_blocks(probes, "origin", "target").join(
        assign_blocks(indexed_targets, "target", "origin"), block_keys
    )


def nearest_neighbours(
    points: DataFrame, id_col: str, group_col: str, k: int, radius_m: float
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours that share its ``group_col`` and lie within ``radius_m``.

    Returns ``id_col``, ``neighbour``, ``position`` and ``distance_m``. Ties go to the smaller ID.

    Comparing all pairs within the radius would be quadratic in dense areas, so the search
    radius adapts to each location: if a small enclosing cell already holds enough points,
    nothing beyond that cell's diagonal can be among the nearest. Of the points at one
    location, only the first ``k + 1`` are candidates.
    """
    k_with_self = k + 1
    candidates = checkpoint_reliably(
        top_n_per_group(points, [group_col, "place"], [id_col], k_with_self)
    )
    search_radius = radius_m / F.pow(2, "halvings")
    cells = candidates.withColumn(
        "halvings", F.expr(f"explode(sequence(0, {_HALVINGS}))")
    ).withColumn("cube", _grid_cell(search_radius / _DIAGONAL))
    cell_keys = [group_col, "halvings", "cube"]
    eligible_cells = (
        cells.groupBy(*cell_keys)
        .count()
        .filter(f"count >= {k_with_self} OR halvings = 0")
    )
    enclosing_cells = join_aggregates(
        cells.filter("position = 1"), eligible_cells, cell_keys
    )
    query_points = checkpoint_reliably(
        enclosing_cells.groupBy(group_col, "place").agg(
            F.max("halvings").alias("halvings")
        )
    )
    grid_levels = query_points.agg(F.collect_set("halvings")).first()[0]
    targets = candidates.withColumn("halvings", F.explode(F.lit(grid_levels or [0])))
    matches = pairs_within(
        query_points, targets, search_radius, [group_col, "halvings"]
    ).selectExpr(
        f"origin.{group_col}",
        "origin.place",
        f"target.{id_col} AS neighbour",
        "distance_m",
    )
    sort_cols = ["distance_m", "neighbour"]
    nearest_per_location = top_n_per_group(
        matches, [group_col, "place"], sort_cols, k_with_self
    ).drop("position")
    neighbours = join_aggregates(
        points, nearest_per_location, [group_col, "place"]
    ).filter(f"neighbour != {id_col}")
    return top_n_per_group(
        neighbours.select(id_col, *sort_cols), [id_col], sort_cols, k
    )


def with_cluster(
    points: DataFrame, link_distance_m: float, max_comparisons: int = COMPARABLE_PAIRS
) -> DataFrame:
    """Add a ``cluster`` label using single-linkage clustering with a maximum distance of ``link_distance_m``.

    Grid cells are small enough that all points in a cell are linked, so only edges
    between cells have to be found and traversed, however dense each cell is.
    """
    cell_size = link_distance_m / _DIAGONAL
    indexed = checkpoint_reliably(points.withColumn("node", _grid_cell(cell_size)))
    edges = _find_linked_cells(
        indexed.select("node", "place").distinct(),
        cell_size,
        link_distance_m,
        max_comparisons,
    )
    labelled = indexed.join(connected_components(edges), "node", "left")
    return labelled.selectExpr(*points.columns, "coalesce(component, node) AS cluster")


def _find_linked_cells(
    points: DataFrame, cell_size: float, link_distance_m: float, max_comparisons: int
) -> DataFrame:
    """Return the pairs of cells whose closest points are within ``link_distance_m``.

    A pair of bounding boxes is accepted immediately if their representative points are close
    enough, or pruned if their bounds are too far apart. Otherwise small boxes are compared
    point by point, and large ones are subdivided and checked again.
    """
    squared_gaps = (
        f"pow(greatest(0, a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}), 2)"
        for axis in _AXES
    )
    bounds_in_range = (
        f"sqrt({' + '.join(squared_gaps)}) <= {link_distance_m} * 1.000001"
    )
    edge_exprs = ["a.node AS source", "b.node AS target"]

    boxes = _compute_bounding_boxes(points, cell_size)
    pairs = (
        pairs_within(boxes, boxes, 3 * link_distance_m)
        .selectExpr("origin AS a", "target AS b")
        .filter("a.node < b.node")
    )
    edges = None
    for depth in count():
        pairs = checkpoint_reliably(
            pairs.filter(bounds_in_range).withColumn(
                "linked", distance_m("a.place", "b.place") <= link_distance_m
            )
        )
        use_brute_force = F.expr(
            f"a.size <= {max_comparisons} / b.size OR {depth} >= {_MAX_SPLITS}"
        )
        box_points = points.select(_grid_cell(cell_size), "place")
        brute_force_matches = (
            pairs.filter(~F.col("linked") & use_brute_force)
            .join(box_points.toDF("a_box", "here"), F.expr("a.box = a_box"))
            .join(box_points.toDF("b_box", "there"), F.expr("b.box = b_box"))
            .filter(distance_m("here", "there") <= link_distance_m)
        )
        new_edges = (
            pairs.filter("linked")
            .selectExpr(*edge_exprs)
            .union(brute_force_matches.selectExpr(*edge_exprs))
        )
        edges = checkpoint_reliably(
            (new_edges if edges is None else new_edges.union(edges)).distinct()
        )
        unresolved_pairs = pairs.filter(~F.col("linked") & ~use_brute_force)
        if unresolved_pairs.isEmpty():
            return edges
        cell_size /= 4
        boxes = _compute_bounding_boxes(points, cell_size).select(
            _grid_cell(4 * cell_size), F.struct("*")
        )
        pairs = (
            unresolved_pairs.selectExpr("a.box AS a_box", "b.box AS b_box", *edge_exprs)
            .join(edges, ["source", "target"], "left_anti")
            .join(boxes.toDF("a_box", "a"), "a_box")
            .join(boxes.toDF("b_box", "b"), "b_box")
            .select("a", "b")
        )


def _compute_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return the point count, a representative point and the bounding box for each grid cell."""
    bounds = [
        F.expr(f"{agg_name}(place.{axis}) AS {prefix}_{axis}")
        for axis in _AXES
        for agg_name, prefix in (("min", "low"), ("max", "high"))
    ]
    return points.groupBy("node", _grid_cell(cell_size).alias("box")).agg(
        F.count("*").alias("size"), F.min("place").alias("place"), *bounds
    )


def _grid_cell(cell_size: Column | float) -> Column:
    return F.struct(
        *(F.floor(F.col(f"place.{axis}") / cell_size).alias(axis) for axis in _AXES)
    )
