"""Exact geospatial distance searches that remain efficient in dense areas.

With a fixed grid, comparisons grow quadratically with the number of points in a cell. This module divides space
into cubes, each summarised by a count, a bounding box and one sample point. These summaries resolve most
cases. Points are compared pairwise only in sparse cubes; dense cubes are recursively subdivided until they
are resolved.
"""

import math
from collections.abc import Sequence
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    xxhash64,
)

from tilth.functions.geo import to_cartesian, arc_to_chord_km, great_circle_km
from tilth.operators.components import connected_components
from tilth.operators.joins import lookup_join, semi_join, anti_join
from tilth.operators.ranking import get_latest_per_key
from tilth.operators.reshape import union_by_name
from tilth.sources.scratch import checkpoint, checkpoint_with_metrics

AXES = ("x", "y", "z")
SPARSE_THRESHOLD = 32
SPLITS_PER_AXIS = 4
# At this subdivision depth, cubes are smaller than the coordinate precision.
MAX_DEPTH = 22
# Distances are rounded to the millimetre when detecting ties.
TIE_DECIMALS = 6


def find_nearest_site(
    locations: DataFrame,
    sites: DataFrame,
    radius_km: float,
    tiebreak_cols: Sequence[str],
    sparse_threshold: int = SPARSE_THRESHOLD,
) -> DataFrame:
    """Find the nearest site within the radius, if any, for each distinct ``lat`` and ``lon`` in ``locations``.

    Returns ``lat``, ``lon``, ``distance_km`` and the site's row as the struct ``site``. Ties between equidistant
    sites are broken by ``tiebreak_cols`` in descending order.
    """
    tolerance = 2 * 10.0**-TIE_DECIMALS
    chord_radius = arc_to_chord_km(radius_km) + tolerance
    cube_size = 2 * chord_radius
    sites = checkpoint(
        get_latest_per_key(sites, ["lat", "lon"], tiebreak_cols).select(
            struct("*").alias("site"), to_cartesian().alias("point")
        )
    )
    location = col("place")
    frontier = (
        locations.select("lat", "lon")
        .distinct()
        .select(
            struct("lat", "lon", to_cartesian().alias("point")).alias("place"),
            lit(chord_radius).alias("bound"),
        )
        .withColumn("cube", explode(_neighbouring_cubes(location["point"], cube_size)))
    )
    frontier = lookup_join(
        frontier, _compute_bounding_boxes(sites, cube_size, 0), ["cube"], "inner"
    )

    candidates = []
    for depth in count():
        # Prune cubes whose bounding box is farther away than the nearest site sampled so far.
        upper_bound = F.min(_distance(location["point"], col("box.sample"))).over(
            Window.partitionBy("place")
        )
        lower_bound = _min_box_distance(
            location["point"], location["point"], col("box.low"), col("box.high")
        )
        in_range = frontier.filter(lower_bound <= col("bound")).withColumn(
            "bound", least("bound", upper_bound + tolerance)
        )
        needs_split = (col("box.points") > sparse_threshold) & lit(depth < MAX_DEPTH)
        frontier, metrics = checkpoint_with_metrics(
            in_range.filter(lower_bound <= col("bound")), crowded=count_if(needs_split)
        )

        sites = sites.withColumn("cube", _cube(col("point"), cube_size, depth))
        candidates.append(
            lookup_join(frontier.filter(~needs_split), sites, ["cube"], "inner").select(
                "place", "site"
            )
        )
        if not metrics["crowded"]:
            break
        sites = checkpoint(semi_join(sites, frontier.filter(needs_split), ["cube"]))
        frontier = _expand_to_child_cubes(
            frontier.filter(needs_split),
            _compute_bounding_boxes(sites, cube_size, depth + 1),
            "cube",
            "box",
        )

    distances = union_by_name(candidates).select(
        "place.lat",
        "place.lon",
        great_circle_km(location, col("site")).alias("distance_km"),
        "site",
    )
    order_by = [
        -F.round("distance_km", TIE_DECIMALS),
        *(f"site.{name}" for name in tiebreak_cols),
    ]
    return get_latest_per_key(
        distances.filter(col("distance_km") <= radius_km), ["lat", "lon"], order_by
    )


def cluster_by_distance(
    locations: DataFrame, radius_km: float, sparse_threshold: int = SPARSE_THRESHOLD
) -> DataFrame:
    """Add a single-linkage cluster ID, ``group``, shared exactly by locations connected by hops of at most the radius."""
    chord_radius = arc_to_chord_km(radius_km)
    # A cube's diagonal is within the radius, so its points are already connected and each cube can be one graph node.
    cube_size = chord_radius / math.sqrt(3) * (1 - 1e-9)
    points = checkpoint(locations.select(to_cartesian().alias("point")).distinct())
    components = connected_components(
        _find_linked_cubes(points, cube_size, chord_radius, sparse_threshold)
    )
    labelled = lookup_join(
        locations.withColumn("node", _cube(to_cartesian(), cube_size, 0)),
        components,
        ["node"],
    )
    return labelled.select(
        *locations.columns, coalesce("component", "node").alias("group")
    )


def _find_linked_cubes(
    points: DataFrame, cube_size: float, chord_radius: float, sparse_threshold: int
) -> DataFrame:
    """Find the cube pairs where a point in ``a`` is within ``chord_radius`` of a point in ``b``."""
    # Linked cubes are at most two cubes apart, so blocks of four cubes per side serve as the join key.
    cubes = _compute_bounding_boxes(points, cube_size, 0)
    left = cubes.toDF("cube_a", "box_a").withColumn(
        "block", explode(_neighbouring_cubes(col("cube_a"), 4))
    )
    right = cubes.toDF("cube_b", "box_b").withColumn(
        "block", _cube(col("cube_b"), 4, 0)
    )
    pairs = (
        left.join(right, "block").filter(col("cube_a") < col("cube_b")).drop("block")
    )
    pairs = pairs.withColumns({"a": col("cube_a"), "b": col("cube_b")})

    boxes_in_range = (
        _min_box_distance(
            col("box_a.low"), col("box_a.high"), col("box_b.low"), col("box_b.high")
        )
        <= chord_radius
    )
    samples_in_range = (
        _distance(col("box_a.sample"), col("box_b.sample")) <= chord_radius
    )
    edges = []
    for depth in count():
        needs_split = (
            ~samples_in_range
            & (greatest("box_a.points", "box_b.points") > sparse_threshold)
            & lit(depth < MAX_DEPTH)
        )
        pairs, metrics = checkpoint_with_metrics(
            pairs.filter(boxes_in_range), crowded=count_if(needs_split)
        )

        points = points.select(
            "point", _cube(col("point"), cube_size, depth).alias("cube")
        )
        point_pairs = pairs.filter(~samples_in_range & ~needs_split)
        for side in "ab":
            point_pairs = lookup_join(
                point_pairs,
                points.toDF(f"point_{side}", f"cube_{side}"),
                [f"cube_{side}"],
                "inner",
            )
        edges.append(pairs.filter(samples_in_range).select("a", "b"))
        edges.append(
            point_pairs.filter(
                _distance(col("point_a"), col("point_b")) <= chord_radius
            ).select("a", "b")
        )
        if not metrics["crowded"]:
            return union_by_name(edges).distinct()

        pairs = anti_join(
            pairs.filter(needs_split), pairs.filter(samples_in_range), ["a", "b"]
        )
        unresolved_cubes = pairs.select(
            explode(array("cube_a", "cube_b")).alias("cube")
        )
        points = checkpoint(semi_join(points, unresolved_cubes, ["cube"]))
        for side in "ab":
            pairs = _expand_to_child_cubes(
                pairs,
                _compute_bounding_boxes(points, cube_size, depth + 1),
                f"cube_{side}",
                f"box_{side}",
            ).filter(boxes_in_range)


def _vector(coordinates) -> Column:
    return struct(
        *(value.alias(axis) for axis, value in zip(AXES, coordinates, strict=True))
    )


def _cube(point: Column, cube_size: float, depth: int) -> Column:
    # Scaling by a power of two is exact in floating point, so a point's cube always lies inside its parent cube.
    return _vector(
        floor(point[axis] / cube_size * float(SPLITS_PER_AXIS**depth)) for axis in AXES
    )


def _neighbouring_cubes(point: Column, cube_size: float) -> Column:
    """Return the eight cubes that cover everything within ``cube_size / 2`` of the point."""
    corner = [floor(point[axis] / cube_size - 0.5) for axis in AXES]
    return array(
        *(_vector(cube) for cube in product(*((low, low + 1) for low in corner)))
    )


def _compute_bounding_boxes(
    points: DataFrame, cube_size: float, depth: int
) -> DataFrame:
    point = col("point")
    box = struct(
        F.count("*").alias("points"),
        _vector(F.min(point[axis]) for axis in AXES).alias("low"),
        _vector(F.max(point[axis]) for axis in AXES).alias("high"),
        min_by(point, xxhash64(point)).alias("sample"),
    )
    return points.groupBy(_cube(point, cube_size, depth).alias("cube")).agg(
        box.alias("box")
    )


def _expand_to_child_cubes(
    df: DataFrame, child_boxes: DataFrame, cube_col: str, box_col: str
) -> DataFrame:
    """Expand each row to one row per non-empty child cube, replacing its cube and bounding box."""
    parent = _vector(floor(col("cube")[axis] / SPLITS_PER_AXIS) for axis in AXES)
    children = child_boxes.select(
        parent.alias("_parent"), col("cube").alias(cube_col), col("box").alias(box_col)
    )
    return lookup_join(
        df.drop(box_col).withColumnRenamed(cube_col, "_parent"),
        children,
        ["_parent"],
        "inner",
    ).drop("_parent")


def _euclidean_norm(differences: list[Column]) -> Column:
    x, y, z = differences
    return sqrt(x * x + y * y + z * z)


def _distance(a: Column, b: Column) -> Column:
    return _euclidean_norm([a[axis] - b[axis] for axis in AXES])


def _min_box_distance(
    low_a: Column, high_a: Column, low_b: Column, high_b: Column
) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return _euclidean_norm(
        [
            greatest(low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], lit(0.0))
            for axis in AXES
        ]
    )
