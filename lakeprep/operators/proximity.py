"""Exact spherical spatial joins, implemented as equi-joins on the cells of a 3D grid.

Points are unit vectors and cells are cubes, so cell size is uniform and the antimeridian and
poles need no special handling.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from lakeprep.functions.expressions import all_of, to_column, let, map_adjacent_pairs
from lakeprep.functions.sphere import (
    EARTH_RADIUS_M,
    MAX_DISTANCE_M,
    Arc,
    Vector,
    arc_distance,
    chord_angle,
)
from lakeprep.operators.frames import BROADCAST_BYTES, is_small, estimate_row_bytes
from lakeprep.operators.ordering import top_per_group
from lakeprep.operators.skew import find_hot_keys, salted_join
from lakeprep.scratch import materialize

# Pad bounds by this angle (about 6 mm) so that floating-point error cannot drop a candidate.
_TOLERANCE = 1e-9
# Angles computed from chord lengths are much less precise for nearly antipodal points.
_FAR_TOLERANCE = 3e-7

# Per-cell cost is the product of both sides' row counts, so the skew threshold is much lower than
# for ordinary join keys.
_ROWS_PER_CELL_SHARE = 2_000

_MIN_SEGMENT_LENGTH_M = 100.0
_COPY_COUNT_THRESHOLD = 20

# Each grid level of a nearest-neighbour search divides the cell width by 8, down to 1 cm.
_SUBDIVISION_FACTOR = 8
_MIN_CELL_SIZE = 0.01 / EARTH_RADIUS_M
_TARGETS_PER_LEAF = 64

_EDGES_PER_SECTION = 16


def _axis_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{axis}" for axis in "xyz"]


def _non_coordinate_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ("lng", "lat")]


def _fan_out_partition_count(df: DataFrame) -> int:
    """Return a fixed partition count, so small inputs that fan out do not run as a single task."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_position(df: DataFrame, prefix: str) -> DataFrame:
    position = Vector.from_degrees(col("lng").cast("double"), col("lat").cast("double"))
    return df.select(*_non_coordinate_columns(df), *position.columns(prefix))


def _grid_cell_columns(
    position_prefix: str, cell_width: Column | float, cell_prefix: str = "_cell"
) -> dict[str, Column]:
    return dict(
        zip(
            _axis_column_names(cell_prefix),
            (floor(axis / cell_width) for axis in Vector.named(position_prefix)),
        )
    )


def _explode_to_cells(
    df: DataFrame, centre_prefix: str, radius: Column | float, cell_width: float
) -> DataFrame:
    """Explode each row into one row per cell within ``radius`` of its centre along every axis."""
    for cell_col, coord in zip(
        _axis_column_names("_cell"), Vector.named(centre_prefix)
    ):
        low = greatest(coord - radius, lit(-1.0))
        high = least(coord + radius, lit(1.0))
        cell_indices = sequence(floor(low / cell_width), floor(high / cell_width))
        df = df.withColumn(cell_col, explode(cell_indices))
    return df


def _filter_by_distance(pairs: DataFrame, limit_m: float) -> DataFrame:
    """Keep the point-target pairs within ``limit_m`` metres and add their ``distance_m``."""
    squared_chord = (Vector.named("_point") - Vector.named("_target")).squared_length()
    if limit_m < MAX_DISTANCE_M:
        pairs = pairs.filter(
            squared_chord <= (2 * math.sin(limit_m / EARTH_RADIUS_M / 2)) ** 2
        )
    return pairs.withColumn("distance_m", chord_angle(squared_chord) * EARTH_RADIUS_M)


def _search_angle_and_cell_width(limit_m: float) -> tuple[float, float]:
    """Return the angular search radius and a cell width that limits it to two cells per axis."""
    search_radius = limit_m / EARTH_RADIUS_M + _TOLERANCE
    return search_radius, min(2 * search_radius, 2.0)


def _prune_cells(
    candidates: DataFrame, key_cols: Sequence[str], k: int, search_radius: float
) -> DataFrame:
    """Keep the cells that may contain one of a point's ``k`` nearest targets."""
    point, low, high = (Vector.named(name) for name in ("_point", "_low", "_high"))
    axis_gaps = list(zip(low - point, point - high))
    min_offset = Vector(
        *(greatest(below, above, lit(0.0)) for below, above in axis_gaps)
    )
    max_offset = Vector(*(least(below, above) for below, above in axis_gaps))

    max_distance_window = Window.partitionBy(*key_cols).orderBy("_far")
    cumulative_window = max_distance_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = max_distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = [
        *key_cols,
        *_axis_column_names("_point"),
        *_axis_column_names("_cell"),
    ]
    return (
        candidates.select(
            *output_cols,
            "_targets",
            sqrt(min_offset.squared_length()).alias("_near"),
            sqrt(max_offset.squared_length()).alias("_far"),
        )
        .filter(col("_near") <= search_radius)
        .withColumn(
            "_enough", when(F.sum("_targets").over(cumulative_window) >= k, col("_far"))
        )
        .withColumn("_bound", F.min("_enough").over(unbounded_window))
        .filter(col("_bound").isNull() | (col("_near") <= col("_bound") + _TOLERANCE))
        .select(*output_cols)
    )


def _build_nested_grids(
    targets: DataFrame, per: Sequence[str], widths: Sequence[float]
) -> DataFrame:
    """Compute the target count, bounding box and parent of each cell at every grid level."""
    width = col("_width")
    parent_width = least(width * _SUBDIVISION_FACTOR, lit(widths[0]))
    return (
        targets.withColumn("_width", explode(lit(list(widths))))
        .withColumns(
            _grid_cell_columns("_target", width)
            | _grid_cell_columns("_target", parent_width, "_parent")
        )
        .groupBy(
            *per, "_width", *_axis_column_names("_cell"), *_axis_column_names("_parent")
        )
        .agg(
            count("*").alias("_targets"),
            *Vector(*map(F.min, _axis_column_names("_target"))).columns("_low"),
            *Vector(*map(F.max, _axis_column_names("_target"))).columns("_high"),
        )
    )


def _join_on_cells(
    candidates: DataFrame,
    cells: DataFrame,
    join_keys: Sequence[str],
    cells_are_small: bool,
) -> DataFrame:
    """Use a broadcast or salted join to avoid skew, since all points map to a few coarse cells."""
    if cells_are_small:
        return candidates.join(broadcast(cells), list(join_keys))
    return salted_join(
        materialize(candidates), cells, join_keys, rows_per_share=_ROWS_PER_CELL_SHARE
    )


def find_nearest_targets(
    points: DataFrame,
    targets: DataFrame,
    k: int,
    tiebreak_cols: Sequence[str],
    per: Sequence[str] = (),
    limit_m: float = MAX_DISTANCE_M,
    targets_per_leaf: int = _TARGETS_PER_LEAF,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``k`` nearest targets for each point, with their ``distance_m`` and ``rank``.

    Both inputs have ``lng`` and ``lat``, which are dropped; the other columns of ``points`` must
    uniquely identify a point. Distances that are equal to the micrometre are ordered by the target
    columns ``tiebreak_cols``. With ``per``, each group of targets is searched independently.

    Targets are indexed in a hierarchical grid. The search moves from coarse cells to fine ones,
    pruning cells beyond the upper bound on each point's k-th nearest distance. Exact distances are
    computed only for the few remaining leaf cells, regardless of target density.
    """
    key_cols = [*_non_coordinate_columns(points), *per]
    output_cols = _non_coordinate_columns(points) + _non_coordinate_columns(targets)
    # Among targets with identical coordinates, only the first k can be nearest neighbours.
    targets = top_per_group(
        targets, [*per, "lng", "lat"], tiebreak_cols, k, "_tie"
    ).drop("_tie")
    targets = materialize(_with_position(targets, "_target"))

    search_radius, max_width = _search_angle_and_cell_width(limit_m)
    widths = [
        max_width / _SUBDIVISION_FACTOR**n
        for n in range(
            1 + int(math.log(max_width / _MIN_CELL_SIZE, _SUBDIVISION_FACTOR))
        )
    ]
    cells = materialize(_build_nested_grids(targets, per, widths))
    level_stats = (
        cells.groupBy("_width")
        .agg(F.max("_targets"), F.sum(estimate_row_bytes(cells)))
        .collect()
    )
    stats_by_width = {
        width: (max_targets, size_bytes)
        for width, max_targets, size_bytes in level_stats
    }

    candidates = points.repartition(
        _fan_out_partition_count(points), *_non_coordinate_columns(points)
    )
    candidates = _explode_to_cells(
        _with_position(candidates, "_point"), "_point", search_radius, max_width
    )
    for width in widths:
        parents = candidates.withColumnsRenamed(
            dict(zip(_axis_column_names("_cell"), _axis_column_names("_parent")))
        )
        join_keys = [
            name
            for name in (*per, *_axis_column_names("_parent"))
            if name in parents.columns
        ]
        level_cells, (max_targets, size_bytes) = cells.filter(
            col("_width") == width
        ), stats_by_width.get(width, (0, 0))
        children = _join_on_cells(
            parents, level_cells, join_keys, size_bytes <= broadcast_bytes
        )
        candidates = _prune_cells(children, key_cols, k, search_radius)
        if max_targets <= targets_per_leaf:
            break

    leaf_targets = targets.withColumns(_grid_cell_columns("_target", width))
    can_broadcast = is_small(leaf_targets, broadcast_bytes)
    pairs = _join_on_cells(
        candidates, leaf_targets, [*per, *_axis_column_names("_cell")], can_broadcast
    )
    distances = _filter_by_distance(pairs, limit_m).select(*output_cols, "distance_m")
    return top_per_group(
        distances, key_cols, [rint(col("distance_m") * 1e6), *tiebreak_cols], k, "rank"
    )


def find_groups_within_distance(
    points: DataFrame,
    members: DataFrame,
    group_col: str,
    limit_m: float,
    crowded_above: int = _ROWS_PER_CELL_SHARE,
) -> DataFrame:
    """Return groups with a member within ``limit_m`` of each point, and the minimum ``distance_m``.

    ``members`` has ``lng``, ``lat`` and a non-null ``group_col``. Each point is replicated to at
    most eight cells and compared with their members. For a group that is dense in a cell, this
    would amount to a cross join, so those members use ``find_nearest_targets`` instead.
    """
    key_cols = [*_non_coordinate_columns(points), group_col]
    cell_cols = _axis_column_names("_cell")
    search_radius, cell_width = _search_angle_and_cell_width(limit_m)
    position = Vector.from_degrees(col("lng").cast("double"), col("lat").cast("double"))
    indexed_members = materialize(members.select("*", *position.columns("_target")))
    indexed_members = indexed_members.withColumns(
        _grid_cell_columns("_target", cell_width)
    )
    points = materialize(points)

    hot_keys = find_hot_keys(indexed_members, [group_col, *cell_cols], crowded_above)
    is_hot = hot_keys.holds([group_col, *cell_cols])
    indexed_points = _explode_to_cells(
        _with_position(points, "_point"), "_point", search_radius, cell_width
    ).hint("merge")
    pairs = salted_join(
        indexed_members.filter(~is_hot),
        indexed_points,
        cell_cols,
        rows_per_share=_ROWS_PER_CELL_SHARE,
    )
    matches = _filter_by_distance(pairs, limit_m).select(*key_cols, "distance_m")
    if hot_keys:
        hot_members = indexed_members.filter(is_hot).select(*members.columns)
        nearest = find_nearest_targets(
            points, hot_members, 1, [group_col], per=[group_col], limit_m=limit_m
        )
        matches = matches.unionByName(nearest.drop("rank"))
    return matches.groupBy(*key_cols).agg(F.min("distance_m").alias("distance_m"))


def _explode_edges(lines: DataFrame) -> DataFrame:
    """Explode lines ``(id, vertices)`` into one row per edge, with ``id`` and the arc ``edge``."""
    endpoints = map_adjacent_pairs(
        col("vertices"), lambda a, b: struct(a.alias("a"), b.alias("b"))
    )
    return (
        lines.select("id", inline(endpoints))
        .select(
            "id",
            *Vector.from_degrees("a.x", "a.y").columns("a"),
            *Vector.from_degrees("b.x", "b.y").columns("b"),
        )
        .select(
            "id", *Arc.between(Vector.named("a"), Vector.named("b")).columns("edge")
        )
    )


def _prefix_other_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )


def find_line_pairs_within_distance(
    lines: DataFrame, limit_m: float, duplicate_threshold: int = _COPY_COUNT_THRESHOLD
) -> DataFrame:
    """Find pairs of lines ``(id, vertices)`` within ``limit_m`` metres of each other.

    Returns ``id_1 < id_2`` and their minimum ``distance_m``. Geometries shared by more than
    ``duplicate_threshold`` ids are deduplicated first, and their pairs expanded back to every id.
    """
    lines = materialize(lines.select("id", "vertices"))
    hot_geometries = find_hot_keys(lines, ["vertices"], duplicate_threshold)
    if not hot_geometries:
        return _find_nearby_line_pairs(lines, limit_m)

    is_duplicate = hot_geometries.holds(["vertices"])
    canonical_lines = materialize(
        lines.filter(is_duplicate).groupBy("vertices").agg(F.min("id").alias("id"))
    )
    duplicates = lines.filter(is_duplicate).withColumnRenamed("id", "copy")
    duplicates = materialize(
        salted_join(duplicates, canonical_lines, ["vertices"]).select("id", "copy")
    )
    pairs = _find_nearby_line_pairs(
        lines.filter(~is_duplicate).unionByName(canonical_lines), limit_m
    )
    left_id = coalesce("one", "id_1")
    right_id = coalesce("other", "id_2")
    return (
        pairs.union(canonical_lines.select("id", "id", lit(0.0)))
        .join(duplicates.toDF("id_1", "one"), "id_1", "left")
        .repartition(_fan_out_partition_count(lines), left_id)
        .join(duplicates.toDF("id_2", "other"), "id_2", "left")
        .filter((col("id_1") != col("id_2")) | (left_id < right_id))
        .select(least(left_id, right_id), greatest(left_id, right_id), "distance_m")
        .toDF(*pairs.columns)
    )


def _find_nearby_line_pairs(lines: DataFrame, limit_m: float) -> DataFrame:
    """Find line pairs within ``limit_m`` metres by comparing candidate edges.

    Each edge is split into segments with small bounding spheres, so a long edge is indexed only in
    the cells along it. Edges are compared only where two spheres overlap, in just one shared cell.
    """
    limit_angle = limit_m / EARTH_RADIUS_M
    max_segment_angle = max(2 * limit_m, _MIN_SEGMENT_LENGTH_M) / EARTH_RADIUS_M
    cell_width = 2 * (max_segment_angle + limit_angle)

    edge = Arc.named("edge")
    spheres = (
        _explode_edges(lines)
        .withColumn("_angle", chord_angle(edge.squared_chord))
        .withColumn("_pieces", floor(col("_angle") / max_segment_angle) + 1)
        .withColumn("_step", col("_angle") / col("_pieces"))
        .withColumn("_piece", explode(sequence(lit(1), col("_pieces"))))
        .select(
            "id",
            *edge.columns("edge"),
            *edge.point_at((col("_piece") - 0.5) * col("_step")).columns("centre"),
            ((col("_step") + limit_angle) / 2 + _TOLERANCE).alias("reach"),
        )
    )
    # There are no nulls; fillna marks the columns as non-nullable, which keeps the generated code
    # small enough for the JVM to compile.
    spheres = spheres.fillna(0.0, subset=spheres.columns[1:])
    indexed_spheres = _explode_to_cells(spheres, "centre", col("reach"), cell_width)
    cell_cols = _axis_column_names("_cell")
    candidates = salted_join(
        indexed_spheres,
        _prefix_other_columns(indexed_spheres, cell_cols).hint("merge"),
        cell_cols,
        rows_per_share=_ROWS_PER_CELL_SHARE,
    )

    centre = Vector.named("centre")
    other_centre = Vector.named("other_centre")
    radius = col("reach")
    other_radius = col("other_reach")
    spheres_overlap = (centre - other_centre).squared_length() <= (
        radius + other_radius
    ) ** 2
    in_first_shared_cell = all_of(
        col(cell_col)
        == floor(
            greatest(coord - radius, other_coord - other_radius, lit(-1.0)) / cell_width
        )
        for cell_col, coord, other_coord in zip(cell_cols, centre, other_centre)
    )
    return (
        candidates.filter(
            (col("id") < col("other_id")) & spheres_overlap & in_first_shared_cell
        )
        .select(
            col("id").alias("id_1"),
            col("other_id").alias("id_2"),
            arc_distance(edge, Arc.named("other_edge")).alias("distance_m"),
        )
        .groupBy("id_1", "id_2")
        .agg(F.min("distance_m").alias("distance_m"))
        .filter(col("distance_m") <= limit_m)
    )


def _to_vector(point: Column) -> Vector:
    return Vector(point["x"], point["y"], point["z"])


def _angle_between(first: Column, second: Column) -> Column:
    return chord_angle((_to_vector(first) - _to_vector(second)).squared_length())


def split_into_sections(shape: Column | str) -> Column:
    """Split a shape into short sections: unit-vector ``points`` within ``radius`` of the first."""

    def to_unit_vector(vertex: Column) -> Column:
        position = Vector.from_degrees(vertex["x"], vertex["y"])
        return struct(*(axis.alias(name) for axis, name in zip(position, "xyz")))

    def with_bounding_radius(points: Column) -> Column:
        radius = array_max(
            transform(points, lambda point: _angle_between(point, points[0]))
        )
        # A circle around an edge's endpoints bounds the edge only if smaller than a hemisphere.
        safe_radius = let(
            radius, lambda angle: when(angle < 1, angle).otherwise(math.pi)
        )
        return struct(points.alias("points"), safe_radius.alias("radius"))

    def split_part(part: Column) -> Column:
        last_index = array_size(part) - 1

        def build_section(start: Column) -> Column:
            # A single point becomes a zero-length edge.
            stop = least(start + _EDGES_PER_SECTION, greatest(last_index, lit(1)))
            indices = sequence(start, stop)
            return let(
                transform(
                    indices, lambda i: to_unit_vector(part[least(i, last_index)])
                ),
                with_bounding_radius,
            )

        start_indices = sequence(
            lit(0), greatest(last_index - 1, lit(0)), lit(_EDGES_PER_SECTION)
        )
        return transform(start_indices, build_section)

    return flatten(transform(to_column(shape)["parts"], split_part))


def compute_min_distances(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Replace two shape columns with their minimum ``distance_m``, with no distance limit.

    The other columns must uniquely identify a row. Polygons are treated as their rings, and a null
    shape yields null. Either column may instead hold the output of ``split_into_sections``, which
    avoids recomputing it for shapes in many pairs. Edges are compared only between sections that
    could be closer than the closest pair of section start points.
    """
    key_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    shape_cols = [
        name
        for name in (left_col, right_col)
        if dict(pairs.dtypes)[name].startswith("struct")
    ]
    pairs = pairs.withColumns({name: split_into_sections(name) for name in shape_cols})

    def angle_between_starts(a: Column, b: Column) -> Column:
        return _angle_between(a["points"][0], b["points"][0])

    def find_candidate_pairs(shape_pair: Column) -> Column:
        left_sections = shape_pair[left_col]
        right_sections = shape_pair[right_col]
        nearest_angles = transform(
            left_sections,
            lambda a: array_min(
                transform(right_sections, partial(angle_between_starts, a))
            ),
        )

        def pair_with_nearby_sections(a: Column, upper_bound: Column) -> Column:
            search_radius = upper_bound + a["radius"] + _FAR_TOLERANCE
            nearby_sections = F.filter(
                right_sections,
                lambda b: angle_between_starts(a, b) - b["radius"] <= search_radius,
            )
            return transform(
                nearby_sections,
                lambda b: struct(a.points.alias("_a"), b.points.alias("_b")),
            )

        min_angle = array_min(nearest_angles)
        return let(
            min_angle,
            lambda upper_bound: transform(
                left_sections, lambda a: pair_with_nearby_sections(a, upper_bound)
            ),
        )

    candidates = pairs.select(
        *key_cols,
        inline_outer(flatten(let(struct(left_col, right_col), find_candidate_pairs))),
    )
    for side in ("_a", "_b"):
        endpoints = map_adjacent_pairs(
            col(side), lambda a, b: struct(a.alias("_from"), b.alias("_to"))
        )
        arc = Arc.between(_to_vector(col("_from")), _to_vector(col("_to")))
        other_cols = [name for name in candidates.columns if name != side]
        candidates = candidates.select(*other_cols, inline_outer(endpoints)).select(
            *other_cols, *arc.columns(side)
        )
    a, b = Arc.named("_a"), Arc.named("_b")
    distance = when((a.squared_chord + b.squared_chord).isNotNull(), arc_distance(a, b))
    return candidates.groupBy(*key_cols).agg(F.min(distance).alias("distance_m"))
