"""Read and measure GeoJSON trails, and combine them with recorded trails."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    forall,
    get,
    lit,
    posexplode,
    struct,
    to_variant_object,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from lakeprep.functions import geography as geo
from lakeprep.functions.documents import (
    extract_array,
    extract_json_text,
    extract_object,
    string_at,
    extract_value,
)
from lakeprep.functions.expressions import array_sum, let
from lakeprep.operators.frames import register_view
from lakeprep.plans.trails import build_wkt_trails
from lakeprep.scratch import materialize
from lakeprep.sources.folders import Folder, assert_within_size_limit
from lakeprep.sources.formats import JsonObject
from lakeprep.sources.loads import document_load

TRAIL_FILES = document_load(
    "trails.geojson_parts", "trails/", "part", JsonObject("features")
)
BOUNDS = ("min_eastwest", "max_eastwest", "min_northsouth", "max_northsouth")

_TRAIL_KINDS = ("POINT", "LINESTRING", "MULTILINESTRING")
_BBOX_FIELDS = ("min_lng", "max_lng", "min_lat", "max_lat")
_PART_KEY = ["relative_path", "record_number"]


def _read_trail_parts(landing: Folder) -> DataFrame:
    return landing.records(TRAIL_FILES.file_format, TRAIL_FILES.path)


def _collections(parts: DataFrame, **taken: Column) -> DataFrame:
    """Aggregate parts into one row per readable GeoJSON file.

    Large files are split into parts and parsed in parallel. Each expression in ``taken`` is
    evaluated per part and collected into an array in part order. Unreadable files are registered
    as the ``unreadable_trail_files`` view.
    """
    part_number = zeroifnull("record_number").cast("int").alias("number")
    results = struct(part_number, *(expr.alias(name) for name, expr in taken.items()))
    sorted_results = array_sort(
        collect_list("results"), lambda a, b: a.number - b.number
    )
    files_df = (
        parts.withColumn("results", results)
        .groupBy("relative_path")
        .agg(F.min("error").alias("error"), sorted_results.alias("parts"))
    )
    register_view(
        files_df.filter(col("error").isNotNull()).drop("parts"),
        "unreadable_trail_files",
    )
    valid_df = files_df.filter(when(assert_within_size_limit(), col("error").isNull()))
    return valid_df.select("relative_path", *(f"parts.{name}" for name in taken))


def _trail_shape(feature: Column) -> Column:
    return let(
        extract_value(feature, "$.geometry"),
        lambda geometry: geo.from_geometry(geometry, _TRAIL_KINDS),
    )


def _extract_first_features(
    landing: Folder,
    extract_fields: Callable[[Column, Column], list[Column]],
    **taken: Column,
) -> DataFrame:
    """Return ``_collections`` with the first feature's name, length and ``extract_fields`` columns."""
    feature = extract_value("value", "$.features[0]")

    def build_summary(shape: Column) -> Column:
        name = string_at(feature, "$.properties.Name").alias("feature_name")
        return struct(
            name,
            *extract_fields(feature, shape),
            geo.length(shape).alias("trail_length"),
        )

    first_summary = when(
        col("record_number") == 1, let(_trail_shape(feature), build_summary)
    )
    files_df = _collections(_read_trail_parts(landing), first=first_summary, **taken)
    return files_df.withColumn("first", col("first")[0]).select(
        "relative_path", "first.*", *taken
    )


def _reassemble_document(parts: Column) -> Column:
    """Merge a file's parts into one document. Evaluation fails if it exceeds the VARIANT size limit."""
    features = flatten(transform(parts, lambda part: extract_array(part, "$.features")))

    def restore_features(key: Column, value: Column) -> Column:
        return when(key == "features", to_variant_object(features)).otherwise(value)

    members = transform_values(extract_object(element_at(parts, -1)), restore_features)
    return when(array_size(parts) == 1, parts[0]).otherwise(to_variant_object(members))


def _read_trails(landing: Folder, **taken: Column) -> DataFrame:
    def extract_json_fields(feature: Column, _shape: Column) -> list[Column]:
        return [
            extract_json_text(feature, "$.geometry.coordinates").alias(
                "feature_coordinates"
            ),
            extract_json_text(feature, "$.geometry").alias("geometry"),
            extract_json_text(feature, "$.properties").alias("feature_properties"),
        ]

    crs_name = string_at("value", "$.crs.properties.name")
    return _extract_first_features(
        landing, extract_json_fields, specs=crs_name, **taken
    ).select(
        "relative_path",
        "feature_name",
        "feature_coordinates",
        "geometry",
        "trail_length",
        "feature_properties",
        element_at("specs", -1).alias("specs"),
        *taken,
    )


def trail_documents(landing: Folder) -> DataFrame:
    """Return ``read_geojson_trails`` plus ``whole_object``, and register the ``geojson_trails`` view."""
    trails = _read_trails(landing, whole_object=col("value"))
    documents_df = trails.withColumn(
        "whole_object", _reassemble_document(col("whole_object"))
    )
    return register_view(documents_df, "geojson_trails")


def read_geojson_trails(landing: Folder) -> DataFrame:
    """Read each GeoJSON file's first feature as a trail, and register the view of ``trail_documents``."""
    trail_documents(landing)
    return _read_trails(landing)


def collection_lengths(landing: Folder) -> DataFrame:
    """Return each GeoJSON file's total feature length and the length of its first feature."""
    feature_lengths = transform(
        extract_array("value", "$.features"),
        lambda feature: let(_trail_shape(feature), geo.length),
    )

    def compute_totals(lengths: Column) -> Column:
        feature_count = array_size(lengths).alias("count")
        first_length = get(lengths, 0).alias("first")
        return struct(feature_count, first_length, array_sum(lengths).alias("length"))

    feature_count = _sum_counts(col("totals.count"))
    return _collections(
        _read_trail_parts(landing), totals=let(feature_lengths, compute_totals)
    ).select(
        "relative_path",
        feature_count.alias("feature_count"),
        when(feature_count > 0, array_sum(col("totals.length"))).alias("wo_length"),
        get("totals.first", 0).alias("geom_length"),
    )


def _sum_counts(counts: Column) -> Column:
    return aggregate(counts, lit(0), lambda total, count: total + zeroifnull(count))


def _geometry_measures(document: Column) -> Column:
    """Return a GeoJSON value's geometry type, vertex count, bounds, length and WKT; null if invalid."""

    def compute_measures(shape: Column) -> Column:
        measures = struct(
            shape["kind"].alias("kind"),
            geo.vertex_count(shape).alias("num_points"),
            *(
                bound.alias(name)
                for bound, name in zip(geo.bounds(shape), _BBOX_FIELDS)
            ),
            geo.length(shape).alias("length_m"),
            geo.to_wkt(shape).alias("wkt"),
        )
        return when(shape.isNotNull(), measures)

    return let(geo.from_geojson(document), compute_measures)


def _combine_measures(members: Column) -> Column:
    """Aggregate the members' ``_geometry_measures``, joining their WKT without a collection wrapper."""
    bbox_aggs = zip((array_min, array_max) * 2, _BBOX_FIELDS)
    measures = struct(
        lit(geo.COLLECTION).alias("kind"),
        _sum_counts(members["num_points"]).alias("num_points"),
        *(agg_fn(members[name]).alias(name) for agg_fn, name in bbox_aggs),
        array_sum(members["length_m"]).alias("length_m"),
        array_join(members["wkt"], ",").alias("wkt"),
    )
    is_valid = (array_size(members) > 0) & forall(
        members, lambda member: member.isNotNull()
    )
    return when(is_valid, measures)


def _measure_files(parts: DataFrame) -> DataFrame:
    """Compute each file's ``measures`` from its per-part subtotals."""
    members = transform(
        "features", lambda feature: when(feature["type"] == "Feature", feature.measures)
    )
    taken = {name: col(name) for name in ("is_collection", "own")}
    files_df = _collections(parts, subtotals=let(members, _combine_measures), **taken)

    def wrap_collection_wkt(total: Column) -> Column:
        return total.withField("wkt", concat(total.kind, lit("("), total.wkt, lit(")")))

    collection_measures = let(
        let(col("subtotals"), _combine_measures), wrap_collection_wkt
    )
    file_measures = when(
        element_at("is_collection", -1), collection_measures
    ).otherwise(element_at("own", -1))
    return files_df.select(
        "relative_path", lit(0).alias("feature_number"), file_measures.alias("measures")
    )


def _measure_features(parts: DataFrame) -> DataFrame:
    """Return ``measures`` for each feature in the readable files, numbered using per-part offsets."""
    file_window = Window.partitionBy("relative_path")
    preceding_window = file_window.orderBy("record_number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = parts.select(
        *_PART_KEY,
        zeroifnull(F.sum("count").over(preceding_window)).alias("earlier"),
        (F.count("error").over(file_window) == 0).alias("is_sound"),
    )
    valid_parts_df = parts.join(offsets_df.filter("is_sound"), _PART_KEY)
    features_df = valid_parts_df.select(
        "relative_path", "earlier", posexplode("features").alias("at", "each")
    )
    feature_number = (
        (col("earlier") + col("at") + 1).cast("int").alias("feature_number")
    )
    return features_df.select("relative_path", feature_number, "each.measures")


def document_shapes(landing: Folder) -> DataFrame:
    """Return geometry measures for each GeoJSON file (``feature_number`` 0) and feature (from 1).

    Features are measured in the tasks that parse them, so the single task per file only aggregates
    the per-part subtotals and concatenates their WKT.
    """

    def parse_feature(feature: Column) -> Column:
        geojson_type = string_at(feature, "$.type").alias("type")
        return struct(geojson_type, _geometry_measures(feature).alias("measures"))

    is_collection = string_at("value", "$.type").eqNullSafe("FeatureCollection")
    measures_df = _read_trail_parts(landing).select(
        *_PART_KEY,
        "error",
        is_collection.alias("is_collection"),
        when(~is_collection, _geometry_measures(col("value"))).alias("own"),
        transform(extract_array("value", "$.features"), parse_feature).alias(
            "features"
        ),
    )
    parts = materialize(measures_df.withColumn("count", array_size("features")))
    shapes_df = _measure_files(parts).union(_measure_features(parts))
    return shapes_df.select("relative_path", "feature_number", "measures.*")


def build_trail_boundaries(landing: Folder, points_df: DataFrame) -> DataFrame:
    """Union GeoJSON and recorded trails with their WKT, bounding box and length.

    The result is registered as the ``trail_boundaries`` view.
    """

    def extract_wkt_and_bounds(_feature: Column, shape: Column) -> list[Column]:
        bbox_cols = (
            bound.alias(name) for bound, name in zip(geo.bounds(shape), BOUNDS)
        )
        return [geo.to_wkt(shape).alias("my_linestring"), *bbox_cols]

    geojson_df = _extract_first_features(landing, extract_wkt_and_bounds).drop(
        "relative_path"
    )
    geojson_df = geojson_df.select(lit("geojson").alias("origin"), "*")
    is_line = col("num_points") > 1
    recorded_df = build_wkt_trails(points_df).select(
        lit("points"),
        "trail_name",
        *(when(is_line, col(name)) for name in ("my_linestring", *BOUNDS)),
        "trail_length",
    )
    return register_view(geojson_df.union(recorded_df), "trail_boundaries")


def extent(trails: DataFrame) -> DataFrame:
    """Return the number of trails that have bounds and their overall bounding box as a WKT polygon."""
    bbox_cols = (
        agg_fn(name) for agg_fn, name in zip((F.min, F.max, F.min, F.max), BOUNDS)
    )
    extent_df = trails.agg(
        F.count("min_eastwest").alias("trails"),
        geo.make_rectangle(*bbox_cols).alias("box"),
    )
    return extent_df.select("trails", geo.to_wkt("box").alias("my_polygon"))
