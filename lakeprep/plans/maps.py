"""Geometry measurements and proximity queries for map ways and places."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, inline, when

from lakeprep.functions import geography as geo
from lakeprep.functions.sites import Site, SiteDistance
from lakeprep.functions.sphere import MAX_DISTANCE_M
from lakeprep.functions.text import contains_any
from lakeprep.operators.components import group_by_shared_values
from lakeprep.operators.frames import (
    register_view,
    repartition_for_parallelism,
    with_computed_column,
)
from lakeprep.operators.ordering import sort_computed
from lakeprep.operators.proximity import (
    compute_min_distances,
    find_line_pairs_within_distance,
    split_into_sections,
)
from lakeprep.operators.skew import find_hot_keys, salted_join
from lakeprep.scratch import materialize
from lakeprep.sources.datasets import read_dataset

# The smoothie cafe that distances are measured from by default.
CAFE = Site(-104.9730024511, 39.76471253573999)

# Default radius searches, mapping each layer to its search centre.
RADIUS_SEARCHES = {
    "amenity_education": Site(-104.9212522, 39.6982925),
    "shop_food_beverages": Site(-104.96328, 39.7433833),
}

# Supported geometry types. Anything else is treated as invalid.
MAP_KINDS = ("POINT", "LINESTRING", "POLYGON")

# Criteria for identifying the cafe's competitors.
COMPETING_AMENITIES = ("fast_food", "cafe", "restaurant", "juice_bar")
COMPETING_NAMES = ("jamba", "juice", "superfruit")
COMPETING_CUISINES = ("smoothie", "juice")

# Each pair holds two full linestrings, so the hot-key threshold is much lower than the default.
_PAIRS_PER_SALT_BUCKET = 10_000


def features(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    """Read the map features, optionally filtered to one layer."""
    features_df = read_dataset(spark, data_dir, "map_features")
    return features_df if layer is None else features_df.filter(col("layer") == layer)


def bike_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir, "shop_outdoors").filter(col("shop") == "bicycle")


def with_shapes(df: DataFrame) -> DataFrame:
    """Add a ``shape`` column parsed from the WKT in ``coordinates``; null for invalid WKT."""
    shape = geo.from_wkt("coordinates", MAP_KINDS)
    return with_computed_column(repartition_for_parallelism(df, "id"), "shape", shape)


def extract_point_places(df: DataFrame) -> DataFrame:
    """Return ``id``, ``name``, ``lng`` and ``lat`` for features that are valid points."""
    point = col("shape.parts")[0][0]
    points_df = with_shapes(df).filter(col("shape.kind") == "POINT")
    return points_df.select(
        "id", "name", point["x"].alias("lng"), point["y"].alias("lat")
    )


def _read_way_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ways_df = with_shapes(features(spark, data_dir, "way")).filter(
        col("shape.kind") == "LINESTRING"
    )
    return ways_df.select("id", geo.vertices("shape").alias("vertices"))


def _with_site_distance(df: DataFrame, site: Site) -> DataFrame:
    distance = SiteDistance(df.sparkSession, site)
    return with_shapes(df).withColumn("distance_to_site", distance("shape"))


def shape_summary(shape_col: str) -> list[Column]:
    """Return named columns for geometry type, vertex count, bounding box and normalized WKT."""
    named_bounds = zip(
        geo.bounds(shape_col), ("min_lng", "max_lng", "min_lat", "max_lat")
    )
    return [
        col(shape_col)["kind"].alias("kind"),
        geo.vertex_count(shape_col).alias("num_points"),
        *(bound.alias(name) for bound, name in named_bounds),
        geo.to_wkt(shape_col).alias("wkt"),
    ]


def parse_map_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``shape_summary`` of each feature, with nulls for invalid geometries."""
    return with_shapes(features(spark, data_dir)).select("id", *shape_summary("shape"))


def way_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way's length in metres and node count; null unless it is a valid linestring."""
    line = when(col("shape.kind") == "LINESTRING", col("shape"))
    return with_shapes(features(spark, data_dir, "way")).select(
        "id",
        geo.length(line).alias("length_m"),
        geo.vertex_count(line).alias("num_of_nodes"),
    )


def way_pair_distances(
    spark: SparkSession, data_dir: str, max_distance_m: float = 50.0
) -> DataFrame:
    """Return all way pairs that touch or lie within ``max_distance_m``, with their minimum distance."""
    return find_line_pairs_within_distance(
        _read_way_lines(spark, data_dir), max_distance_m
    )


def distance_between_ways(
    spark: SparkSession, data_dir: str, way_id_1: int, way_id_2: int
) -> DataFrame:
    """Return the minimum distance between any two ways; empty if either is not a linestring."""
    lines_df = _read_way_lines(spark, data_dir).filter(
        col("id").isin(way_id_1, way_id_2)
    )
    return find_line_pairs_within_distance(lines_df, MAX_DISTANCE_M)


def way_distances_for_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested way pair's minimum distance; null unless both are valid linestrings."""
    line = when(col("shape.kind") == "LINESTRING", split_into_sections("shape")).alias(
        "line"
    )
    ways_df = materialize(
        with_shapes(features(spark, data_dir, "way")).select("id", line)
    )
    pairs_df = requests_df = read_dataset(spark, data_dir, "way_pairs")
    for side in "12":
        hot_keys = find_hot_keys(requests_df, [f"id_{side}"], _PAIRS_PER_SALT_BUCKET)
        lines_df = ways_df.toDF(f"id_{side}", f"line_{side}")
        pairs_df = salted_join(
            pairs_df,
            lines_df,
            [f"id_{side}"],
            rows_per_share=_PAIRS_PER_SALT_BUCKET,
            hot=hot_keys,
        )
    # Computing distances costs far more than a shuffle, so repartition each way's pairs across tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs_df = pairs_df.select(*requests_df.columns, "line_1", "line_2").repartition(
        num_partitions, "pair_id"
    )
    return compute_min_distances(pairs_df, "line_1", "line_2")


def way_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way's connected component by shared vertices, with its way count and length."""
    lines_df = _read_way_lines(spark, data_dir)
    ways_df = materialize(
        lines_df.withColumn("length", geo.path_length(col("vertices")))
    )
    components_df = group_by_shared_values(
        ways_df.select("id", inline("vertices")), "id", ["x", "y"]
    )
    members_df = materialize(
        components_df.toDF("id", "network_id").join(
            ways_df.select("id", "length"), "id"
        )
    )
    networks_df = members_df.groupBy("network_id").agg(
        count("*").alias("network_ways"), F.sum("length").alias("network_length_m")
    )
    return salted_join(members_df, networks_df, ["network_id"]).select(
        "id", *networks_df.columns
    )


def site_distances(spark: SparkSession, data_dir: str, site: Site = CAFE) -> DataFrame:
    """Compute each feature's distance to a site from its shape and, for points, its coordinates.

    Also registers the two variants as SQL functions ``distance_to_site`` and ``distance_to_site_at``.
    """
    distance = SiteDistance(spark, site, "distance_to_site")
    point = when(col("shape.kind") == "POINT", col("shape.parts")[0][0])
    return with_shapes(features(spark, data_dir)).select(
        "id",
        distance("shape").alias("distance_to_site"),
        distance(point["x"], point["y"]).alias("distance_by_coordinates"),
    )


def filter_within_radius(df: DataFrame, centre: Site, radius_m: float) -> DataFrame:
    """Return features with any point within ``radius_m`` of ``centre``, adding ``distance_m``."""
    distance = SiteDistance(df.sparkSession, centre)
    distances_df = with_shapes(df).withColumn("_distance", distance("shape"))
    # A SQL function cannot be called inside a generator, hence the two steps.
    computed_df = with_computed_column(distances_df, "distance_m", col("_distance"))
    return computed_df.filter(col("distance_m") <= radius_m).select(
        *df.columns, "distance_m"
    )


def places_within_radius(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, Site] = RADIUS_SEARCHES,
    radius_m: float = 2000.0,
) -> DataFrame:
    """Return the places in each searched layer within ``radius_m`` of its search centre."""
    result_dfs = (
        filter_within_radius(features(spark, data_dir, layer), centre, radius_m)
        for layer, centre in searches.items()
    )
    return reduce(DataFrame.union, result_dfs).select(
        "id", "layer", "name", "distance_m"
    )


def competitors_by_distance(
    spark: SparkSession, data_dir: str, site: Site = CAFE
) -> DataFrame:
    """Return juice and smoothie sellers, nearest first, and register the ``competition`` view."""
    has_name_keyword = contains_any("name", COMPETING_NAMES, ignore_case=True)
    matches_name = col("amenity").isin(*COMPETING_AMENITIES) & has_name_keyword
    matches_cuisine = contains_any("cuisine", COMPETING_CUISINES)
    competitors_df = features(spark, data_dir, "amenity_sustenance").filter(
        matches_name | matches_cuisine
    )
    distances_df = _with_site_distance(
        register_view(competitors_df, "competition"), site
    )
    result_df = distances_df.select(
        "id", "name", "amenity", "cuisine", "distance_to_site"
    )
    return sort_computed(result_df, asc_nulls_last("distance_to_site"), "id")


def bike_shop_distances(
    spark: SparkSession, data_dir: str, site: Site = CAFE
) -> DataFrame:
    """Return bicycle shops with their distance to a site, and register the ``bike_shops`` view."""
    shops_df = _with_site_distance(bike_shops(spark, data_dir), site)
    return register_view(
        shops_df.select("id", "name", "distance_to_site", "coordinates"), "bike_shops"
    )


def find_shops(
    spark: SparkSession,
    table: str,
    shop_type: str,
    name: str,
    street: str,
    site: Site = CAFE,
) -> DataFrame:
    """Query a table or view for shops of a given type, matching name and street by substring.

    All four strings are bound as query parameters, so they can come directly from user input.
    """
    shops_df = spark.sql(
        """SELECT * FROM IDENTIFIER(:table)
        WHERE shop = :kind AND contains(name, :name) AND contains(addr_street, :street)""",
        args={"table": table, "kind": shop_type, "name": name, "street": street},
    )
    distances_df = _with_site_distance(shops_df, site)
    return distances_df.select(
        "id", "name", "distance_to_site", geo.to_wkt("shape").alias("wkt")
    )


def find_bookshops(
    spark: SparkSession,
    data_dir: str,
    name: str = "Tattered Cover",
    street: str = "Wazee",
) -> DataFrame:
    """Return bookshops matching a name and street, with their distance to the cafe and their WKT."""
    register_view(features(spark, data_dir), "searchable_features")
    return find_shops(spark, "searchable_features", "books", name, street)
