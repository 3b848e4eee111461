"""Trail geometries built from recorded points, and proximity queries against nearby places."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    current_user,
    element_at,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from lakeprep.functions import geography as geo
from lakeprep.functions.expressions import array_sum, map_adjacent_pairs
from lakeprep.functions.sites import Site, SiteDistance
from lakeprep.operators.frames import register_view
from lakeprep.operators.ordering import first_per_group
from lakeprep.operators.proximity import (
    find_groups_within_distance,
    find_nearest_targets,
)
from lakeprep.plans.maps import CAFE, bike_shops, features, extract_point_places
from lakeprep.sources.datasets import read_dataset
from lakeprep.tables.changes import update_where
from lakeprep.tables.schema import build_schema, first_validation_error
from lakeprep.tables.stored import StoredTable
from lakeprep.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORT_SCHEMA = """point_id decimal(10,0), trail_name string, coord_pair string,
    distance_to_site decimal(20,10), user_name string"""

# The user_name that export_trail_table sets on each trail's first point.
TRAILHEAD_NOTE = "I am amazing!!"

# Long trails are assembled in sections of 2**8 consecutive point IDs.
_SECTION_BITS = 8


def parse_trail_points(raw_df: DataFrame) -> DataFrame:
    """Validate and cast point coordinates. The source has latitude and longitude swapped."""

    def parse_coordinate(col_name: str, bound: int) -> Column:
        return when(
            col(col_name).between(-bound, bound),
            col(col_name).cast(geo.COORDINATE_TYPE),
        )

    return raw_df.select(
        col("sequence_1").alias("point_id"),
        "trail_name",
        parse_coordinate("latitude", 180).alias("lng"),
        parse_coordinate("longitude", 90).alias("lat"),
    ).withColumn("coord_pair", geo.wkt_vertex("lng", "lat"))


def get_points_with_coordinates(raw_df: DataFrame) -> DataFrame:
    """Parse points whose coordinates are both valid, filtering first for predicate pushdown."""
    has_valid_coords = col("latitude").between(-180, 180) & col("longitude").between(
        -90, 90
    )
    return parse_trail_points(raw_df.filter(has_valid_coords))


def points_with_distance(raw_df: DataFrame, site: Site = CAFE) -> DataFrame:
    """Parse points and add each one's distance to a site. Also supports streaming DataFrames."""
    distance = SiteDistance(raw_df.sparkSession, site)
    return parse_trail_points(raw_df).withColumn(
        "distance_to_site", distance("lng", "lat")
    )


def assemble_trails(
    raw_df: DataFrame, format_vertex: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each trail's ``num_points``, ordered vertices as ``text``, ``trail_length`` and bounds.

    Sections are sorted, measured and serialized in parallel. The final aggregation only
    concatenates them and adds the distances between them. A single-point trail has a null length.
    """
    line = col("line")
    formatted_vertices = transform(
        "points", lambda point: format_vertex(point.lng, point.lat)
    )
    section = struct(
        "number",
        array_join(formatted_vertices, ",").alias("text"),
        geo.path_length(line).alias("metres"),
        element_at(line, 1).alias("start"),
        element_at(line, -1).alias("end"),
    )
    trails_df = (
        get_points_with_coordinates(raw_df)
        .filter(col("point_id").isNotNull())
        .groupBy("trail_name", shiftright("point_id", _SECTION_BITS).alias("number"))
        .agg(sort_array(collect_list(struct("point_id", "lng", "lat"))).alias("points"))
        .withColumn(
            "line",
            transform("points", lambda point: geo.make_vertex(point.lng, point.lat)),
        )
        .groupBy("trail_name")
        .agg(
            F.sum(array_size(line)).alias("num_points"),
            sort_array(collect_list(section)).alias("sections"),
            F.min(array_min(line.x)).alias("min_eastwest"),
            F.max(array_max(line.x)).alias("max_eastwest"),
            F.min(array_min(line.y)).alias("min_northsouth"),
            F.max(array_max(line.y)).alias("max_northsouth"),
        )
    )
    sections = col("sections")
    gap_lengths = map_adjacent_pairs(
        sections, lambda a, b: geo.vertex_distance(a.end, b.start)
    )
    length_m = when(
        col("num_points") > 1, array_sum(concat(sections.metres, gap_lengths))
    )
    text = array_join(sections.text, ",")
    return trails_df.withColumns({"text": text, "trail_length": length_m}).drop(
        "sections"
    )


def build_wkt_trails(raw_df: DataFrame) -> DataFrame:
    """Run ``assemble_trails`` and add each trail's WKT as ``my_linestring``."""
    linestring = concat(lit("LINESTRING("), "text", lit(")"))
    return assemble_trails(raw_df, geo.wkt_vertex).withColumn(
        "my_linestring", linestring
    )


def _read_trail_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "trail_points")


def trail_point_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``trail_point_view``, with corrected coordinates for all points."""
    return register_view(
        parse_trail_points(_read_trail_points(spark, data_dir)), "trail_point_view"
    )


def trail_first_points(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the first ``count`` points by point ID as WKT, for pasting into a map viewer."""
    sort_keys = [
        asc_nulls_last(name) for name in ("point_id", "trail_name", "lng", "lat")
    ]
    points_df = (
        parse_trail_points(_read_trail_points(spark, data_dir))
        .drop("coord_pair")
        .orderBy(sort_keys)
        .limit(count)
    )
    coord_pair = geo.wkt_vertex("lng", "lat")
    return points_df.select(
        row_number().over(Window.orderBy(sort_keys)).alias("row_rank"),
        "point_id",
        "trail_name",
        coord_pair.alias("coord_pair"),
        concat(lit("POINT("), coord_pair, lit(")")).alias("trail_point"),
    )


def trail_lines_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trail as a WKT LineString with its length in metres."""
    trails_df = build_wkt_trails(_read_trail_points(spark, data_dir))
    return trails_df.select("trail_name", "num_points", "my_linestring", "trail_length")


def trail_lines_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``recorded_trails``, with each trail's GeoJSON LineString and length."""
    geometry = concat(lit('{"coordinates":['), "text", lit('],"type":"LineString"}'))
    trails_df = assemble_trails(
        _read_trail_points(spark, data_dir), geo.geojson_vertex
    ).select(
        col("trail_name").alias("feature_name"),
        geometry.alias("geometry"),
        "trail_length",
    )
    return register_view(trails_df, "recorded_trails")


def export_points(
    raw_df: DataFrame,
    name: str,
    location: str,
    user: str | None = None,
    site: Site = CAFE,
) -> StoredTable:
    """Write points, their distances and the exporting user to a table at ``location``.

    The table is registered as the view ``name``. Points that fail ``EXPORT_SCHEMA`` validation are
    rejected and listed with the reason in the view ``<name>_left_out``.
    """
    user_name = current_user() if user is None else lit(user)
    points_df = points_with_distance(raw_df, site).withColumn("user_name", user_name)
    validation_error = first_validation_error(
        points_df.select("point_id"), build_schema(EXPORT_SCHEMA)
    )
    rejected_df = points_df.filter(validation_error.isNotNull()).withColumn(
        "reason", validation_error
    )
    if rejected_count := register_view(rejected_df, f"{name}_left_out").count():
        log.warning(
            "%d points do not fit the table %s and are left out", rejected_count, name
        )
    table = StoredTable(raw_df.sparkSession, location)
    table.create(
        EXPORT_SCHEMA,
        points_df.filter(validation_error.isNull()).drop("lng", "lat"),
        if_exists="replace",
    )
    register_view(table.read(), name)
    return table


def export_trail_table(
    spark: SparkSession,
    data_dir: str,
    name: str = "exported_trail_points",
    location: str | None = None,
    user: str = "loader",
) -> DataFrame:
    """Export points, then set ``user_name`` to ``TRAILHEAD_NOTE`` on each trail's first point."""
    location = location or Warehouse.temporary(spark).table(f"exports.{name}").location
    table = export_points(_read_trail_points(spark, data_dir), name, location, user)
    update_where(table, {"user_name": lit(TRAILHEAD_NOTE)}, col("point_id") == 1)
    exported_df = register_view(table.read(), name)
    return exported_df.withColumn(
        "distance_to_site", col("distance_to_site").cast("double")
    )


def places_near_trails(
    spark: SparkSession, data_dir: str, max_distance_m: float = 200.0
) -> DataFrame:
    """Find food and drink places within ``max_distance_m`` of any point of each named trail."""
    named_df = _read_trail_points(spark, data_dir).filter(col("trail_name").isNotNull())
    points_df = get_points_with_coordinates(
        named_df.dropDuplicates(["trail_name", "latitude", "longitude"])
    )
    places_df = extract_point_places(features(spark, data_dir, "amenity_sustenance"))
    nearby_df = find_groups_within_distance(
        places_df,
        points_df.select("trail_name", "lng", "lat"),
        "trail_name",
        max_distance_m,
    )
    result_df = nearby_df.select("trail_name", "id", "name", "distance_m")
    return result_df.toDF("trail_name", "place_id", "place_name", "distance_m")


def nearest_bike_shops(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find the bike shops nearest to the start of each named trail, with no distance limit."""
    points_df = get_points_with_coordinates(_read_trail_points(spark, data_dir)).dropna(
        subset=["trail_name", "point_id"]
    )
    trailheads_df = first_per_group(
        points_df, ["trail_name"], ["point_id", "lng", "lat"]
    )
    shops_df = extract_point_places(bike_shops(spark, data_dir))
    nearest_df = find_nearest_targets(
        trailheads_df.select("trail_name", "lng", "lat"), shops_df, count, ["id"]
    )
    ranked_df = nearest_df.select("trail_name", "rank", "id", "name", "distance_m")
    return ranked_df.toDF(
        "trail_name", "shop_rank", "shop_id", "shop_name", "distance_m"
    )


# Equivalent DuckDB queries, used to cross-check the Spark results.

TYPED_POINTS_SQL = """
    SELECT sequence_1 AS point_id, trail_name,
        CASE WHEN abs(latitude) <= 180 THEN latitude::VARCHAR::DECIMAL(11,8) END AS lng,
        CASE WHEN abs(longitude) <= 90 THEN longitude::VARCHAR::DECIMAL(11,8) END AS lat,
        lng::VARCHAR || ' ' || lat::VARCHAR AS coord_pair
    FROM trail_points"""

FIRST_POINTS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY point_id, trail_name, lng, lat))::INT AS row_rank,
        point_id, trail_name, coord_pair, printf('POINT(%s)', coord_pair) AS trail_point
    FROM ({TYPED_POINTS_SQL}) QUALIFY row_rank <= 100"""

TRAIL_STEPS_SQL = f"""
    SELECT *, 2 * 6371008.8 * asin(sqrt(pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
        + cos(radians(lat)) * cos(radians(lag(lat) OVER w))
            * pow(sin(radians(lng - lag(lng) OVER w) / 2), 2))) AS metres
    FROM ({TYPED_POINTS_SQL}) WHERE point_id IS NOT NULL AND coord_pair IS NOT NULL
    WINDOW w AS (PARTITION BY trail_name ORDER BY point_id, lng, lat)"""

WKT_TRAILS_SQL = f"""
    SELECT trail_name, count(*) AS num_points,
        printf('LINESTRING(%s)', string_agg(coord_pair, ',' ORDER BY point_id, lng, lat))
            AS my_linestring,
        sum(metres) AS trail_length
    FROM ({TRAIL_STEPS_SQL}) GROUP BY trail_name"""

GEOJSON_TRAILS_SQL = f"""
    SELECT trail_name AS feature_name,
        printf('{{"coordinates":[[%s]],"type":"LineString"}}',
            string_agg(replace(coord_pair, ' ', ','), '],[' ORDER BY point_id, lng, lat)
        ) AS geometry,
        sum(metres) AS trail_length
    FROM ({TRAIL_STEPS_SQL}) GROUP BY trail_name"""

POINT_DISTANCES_SQL = f"""
    SELECT *, 2 * 6371008.8 * asin(sqrt(pow(sin(radians(lat::DOUBLE - {CAFE.lat}) / 2), 2)
        + cos(radians(lat)) * cos(radians({CAFE.lat}))
            * pow(sin(radians(lng::DOUBLE - ({CAFE.lng})) / 2), 2))) AS distance_to_site
    FROM ({TYPED_POINTS_SQL})"""

EXPORTED_POINTS_SQL = f"""
    SELECT point_id::DECIMAL(10,0) AS point_id, trail_name, coord_pair,
        distance_to_site::DECIMAL(20,10)::DOUBLE AS distance_to_site,
        CASE WHEN point_id = 1 THEN '{TRAILHEAD_NOTE}' ELSE 'loader' END AS user_name
    FROM ({POINT_DISTANCES_SQL}) WHERE point_id IS NULL OR abs(point_id::HUGEINT) < 1e10"""
