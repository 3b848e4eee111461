"""SQL UDFs for the distance to a fixed site, callable from the DataFrame API and Spark SQL.

Each vertex is converted to east-north-up (ENU) components relative to the site. With the site at
the pole of this frame, point-to-edge distance and the point-in-ring test reduce to short formulas
that are valid anywhere on the globe.
"""

import math
import struct
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

from lakeprep.functions.expressions import to_column
from lakeprep.functions.geography import GEOGRAPHY_TYPE
from lakeprep.functions.sphere import EARTH_RADIUS_M


@dataclass(frozen=True)
class Site:
    """A reference point for distance calculations, with coordinates in degrees."""

    lng: float
    lat: float

    def __post_init__(self):
        if not (-180 <= self.lng <= 180 and -90 <= self.lat <= 90):
            raise ValueError(
                f"no such place: longitude {self.lng}, latitude {self.lat}"
            )


def _enu_components_sql(site: Site, lng: str, lat: str) -> tuple[str, str, str]:
    sin_lat = math.sin(math.radians(site.lat))
    cos_lat = math.cos(math.radians(site.lat))
    dlng = f"radians({lng} - {site.lng:.17e})"
    dlat = f"radians({lat} - {site.lat:.17e})"
    lng_term = f"2 * cos(radians({lat})) * pow(sin({dlng} / 2), 2)"
    east = f"cos(radians({lat})) * sin({dlng})"
    return (
        east,
        f"sin({dlat}) + {sin_lat:.17e} * {lng_term}",
        f"cos({dlat}) - {cos_lat:.17e} * {lng_term}",
    )


def _map_edges_sql(edge_sql: str) -> str:
    endpoints = "slice(part, 1, size(part) - 1), slice(part, 2, size(part) - 1)"
    return f"zip_with({endpoints}, (a, b) -> {edge_sql})"


_CROSS_2D_SQL = "(a.east * b.north - a.north * b.east)"
_DOT_2D_SQL = "(a.east * b.east + a.north * b.north)"

# Cross-track angle to an edge's great circle, if the nearest point lies between the endpoints.
_EDGE_ANGLE_SQL = f"""
    CASE WHEN b.up * (a.east * a.east + a.north * a.north) > a.up * {_DOT_2D_SQL}
          AND a.up * (b.east * b.east + b.north * b.north) > b.up * {_DOT_2D_SQL}
    THEN atan2(
        abs({_CROSS_2D_SQL}), hypot(a.north * b.up - a.up * b.north, a.up * b.east - a.east * b.up))
    END"""

_PART_ANGLE_SQL = f"""least(
    array_min(transform(part, a -> atan2(hypot(a.east, a.north), a.up))),
    array_min({_map_edges_sql(_EDGE_ANGLE_SQL)}))"""

# Signed triangle areas from the site's antipode sum to the area on the side of the ring that
# excludes the site. If that exceeds a hemisphere, the site is on the smaller (interior) side.
_TRIANGLE_AREA_SQL = (
    f"2 * atan2({_CROSS_2D_SQL}, (1 - a.up) * (1 - b.up) + {_DOT_2D_SQL})"
)
_RING_CONTAINS_SITE_SQL = f"abs(aggregate({_map_edges_sql(_TRIANGLE_AREA_SQL)}, 0D, (total, area) -> total + area)) > 2 * pi()"

_POLYGON_CONTAINS_SITE_SQL = (
    f"array_min(transform(parts, (part, i) -> ({_RING_CONTAINS_SITE_SQL}) = (i = 0)))"
)

# Encode collection parts as letters: O (outer ring) or H (hole) if it contains the site, S for the
# start of any other member. The site is inside a polygon if an O is not followed by an H.
_PART_CODES_SQL = f"""array_join(transform(parts, (part, i) -> CASE
    WHEN shape.roles[i].kind = 'POLYGON' AND {_RING_CONTAINS_SITE_SQL}
    THEN if(shape.roles[i].is_first, 'O', 'H') WHEN shape.roles[i].is_first THEN 'S' END), '')"""

_GEOMETRY_ANGLE_SQL = f"""
    CASE WHEN shape.kind = 'POLYGON' AND {_POLYGON_CONTAINS_SITE_SQL} THEN 0D
    WHEN shape.roles IS NOT NULL AND {_PART_CODES_SQL} RLIKE 'O(?!H)' THEN 0D
    ELSE array_min(transform(parts, part -> {_PART_ANGLE_SQL})) END"""


def _coordinate_distance_sql(site: Site) -> str:
    east, north, up = _enu_components_sql(site, "lng", "lat")
    return f"""(lng DOUBLE, lat DOUBLE) RETURNS DOUBLE
        RETURN CASE WHEN abs(lng) <= 180 AND abs(lat) <= 90
               THEN {EARTH_RADIUS_M}D * atan2(hypot({east}, {north}), {up}) END"""


def _geometry_distance_sql(site: Site) -> str:
    east, north, up = _enu_components_sql(site, "v.x", "v.y")
    enu_vertex = f"named_struct('east', {east}, 'north', {north}, 'up', {up})"
    parts = f"transform(shape.parts, listed -> transform(listed, v -> {enu_vertex}))"
    return f"""(shape {GEOGRAPHY_TYPE}) RETURNS DOUBLE
        RETURN {EARTH_RADIUS_M}D * transform(array({parts}), parts -> {_GEOMETRY_ANGLE_SQL})[0]"""


class SiteDistance:
    """Compute the distance in metres from a site to a geometry or a longitude/latitude pair.

    >>> distance = SiteDistance(spark, Site(-104.97, 39.76), "distance_to_cafe")
    >>> places.select(distance("shape"), distance("lng", "lat"))
    >>> spark.sql("SELECT distance_to_cafe(shape), distance_to_cafe_at(lng, lat) FROM places")

    Distance is measured to the nearest point of the geometry, which may lie between vertices. It
    is 0 if the site is inside a polygon, excluding its holes. ``name`` is only needed for SQL,
    which has no function overloading, so the two-coordinate version has the suffix ``_at``.
    Reusing a name replaces the registered functions.
    """

    def __init__(self, spark: SparkSession, site: Site, name: str | None = None):
        self.name = name or f"distance_to_{struct.pack('dd', site.lng, site.lat).hex()}"
        if not self.name.isidentifier():
            raise ValueError(f"not a function name: {name!r}")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}{_geometry_distance_sql(site)}"
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}_at{_coordinate_distance_sql(site)}"
        )

    def __call__(
        self, shape_or_lng: Column | str, lat: Column | str | None = None
    ) -> Column:
        if lat is None:
            return call_function(self.name, to_column(shape_or_lng))
        lng = to_column(shape_or_lng).try_cast("double")
        lat = to_column(lat).try_cast("double")
        return call_function(f"{self.name}_at", lng, lat)
