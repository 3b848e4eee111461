"""WKT and GeoJSON parsing and serialization, and measurements of individual geometries.

A geometry is a plain struct with schema ``GEOGRAPHY_TYPE``, so it can be stored in Parquet and
accessed with any Spark function. ``parts`` holds a point's single vertex, a linear geometry's lines
or a polygon's rings. ``x`` is longitude and ``y`` is latitude, in degrees. Invalid input parses
to null.

A GEOMETRYCOLLECTION stores the parts of all its members in order. For each part, ``roles`` records
the member's geometry type and whether it is that member's first part. ``roles`` is null for all
other geometry types.
"""

from collections.abc import Callable, Collection
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    format_number,
    get,
    initcap,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    split,
    struct,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from lakeprep.functions.documents import (
    extract_array,
    extract_number,
    string_at,
    extract_value,
)
from lakeprep.functions.expressions import array_sum, to_column, let, map_adjacent_pairs
from lakeprep.functions.sphere import point_distance

_ROLES_TYPE = "array<struct<kind: string, is_first: boolean>>"
GEOGRAPHY_TYPE = f"""
    struct<kind: string, parts: array<array<struct<x: double, y: double>>>, roles: {_ROLES_TYPE}>"""
COORDINATE_TYPE = "decimal(11,8)"

COLLECTION = "GEOMETRYCOLLECTION"
GEOMETRY_KINDS = ("POINT", "LINESTRING", "MULTILINESTRING", "POLYGON", COLLECTION)
_SINGLE_PART_KINDS = ("POINT", "LINESTRING")

# Possessive quantifiers keep the JVM from recursing once per vertex on large geometries.
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_VERTEX = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_VERTICES = rf"\s*+\({_VERTEX}(?:,{_VERTEX})*+\)\s*+"
_PARTS = rf"\s*+\({_VERTICES}(?:,{_VERTICES})*+\)\s*+"
_WKT_KEYWORD = rf"(?i)\A\s*+((?:POINT|LINESTRING)(?={_VERTICES}\z)|(?:POLYGON|MULTILINESTRING)(?={_PARTS}\z))"
_WKT_MEMBER = rf"\s*+[A-Za-z]++(?:{_VERTICES}|{_PARTS})"
_WKT_COLLECTION = (
    rf"(?i)\A\s*+{COLLECTION}\s*+\({_WKT_MEMBER}(?:,{_WKT_MEMBER})*+\)\s*+\z"
)


def make_vertex(lng: Column | str, lat: Column | str) -> Column:
    """Build a ``struct<x, y>`` from numeric or string longitude and latitude columns."""
    x = to_column(lng).try_cast("double")
    y = to_column(lat).try_cast("double")
    return struct(x.alias("x"), y.alias("y"))


def _make_geometry(kind: Column, parts: Column, roles: Column | None = None) -> Column:
    roles = lit(None).cast(_ROLES_TYPE) if roles is None else roles
    return struct(kind.alias("kind"), parts.alias("parts"), roles.alias("roles"))


def _has_valid_coordinates(point: Column) -> Column:
    return point["x"].between(-180, 180) & point["y"].between(-90, 90)


def _null_if_invalid(shape: Column) -> Column:
    kind, parts = shape["kind"], shape["parts"]

    def is_valid_part(part: Column) -> Column:
        size = array_size(part)
        is_closed = get(part, 0) == get(part, size - 1)
        has_valid_structure = (
            when(kind == "POINT", size == 1)
            .when(kind == "POLYGON", (size >= 4) & is_closed)
            .otherwise(size >= 2)
        )
        return has_valid_structure & forall(part, _has_valid_coordinates)

    return when((array_size(parts) > 0) & forall(parts, is_valid_part), shape)


def make_point(lng: Column | str, lat: Column | str) -> Column:
    """Build a POINT from numeric or string longitude and latitude columns."""
    point = make_vertex(lng, lat)
    return when(
        _has_valid_coordinates(point), _make_geometry(lit("POINT"), array(array(point)))
    )


def make_rectangle(west: Column, east: Column, south: Column, north: Column) -> Column:
    """Build a closed POLYGON from a bounding box, clockwise from the north-west corner."""
    corners = [
        (west, north),
        (east, north),
        (east, south),
        (west, south),
        (west, north),
    ]
    polygon = _make_geometry(
        lit("POLYGON"), array(array(*(make_vertex(*corner) for corner in corners)))
    )
    return when((west + east + south + north).isNotNull(), polygon)


def collection(members: Column | str) -> Column:
    """Build a GEOMETRYCOLLECTION from an array of non-collection geometries.

    Return null if the array is empty or contains a null.
    """

    def build_roles(member: Column) -> Column:
        kind = member["kind"].alias("kind")
        return transform(
            member["parts"], lambda _, i: struct(kind, (i == 0).alias("is_first"))
        )

    members = to_column(members)
    roles = flatten(transform(members, build_roles))
    is_valid = (array_size(members) > 0) & forall(
        members, lambda member: member.isNotNull()
    )
    return when(
        is_valid, _make_geometry(lit(COLLECTION), flatten(members["parts"]), roles)
    )


def _parse_simple_wkt(text: Column, kinds: Collection[str]) -> Column:
    def parse_vertex(pair: Column) -> Column:
        pair = trim(pair)
        return make_vertex(
            substring_index(pair, " ", 1), substring_index(pair, " ", -1)
        )

    normalized = regexp_replace(text, r"[\t-\r]", " ")
    raw_parts = regexp_extract_all(normalized, lit(r"\(([^()]*+)\)"), 1)
    parts = transform(raw_parts, lambda part: transform(split(part, ","), parse_vertex))
    return let(
        upper(regexp_extract(text, _WKT_KEYWORD, 1)),
        lambda kind: when(
            kind.isin(*kinds), let(_make_geometry(kind, parts), _null_if_invalid)
        ),
    )


def from_wkt(text: Column | str, kinds: Collection[str] = GEOMETRY_KINDS) -> Column:
    """Parse WKT of the given ``kinds``, ignoring case and spacing. Polygon rings must be closed."""
    text = to_column(text)
    if COLLECTION not in kinds:
        return _parse_simple_wkt(text, kinds)
    members = regexp_extract_all(text, lit(_WKT_MEMBER), 0)
    geom_collection = let(
        transform(members, lambda member: _parse_simple_wkt(member, kinds)), collection
    )
    return when(text.rlike(_WKT_COLLECTION), geom_collection).otherwise(
        _parse_simple_wkt(text, kinds)
    )


def from_geometry(
    geometry: Column | str, kinds: Collection[str] = GEOMETRY_KINDS
) -> Column:
    """Parse a GeoJSON Point, LineString, MultiLineString or Polygon, dropping Z coordinates."""
    kind = string_at(geometry, "$.type")
    coordinates = extract_value(geometry, "$.coordinates")
    multipart_coordinates = coordinates.try_cast("array<array<array<variant>>>")
    raw_parts = (
        when(kind == "Point", array(array(coordinates.try_cast("array<variant>"))))
        .when(
            kind == "LineString", array(coordinates.try_cast("array<array<variant>>"))
        )
        .when(kind.isin("MultiLineString", "Polygon"), multipart_coordinates)
    )

    def parse_vertex(position: Column) -> Column:
        return make_vertex(
            extract_number(get(position, 0)), extract_number(get(position, 1))
        )

    parts = transform(raw_parts, lambda part: transform(part, parse_vertex))
    return when(
        upper(kind).isin(*kinds),
        let(_make_geometry(upper(kind), parts), _null_if_invalid),
    )


def from_feature(feature: Column) -> Column:
    """Parse the geometry of a GeoJSON Feature; null for any other input."""
    is_feature = string_at(feature, "$.type") == "Feature"
    return when(is_feature, let(extract_value(feature, "$.geometry"), from_geometry))


def from_geojson(document: Column | str) -> Column:
    """Parse a GeoJSON geometry, a Feature as its geometry, or a FeatureCollection as a collection.

    A FeatureCollection must be non-empty and contain only valid Features.
    """
    kind = string_at(document, "$.type")
    members = transform(extract_array(document, "$.features"), from_feature)
    geometry = when(kind == "Feature", extract_value(document, "$.geometry")).otherwise(
        to_column(document)
    )
    geom_collection = when(kind == "FeatureCollection", let(members, collection))
    return geom_collection.otherwise(let(geometry, from_geometry))


def format_coordinate(degrees: Column | str) -> Column:
    """Format a coordinate in fixed-point notation with 8 decimals, rounding half away from zero."""
    rounded = to_column(degrees).cast(COORDINATE_TYPE)
    # Outside ANSI mode, casting very small decimals to string uses scientific notation.
    is_near_zero = F.abs(degrees) < Decimal("0.00001")
    return when(is_near_zero, format_number(rounded, 8)).otherwise(
        rounded.cast("string")
    )


def wkt_vertex(lng: Column | str, lat: Column | str) -> Column:
    return concat(format_coordinate(lng), lit(" "), format_coordinate(lat))


def geojson_vertex(lng: Column | str, lat: Column | str) -> Column:
    return concat(
        lit("["), format_coordinate(lng), lit(","), format_coordinate(lat), lit("]")
    )


def _format_list(
    items: Column, formatter: Callable[..., Column], brackets: str
) -> Column:
    joined = array_join(transform(items, formatter), ",")
    return concat(lit(brackets[0]), joined, lit(brackets[1]))


def to_wkt(shape: Column | str) -> Column:
    """Serialize a geometry as WKT with 8 decimals and spaces only between x and y."""
    kind, parts, roles = (to_column(shape)[name] for name in ("kind", "parts", "roles"))

    def format_part(part: Column, index: Column) -> Column:
        role = get(roles, index)
        next_role = get(roles, index + 1)
        is_nested = ~role["kind"].isin(*_SINGLE_PART_KINDS)
        return concat_ws(
            "",
            when(role["is_first"], role["kind"]),
            when(is_nested & role["is_first"], "("),
            _format_list(part, lambda point: wkt_vertex(point["x"], point["y"]), "()"),
            when(is_nested & (next_role.isNull() | next_role["is_first"]), ")"),
        )

    body = array_join(transform(parts, format_part), ",")
    opening, closing = (
        when(kind.isin(*_SINGLE_PART_KINDS), "").otherwise(paren) for paren in "()"
    )
    return concat(kind, opening, body, closing)


def to_geojson(shape: Column | str) -> Column:
    """Serialize a geometry as compact GeoJSON with 8 decimals; null for a collection."""

    def format_part(part: Column) -> Column:
        points = transform(part, lambda point: geojson_vertex(point["x"], point["y"]))
        return array_join(points, ",")

    kind = to_column(shape)["kind"]
    geojson_type = when(kind != COLLECTION, initcap(kind))
    for type_name in ("LineString", "MultiLineString"):
        geojson_type = when(kind == type_name.upper(), type_name).otherwise(
            geojson_type
        )
    depth = when(kind == "POINT", 0).when(kind == "LINESTRING", 1).otherwise(2)
    body = array_join(transform(to_column(shape)["parts"], format_part), "],[")
    coordinates = concat(repeat(lit("["), depth), body, repeat(lit("]"), depth))
    return concat(
        lit('{"coordinates":'), coordinates, lit(',"type":"'), geojson_type, lit('"}')
    )


def vertices(shape: Column | str) -> Column:
    """Return all vertices of a geometry, including duplicates and ring-closing vertices."""
    return flatten(to_column(shape)["parts"])


def vertex_count(shape: Column | str) -> Column:
    return array_size(vertices(shape))


def vertex_distance(first: Column, second: Column) -> Column:
    return point_distance(first["x"], first["y"], second["x"], second["y"])


def path_length(points: Column) -> Column:
    """Return the great-circle length in metres along an array of vertices."""
    return array_sum(map_adjacent_pairs(points, vertex_distance))


def length(shape: Column | str) -> Column:
    """Return total line length in metres, excluding gaps between lines; 0 for points and polygons."""
    kind, parts, roles = (to_column(shape)[name] for name in ("kind", "parts", "roles"))

    def part_length(part: Column, index: Column) -> Column:
        is_ring = coalesce(get(roles, index)["kind"], kind) == "POLYGON"
        return when(is_ring, 0.0).otherwise(path_length(part))

    return array_sum(transform(parts, part_length))


def bounds(shape: Column | str) -> tuple[Column, Column, Column, Column]:
    """Return the vertex bounding box as (west, east, south, north), ignoring the antimeridian."""
    lngs = vertices(shape)["x"]
    lats = vertices(shape)["y"]
    return array_min(lngs), array_max(lngs), array_min(lats), array_max(lats)
