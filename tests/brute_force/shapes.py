"""Spherical geometry in extended precision, by projecting points onto great circles."""

import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

EARTH_RADIUS_M = 6_371_008.8


def _has_valid_coordinates(parts):
    return all(abs(x) <= 180 and abs(y) <= 90 for part in parts for x, y in part)


def read_wkt(text):
    """Parse WKT into ``(kind, parts)``, or return None if it is not a valid geometry."""
    normalized = re.sub(r" ?([(),]) ?", r"\1", " ".join((text or "").upper().split()))
    match = re.fullmatch(
        r"(POINT|LINESTRING)\(([^()]*)\)|(POLYGON)\(\((.*)\)\)", normalized
    )
    if not match:
        return None
    kind = match[1] or match[3]
    body = match[2] or match[4] or ""
    try:
        pairs = [
            [pair.split(" ") for pair in part.split(",")] for part in body.split("),(")
        ]
        parts = [[(float(x), float(y)) for x, y in part] for part in pairs]
    except ValueError:
        return None
    is_well_formed = {
        "POINT": len(parts[0]) == 1,
        "LINESTRING": len(parts[0]) >= 2,
        "POLYGON": all(len(ring) >= 4 and ring[0] == ring[-1] for ring in parts),
    }
    return (
        (kind, parts)
        if is_well_formed[kind] and _has_valid_coordinates(parts)
        else None
    )


def read_geojson(geometry):
    try:
        kind = geometry["type"]
        coordinates = geometry["coordinates"]
        lines_by_kind = {"Point": [[coordinates]], "LineString": [coordinates]}
        lines = coordinates if kind == "MultiLineString" else lines_by_kind[kind]
        parts = [[(position[0], position[1]) for position in line] for line in lines]
    except (KeyError, TypeError, IndexError):
        return None
    is_numeric = all(
        type(n) in (int, float) for part in parts for pair in part for n in pair
    )
    is_well_formed = parts and (kind == "Point" or min(map(len, parts)) >= 2)
    return (
        (kind.upper(), parts)
        if is_numeric and is_well_formed and _has_valid_coordinates(parts)
        else None
    )


def read_document(document, within=None):
    """Parse GeoJSON into ``(kind, parts)``, ``(kind, members)`` for a collection, or None if invalid."""
    kind = document.get("type") if isinstance(document, dict) else None
    if kind == "FeatureCollection" and not within:
        features = document.get("features")
        members = (
            [read_document(feature, kind) for feature in features]
            if type(features) is list
            else []
        )
        return ("GEOMETRYCOLLECTION", members) if members and all(members) else None
    if kind == "Feature" and within != "Feature":
        return read_document(document.get("geometry"), kind)
    if within == "FeatureCollection":
        return None
    if kind == "Polygon" and (
        rings := read_geojson({**document, "type": "MultiLineString"})
    ):
        is_closed = all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings[1])
        return ("POLYGON", rings[1]) if is_closed else None
    return read_geojson(document)


def summarize_shape(shape):
    """Return the geometry type, vertex count, bounds, length and WKT."""
    if shape is None:
        return (None,) * 8
    members = shape[1] if shape[0] == "GEOMETRYCOLLECTION" else [shape]
    parts = [part for _, member_parts in members for part in member_parts]
    length_m = float(
        sum(length(member_parts) for kind, member_parts in members if kind != "POLYGON")
    )
    return shape[0], sum(map(len, parts)), *bounds(parts), length_m, write_wkt(shape)


def fixed(number):
    return Decimal(repr(number)).quantize(Decimal("1e-8"), ROUND_HALF_UP) + 0


def write_wkt(shape):
    kind, parts = shape
    if kind == "GEOMETRYCOLLECTION":
        return f"{kind}({','.join(map(write_wkt, parts))})"
    texts = [
        "(" + ",".join(f"{fixed(x):f} {fixed(y):f}" for x, y in part) + ")"
        for part in parts
    ]
    return kind + (
        texts[0] if kind in ("POINT", "LINESTRING") else f"({','.join(texts)})"
    )


def bounds(parts):
    xs, ys = zip(*((float(x), float(y)) for part in parts for x, y in part))
    return min(xs), max(xs), min(ys), max(ys)


def vectors(points):
    lng, lat = np.radians(
        np.array(points, dtype=float).astype(np.longdouble).reshape(-1, 2)
    ).T
    return np.stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1
    )


def _dot(a, b):
    return (a * b).sum(axis=-1)


def _normalize(a):
    norm = np.sqrt(_dot(a, a))[..., None]
    return a / np.where(norm > 0, norm, 1)


def metres(a, b):
    cross = np.cross(a, b)
    return EARTH_RADIUS_M * np.arctan2(np.sqrt(_dot(cross, cross)), _dot(a, b))


def length(parts):
    return float(sum(metres(line[:-1], line[1:]).sum() for line in map(vectors, parts)))


def _distance_to_arcs(point, start, end):
    normal = _normalize(np.cross(start, end))
    projection = point - normal * _dot(point, normal)[..., None]
    on_arc = (_dot(np.cross(start, projection), normal) > 0) & (
        _dot(np.cross(projection, end), normal) > 0
    )
    endpoint_distance = np.minimum(metres(point, start), metres(point, end))
    return np.where(
        on_arc,
        np.minimum(metres(point, projection), endpoint_distance),
        endpoint_distance,
    )


def line_distance(first, second):
    """Return the minimum distance in metres between two lines, given as arrays of unit vectors."""
    a = first[:-1, None]
    b = first[1:, None]
    c = second[None, :-1]
    d = second[None, 1:]
    intersection = _normalize(
        np.cross(_normalize(np.cross(a, b)), _normalize(np.cross(c, d)))
    )
    for point in (intersection, -intersection):
        if (
            (_distance_to_arcs(point, a, b) + _distance_to_arcs(point, c, d) < 1e-7)
            & point.any(axis=-1)
        ).any():
            return 0.0
    return float(
        min(
            _distance_to_arcs(first[:, None], c, d).min(),
            _distance_to_arcs(second[None], a, b).min(),
        )
    )


def _ring_contains(ring, point):
    """Test whether a small ring contains the point by ray casting in the tangent plane at its centre."""
    centre = _normalize(ring[:-1].mean(axis=0))
    if _dot(point, centre) <= 0:
        return False
    x_axis = _normalize(np.cross([0.3, 0.5, 0.8], centre))
    axes = np.stack([x_axis, np.cross(centre, x_axis)], axis=-1)
    (px, py), projected_ring = (
        point @ axes / _dot(point, centre),
        ring @ axes / _dot(ring, centre)[:, None],
    )
    crossings = sum(
        (y1 > py) != (y2 > py) and px < x1 + (py - y1) / (y2 - y1) * (x2 - x1)
        for (x1, y1), (x2, y2) in zip(projected_ring, projected_ring[1:])
    )
    return crossings % 2 == 1


def site_distance(site, shape):
    if shape is None:
        return None
    kind = shape[0]
    parts = list(map(vectors, shape[1]))
    point = vectors([(site.lng, site.lat)])[0]
    if kind == "POINT":
        return float(metres(point, parts[0][0]))
    if kind == "POLYGON":
        in_exterior, *in_holes = (_ring_contains(ring, point) for ring in parts)
        if in_exterior and not any(in_holes):
            return 0.0
    return float(
        min(_distance_to_arcs(point, part[:-1], part[1:]).min() for part in parts)
    )


def find_line_pairs_within(lines, max_distance_m):
    """Return ``(id_1, id_2, metres)`` for all pairs of lines ``{id: points}`` within ``max_distance_m``."""
    ids = sorted(lines)
    shapes = [vectors(lines[line_id]) for line_id in ids]
    starts = vectors([lines[line_id][0] for line_id in ids])
    # A line is bounded by the circle through its farthest vertex, unless that circle spans a hemisphere.
    radii = np.array([metres(shape[0], shape).max() for shape in shapes])
    radii = np.where(radii < EARTH_RADIUS_M, radii, np.inf)
    pairs = []
    for i, shape in enumerate(shapes):
        is_candidate = (
            metres(starts[i], starts) <= radii[i] + radii + max_distance_m + 1
        )
        for j in np.flatnonzero(is_candidate):
            if (
                i < j
                and (distance := line_distance(shape, shapes[j])) <= max_distance_m
            ):
                pairs.append((ids[i], ids[j], distance))
    return pairs
