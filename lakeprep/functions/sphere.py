"""Distances on a spherical Earth, as scalar expressions that support whole-stage codegen.

Spatial searches use unit vectors rather than longitude and latitude, so the antimeridian and the
poles need no special handling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    greatest,
    least,
    lit,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

from lakeprep.functions.expressions import to_column

# The mean radius of the Earth.
EARTH_RADIUS_M = 6_371_008.8
MAX_DISTANCE_M = math.pi * EARTH_RADIUS_M

# Angles below this, a few dozen nanometres on the ground, are floating-point noise.
EPSILON = 5e-15


def point_distance(
    lng_1: Column | str, lat_1: Column | str, lng_2: Column | str, lat_2: Column | str
) -> Column:
    """Return the haversine distance in metres. Inputs are in degrees; null if any input is null."""
    sin_half_dlat = sin(radians(to_column(lat_2) - to_column(lat_1)) / 2)
    sin_half_dlng = sin(radians(to_column(lng_2) - to_column(lng_1)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_1)) * cos(radians(lat_2)) * sin_half_dlng**2
    )
    # For antipodal points, rounding can push the haversine slightly above 1, where asin is NaN.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), pi() / 2)


@dataclass(frozen=True, eq=False)
class Vector:
    """A 3D vector with one column expression per component."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def from_degrees(cls, lng: Column | str, lat: Column | str) -> Vector:
        lng, lat = radians(lng), radians(lat)
        return cls(cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat))

    @classmethod
    def named(cls, name: str) -> Vector:
        """Build a vector from the DataFrame columns produced by ``columns(name)``."""
        return cls(col(f"{name}_x"), col(f"{name}_y"), col(f"{name}_z"))

    def columns(self, name: str) -> list[Column]:
        return [
            self.x.alias(f"{name}_x"),
            self.y.alias(f"{name}_y"),
            self.z.alias(f"{name}_z"),
        ]

    def __iter__(self):
        return iter((self.x, self.y, self.z))

    def __add__(self, other: Vector) -> Vector:
        return Vector(self.x + other.x, self.y + other.y, self.z + other.z)

    def __sub__(self, other: Vector) -> Vector:
        return Vector(self.x - other.x, self.y - other.y, self.z - other.z)

    def scaled(self, factor: Column) -> Vector:
        return Vector(self.x * factor, self.y * factor, self.z * factor)

    def dot(self, other: Vector) -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: Vector) -> Vector:
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def squared_length(self) -> Column:
        return self.dot(self)

    def unit(self) -> Vector:
        """Normalize to unit length; the zero vector stays zero."""
        inverse_length = try_divide(lit(1.0), sqrt(self.squared_length()))
        return self.scaled(coalesce(inverse_length, lit(0.0)))


def chord_angle(squared_chord: Column) -> Column:
    """Return the angle between two unit vectors given their squared chord length."""
    return 2 * asin(least(sqrt(squared_chord) / 2, lit(1.0)))


@dataclass(frozen=True, eq=False)
class Arc:
    """The shorter great-circle arc between two unit vectors."""

    start: Vector
    end: Vector
    normal: Vector
    squared_chord: Column

    @classmethod
    def between(cls, start: Vector, end: Vector) -> Arc:
        # Using the chord instead of the endpoint in the cross product keeps short arcs precise.
        chord = end - start
        return cls(start, end, start.cross(chord).unit(), chord.squared_length())

    @classmethod
    def named(cls, name: str) -> Arc:
        """Build an arc from the DataFrame columns produced by ``columns(name)``."""
        vectors = (
            Vector.named(f"{name}_{field}") for field in ("start", "end", "normal")
        )
        return cls(*vectors, col(f"{name}_squared_chord"))

    def columns(self, name: str) -> list[Column]:
        return [
            *self.start.columns(f"{name}_start"),
            *self.end.columns(f"{name}_end"),
            *self.normal.columns(f"{name}_normal"),
            self.squared_chord.alias(f"{name}_squared_chord"),
        ]

    def point_at(self, angle: Column) -> Vector:
        """Return the point at the given angle along the arc from its start."""
        tangent = self.normal.cross(self.start)
        return self.start.scaled(cos(angle)) + tangent.scaled(sin(angle))

    def side(self, point: Vector) -> Column:
        """Return the sine of a point's angle from the arc's great circle, positive to the left."""
        return (point - self.start).dot(self.normal)

    def is_abreast(self, to_start: Column, to_end: Column) -> Column:
        """Check whether a point projects onto the interior of the arc.

        ``to_start`` and ``to_end`` are the squared chord lengths from the point to each endpoint.
        """
        cosine = 1 - self.squared_chord / 2
        return (to_start * cosine + self.squared_chord > to_end) & (
            to_end * cosine + self.squared_chord > to_start
        )


def arc_distance(first: Arc, second: Arc) -> Column:
    """Return the minimum distance in metres between two arcs, or 0 if they intersect."""
    a = first.start
    b = first.end
    c = second.start
    d = second.end
    ac, ad, bc, bd = ((p - q).squared_length() for p in (a, b) for q in (c, d))
    side_a = second.side(a)
    side_b = second.side(b)
    side_c = first.side(c)
    side_d = first.side(d)

    # Each arc must straddle the other's great circle; matching signs exclude the antipodal case.
    orientations = (side_a, -side_b, -side_c, side_d)
    intersects = (least(*orientations) > EPSILON) | (greatest(*orientations) < -EPSILON)

    min_endpoint_angle = chord_angle(least(ac, ad, bc, bd))
    min_cross_track_sine = least(
        when(second.is_abreast(ac, ad), F.abs(side_a)),
        when(second.is_abreast(bc, bd), F.abs(side_b)),
        when(first.is_abreast(ac, bc), F.abs(side_c)),
        when(first.is_abreast(ad, bd), F.abs(side_d)),
    )
    angle = least(min_endpoint_angle, asin(min_cross_track_sine))
    return when((angle <= 2 * EPSILON) | intersects, 0.0).otherwise(
        angle * EARTH_RADIUS_M
    )
