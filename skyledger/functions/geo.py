"""Coordinate and distance calculations on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance between two points given in degrees; null if any coordinate is null."""
    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    )
    half_chord = F.sqrt(F.sin(F.radians(lat_b - lat_a) / 2) ** 2 + lon_term)
    return (
        2
        * EARTH_RADIUS_MILES
        * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def cartesian_miles(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, avoiding discontinuities at the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_MILES * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_MILES * F.sin(F.radians(lat)),
    }


def chord_miles(arc_miles: float) -> float:
    """Convert a great-circle distance to the straight-line chord length through the Earth."""
    return (
        2
        * EARTH_RADIUS_MILES
        * math.sin(min(arc_miles / EARTH_RADIUS_MILES, math.pi) / 2)
    )
