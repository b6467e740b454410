"""Spherical geometry using 3-D vectors, which avoids special cases at the poles and the antimeridian."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def cartesian_position_km() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to Earth-centred Cartesian columns ``x``, ``y`` and ``z``."""
    return {
        "x": expr(f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lon))"),
        "y": expr(f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lon))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians(lat))"),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord (straight-line) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def arc_km(chord: str) -> Column:
    """Convert a chord (straight-line) distance to a great-circle distance."""
    diameter = f"{2 * EARTH_RADIUS_KM}D"
    return expr(
        f"{diameter} * asin(if({chord} > {diameter}, 1D, {chord} / {diameter}))"
    )


def distance_sql(left: Sequence[str], right: Sequence[str]) -> str:
    """Return SQL for the Euclidean distance between two points, given one expression per coordinate."""
    return (
        "sqrt("
        + " + ".join(
            f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
        )
        + ")"
    )
