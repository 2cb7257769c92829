"""Great-circle distances computed from 3D Cartesian coordinates.

A position is a struct ``x, y, z`` in metres from the Earth's centre. Unlike a latitude/longitude
grid, a Cartesian grid has no discontinuity at the antimeridian and no singularity at the poles.
"""

from math import pi, sin

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
AXES = "xyz"

# Snap positions to a sub-micrometre grid so that coordinates differing only by floating-point
# error, such as a pole given with two different longitudes, compare equal.
_STEPS_PER_METRE = 2**24


def to_cartesian(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert latitude and longitude in degrees to a Cartesian position."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    unit_vector = (
        f"cos({lat_rad}) * cos({lon_rad})",
        f"cos({lat_rad}) * sin({lon_rad})",
        f"sin({lat_rad})",
    )
    scale = EARTH_RADIUS_M * _STEPS_PER_METRE
    fields = (
        f"rint({coord} * {scale}) / {_STEPS_PER_METRE} AS {axis}"
        for axis, coord in zip(AXES, unit_vector)
    )
    return expr(f"struct({', '.join(fields)})")


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * sin(min(distance_m / (2 * EARTH_RADIUS_M), pi / 2))


def distance_sql(a: str, b: str) -> str:
    """Build SQL for the great-circle distance between two positions, rounded to metres."""
    return _arc_length_sql([f"({a}.{axis} - {b}.{axis})" for axis in AXES])


def box_distance_sql(a_min: str, a_max: str, b_min: str, b_max: str) -> str:
    """Build SQL for a lower bound on :func:`distance_sql` between points in two bounding boxes."""
    return _arc_length_sql(
        [
            f"greatest({a_min}.{axis} - {b_max}.{axis}, {b_min}.{axis} - {a_max}.{axis}, 0D)"
            for axis in AXES
        ]
    )


def _arc_length_sql(deltas: list[str]) -> str:
    chord = f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"
    diameter = 2 * EARTH_RADIUS_M
    return f"floor({diameter} * asin(least({chord} / {diameter}, 1D)) + 0.5D)"
