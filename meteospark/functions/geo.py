"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: str, longitude: str) -> Column:
    return expr(f"abs({latitude}) <= 90 AND abs({longitude}) <= 180")


def to_cartesian_km(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, which avoids special cases at the poles and the antimeridian."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians({latitude}))"
    return {
        "x": expr(f"{axis_distance} * cos(radians({longitude}))"),
        "y": expr(f"{axis_distance} * sin(radians({longitude}))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians({latitude}))"),
    }


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_KM}D * asin(least(sqrt({haversine}), 1D))")
