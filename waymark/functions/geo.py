"""Distance, grid and Z-order expressions for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0

# 22 bits per axis give a resolution of about ten metres.
_Z_ORDER_BITS = 22


def is_valid_coordinate(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether latitude and longitude are in range. False for null and NaN."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null or not finite."""

    def haversine(degrees: Column) -> Column:
        sine = F.sin(F.radians(degrees) / 2)
        return sine * sine

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    hav_angle = haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1)
    # Clamping with least and greatest discards null and NaN; the last term propagates them.
    clamped = F.least(F.greatest(hav_angle, F.lit(0.0)), F.lit(1.0)) + 0.0 * hav_angle
    return F.nanvl(
        EARTH_RADIUS_M * 2 * F.atan2(F.sqrt(clamped), F.sqrt(1 - clamped)), F.lit(None)
    )


def distance_between(first: str = "src", second: str = "dst") -> Column:
    """Return the distance in metres between ``<first>_lat, <first>_lon`` and ``<second>_lat, <second>_lon``."""
    return haversine_m(
        *[
            F.col(f"{prefix}_{axis}")
            for prefix in (first, second)
            for axis in ("lat", "lon")
        ]
    )


def midpoint(first: str = "src", second: str = "dst") -> dict[str, Column]:
    """Return the mean ``lat`` and ``lon`` of two endpoints, handling wraparound at the antimeridian."""
    lat1, lon1, lat2, lon2 = (
        F.col(f"{prefix}_{axis}")
        for prefix in (first, second)
        for axis in ("lat", "lon")
    )
    mean_lon = (lon1 + lon2) / 2
    wrapped_lon = mean_lon + F.when(mean_lon > 0, -180).otherwise(180)
    return {
        "lat": (lat1 + lat2) / 2,
        "lon": F.when(F.abs(lon1 - lon2) > 180, wrapped_lon).otherwise(mean_lon),
    }


def grid_cell(
    prefix: str, cells_per_degree: int = 100, lat: str = "lat", lon: str = "lon"
) -> list[Column]:
    """Return the ``<prefix>_row`` and ``<prefix>_col`` columns of the grid cell containing a position."""
    return [
        F.floor(F.col(lat) * cells_per_degree).cast("int").alias(f"{prefix}_row"),
        F.floor(F.col(lon) * cells_per_degree).cast("int").alias(f"{prefix}_col"),
    ]


def to_cartesian(radius: float = 1.0, prefix: str = "") -> dict[str, Column]:
    """Convert ``<prefix>lat`` and ``<prefix>lon`` to ``x, y, z`` on a sphere.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    lat = F.radians(f"{prefix}lat")
    lon = F.radians(f"{prefix}lon")
    return {
        "x": radius * F.cos(lat) * F.cos(lon),
        "y": radius * F.cos(lat) * F.sin(lon),
        "z": radius * F.sin(lat),
    }


def z_order(lat: str = "lat", lon: str = "lon") -> Column:
    """Return a position's Z-order (Morton) code. Any range of codes covers one or two compact areas."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing the binary digits as base 4 puts a zero bit between them, so the two axes can be interleaved.
        return F.conv(F.bin(F.floor(degrees / 360 * (1 << _Z_ORDER_BITS))), 4, 10).cast(
            "long"
        )

    return F.when(
        is_valid_coordinate(lat, lon),
        2 * spread_bits(F.col(lon) + 180) + spread_bits(F.col(lat) + 90),
    )
