"""Coordinate validation and great-circle distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

from tillhouse.functions.columns import ColumnOrName, column

# Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether latitude and longitude, in degrees, are within their valid ranges."""
    return column(lat).between(-90, 90) & column(lon).between(-180, 180)


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance, in `mi` or `km`, between two points given in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(
            f"unit must be one of {', '.join(UNITS_PER_MILE)}, not {unit!r}"
        )
    phi1, lambda1, phi2, lambda2 = (
        radians(column(c)) for c in (lat1, lon1, lat2, lon2)
    )
    hav_angle = _haversine(phi2 - phi1) + cos(phi1) * cos(phi2) * _haversine(
        lambda2 - lambda1
    )
    # For antipodal points, rounding error can push the asin input just above 1, yielding NaN.
    half_angle = nanvl(asin(sqrt(hav_angle)), pi() / 2)
    return half_angle * (2 * EARTH_RADIUS_MILES) * UNITS_PER_MILE[unit]


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)
