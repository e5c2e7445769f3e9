"""Points, district codes and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from logis.functions._util import as_col
from logis.functions.numbers import to_number
from logis.functions.text import strip_text

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def split_lat_lon(c) -> tuple[Column, Column]:
    """Split a ``"lat, lon"`` text point into (latitude, longitude) doubles.

    Anything but exactly two comma-separated parts gives two nulls; otherwise each part is
    stripped and parsed on its own, so ``48.8,`` gives (48.8, null). No range check.
    """
    parts = F.split(as_col(c), ",")
    two = F.size(parts) == 2
    lat = F.when(two, to_number(strip_text(F.get(parts, 0))))
    lon = F.when(two, to_number(strip_text(F.get(parts, 1))))
    return lat, lon


def official_district_code(postal) -> Column:
    """Official (INSEE) district code from a postal-style code.

    ``75116`` stays ``75116``; ``750dd`` with dd in 01..20 becomes ``751dd``; else null.
    """
    p = as_col(postal)
    return (
        F.when(p == "75116", p)
        .when(p.rlike(r"^750(0[1-9]|1[0-9]|20)$"), F.concat(F.lit("751"), F.substring(p, 4, 2)))
    )


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    rad = math.pi / 180.0
    p1, p2 = as_col(lat1) * rad, as_col(lat2) * rad
    dphi = p2 - p1
    dlmb = (as_col(lon2) - as_col(lon1)) * rad
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))
