"""Statistics of the points around other points, on longitude and latitude.

Both sides meet in tiles about two radii wide. A point is repeated for the few tiles that its radius reaches, a
probe lies in exactly one, so each probe is finished within its tile and no pair ever leaves a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions.geo import EARTH_RADIUS_M


def cell_size_deg(radius_m: float, radius_earth_m: float = EARTH_RADIUS_M) -> float:
    """Latitude span of ``radius_m`` in degrees."""
    return radius_m / (radius_earth_m * math.pi / 180.0)


def _around(probes: pd.DataFrame, points: pd.DataFrame, radius_m: float) -> pd.DataFrame:
    """Number and median of the values within the radius of each probe of one tile."""
    points = points.sort_values("_value")  # the values around a probe are then in order, too
    lat, lon, value = (points[c].to_numpy() for c in ("_lat", "_lon", "_value"))
    phi, lam, angle = np.radians(lat), np.radians(lon), radius_m / EARTH_RADIUS_M
    x, y, z = np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)
    # the cosine of the angle to a probe decides but for points close to the radius, which are measured exactly
    sure, near = math.cos(angle * 0.999) + 1e-15, math.cos(angle * 1.001) - 1e-15
    counts, medians = [], []
    for p, q in zip(np.radians(probes["_probe_lat"].to_numpy()), np.radians(probes["_probe_lon"].to_numpy())):
        cosine = x * (math.cos(p) * math.cos(q)) + y * (math.cos(p) * math.sin(q)) + z * math.sin(p)
        found = cosine >= sure
        edge = np.flatnonzero((cosine >= near) & ~found)
        a = np.sin((phi[edge] - p) / 2) ** 2 + math.cos(p) * np.cos(phi[edge]) * np.sin((lam[edge] - q) / 2) ** 2
        found[edge] = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(a, 0, 1))) <= radius_m
        inside = value[found]
        n = len(inside)
        counts.append(n)
        medians.append((inside[(n - 1) // 2] + inside[n // 2]) / 2 if n else None)
    return pd.DataFrame({"_id": probes["_id"], "_probe_lat": probes["_probe_lat"], "_probe_lon": probes["_probe_lon"],
                         "_n": np.array(counts, "int64"), "_median": np.array(medians, "float64")})


def median_within_distance(probe: DataFrame, points: DataFrame, radius_m: float, key: str, value: str,
                           name: str = "median", count_name: str = "n",
                           lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Each probe row (``key`` and its coordinates) with the number of ``points`` at great-circle distance <=
    ``radius_m`` and the exact median of their ``value``, null when there are none. Null values do not count."""
    c = cell_size_deg(radius_m)
    height, width = 2 * c, 3 * c
    # widest longitude span of the radius within the latitude band the circle covers
    dlon = F.least(F.lit(180.0), F.lit(c) / F.cos(F.radians(F.least(F.lit(89.9), F.abs("_lat") + c)))) * 1.001
    reach = lambda place, by, step: F.explode(F.sequence(F.floor((place - by) / step), F.floor((place + by) / step)))
    tiles = points.where(F.col(value).isNotNull()).select(
        F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), F.col(value).cast("double").alias("_value")).withColumn(
        "_y", reach(F.col("_lat"), c * 1.001, height)).withColumn("_x", reach(F.col("_lon"), dlon, width))
    probes = probe.select(F.col(key).alias("_id"), F.col(lat).alias("_probe_lat"), F.col(lon).alias("_probe_lon"),
                          F.floor(F.col(lat) / height).alias("_y"), F.floor(F.col(lon) / width).alias("_x"))
    found = probes.groupBy("_y", "_x").cogroup(tiles.groupBy("_y", "_x")).applyInPandas(
        lambda a, b: _around(a, b, radius_m),
        f"_id {probe.schema[key].dataType.simpleString()}, _probe_lat double, _probe_lon double, _n bigint, _median double")
    return found.toDF(key, lat, lon, count_name, name)
