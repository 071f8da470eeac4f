"""Largest great-circle distance between the points of a group.

Comparing every pair of points would grow with the square of a group's
size.  Instead the points are projected gnomonically around the group's
mean direction, where great circles become straight lines, so the farthest
pair lies among the vertices of the planar convex hull.  Hulls merge: the
hull of a union is the hull of the parts' hulls.  So a group is first cut
into sub-groups (by a hash of the point) whose hulls are computed in
parallel, and only their vertices meet in the group's final step; no task
ever holds more than one sub-group's points or one group's hull vertices.

A farthest point is sure to be a vertex only where no two points lie over 90
degrees apart.  The extents in latitude and longitude tell; a group spread
wider has its points compared block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotally.functions.geo import EARTH_RADIUS_M

POINT_SCHEMA = "station_no bigint, latitude double, longitude double, cx double, cy double, cz double"
SPREAD_SCHEMA = "station_no bigint, max_m double"


def _unit_vectors(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    p, q = np.radians(lat), np.radians(lng)
    return np.stack([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)], axis=1)


def _hull_indices(xy: np.ndarray) -> np.ndarray:
    """Vertices of the convex hull (monotone chain); all points when fewer than 3."""
    n = len(xy)
    if n < 3:
        return np.arange(n)
    order = np.lexsort((xy[:, 1], xy[:, 0]))

    def cross(o, a, b):
        return (xy[a, 0] - xy[o, 0]) * (xy[b, 1] - xy[o, 1]) - (xy[a, 1] - xy[o, 1]) * (xy[b, 0] - xy[o, 0])

    lower, upper = [], []
    for i in order:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], i) <= 0:
            lower.pop()
        lower.append(i)
    for i in order[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], i) <= 0:
            upper.pop()
        upper.append(i)
    hull = np.array(lower[:-1] + upper[:-1], dtype=int)
    return hull if len(hull) else np.arange(min(n, 1))


def _projection(v: np.ndarray, centre: np.ndarray) -> np.ndarray | None:
    """Gnomonic coordinates around ``centre``; None when a point is 90 degrees or more away."""
    norm = np.linalg.norm(centre)
    if norm == 0:
        return None
    c = centre / norm
    scale = v @ c
    if float(scale.min()) <= 1e-9:
        return None
    helper = np.array([0.0, 0.0, 1.0]) if abs(c[2]) < 0.9 else np.array([1.0, 0.0, 0.0])
    e1 = np.cross(helper, c)
    e1 /= np.linalg.norm(e1)
    e2 = np.cross(c, e1)
    return np.stack([(v @ e1) / scale, (v @ e2) / scale], axis=1)


def _haversine_max(lat: np.ndarray, lng: np.ndarray, block: int = 1024) -> float:
    """Largest haversine distance among the points, compared block by block."""
    p, q = np.radians(lat), np.radians(lng)
    best = 0.0
    for s in range(0, len(p), block):
        dphi = p[s:s + block, None] - p[None, :]
        dlmb = q[s:s + block, None] - q[None, :]
        a = np.sin(dphi / 2) ** 2 + np.cos(p[s:s + block, None]) * np.cos(p[None, :]) * np.sin(dlmb / 2) ** 2
        best = max(best, float((2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(a)))).max()))
    return best


def hull_points(pdf: pd.DataFrame) -> pd.DataFrame:
    """The points of one sub-group that lie on its convex hull (all of them when
    the projection does not apply)."""
    if len(pdf) < 3:
        return pdf[["station_no", "latitude", "longitude", "cx", "cy", "cz"]]
    lat = pdf["latitude"].to_numpy(float)
    lng = pdf["longitude"].to_numpy(float)
    centre = pdf[["cx", "cy", "cz"]].iloc[0].to_numpy(float)
    xy = _projection(_unit_vectors(lat, lng), centre)
    if xy is None:
        return pdf[["station_no", "latitude", "longitude", "cx", "cy", "cz"]]
    keep = _hull_indices(xy)
    return pdf.iloc[keep][["station_no", "latitude", "longitude", "cx", "cy", "cz"]]


def group_max_distance(pdf: pd.DataFrame) -> pd.DataFrame:
    """The largest distance among one group's (hull) points."""
    key = pdf["station_no"].iloc[0]
    if len(pdf) < 2:
        return pd.DataFrame({"station_no": [key], "max_m": [0.0]})
    reduced = hull_points(pdf)
    lat = reduced["latitude"].to_numpy(float)
    lng = reduced["longitude"].to_numpy(float)
    return pd.DataFrame({"station_no": [key], "max_m": [_haversine_max(lat, lng)]})


def max_distance_m(lat: np.ndarray, lng: np.ndarray) -> float:
    """Largest haversine distance in metres between any two of the points."""
    if len(lat) < 2:
        return 0.0
    v = _unit_vectors(lat, lng)
    xy = _projection(v, v.sum(axis=0)) if np.ptp(lat) + np.ptp(lng) <= 90 else None
    if xy is None:
        return _haversine_max(lat, lng)
    keep = _hull_indices(xy)
    return _haversine_max(lat[keep], lng[keep])


def point_spread(points: DataFrame, sub_groups: int = 64) -> DataFrame:
    """Per station: the largest distance in metres among its distinct points.

    ``points`` holds distinct (station_no, latitude, longitude) rows.
    """
    lat, lng = F.radians("latitude"), F.radians("longitude")
    xyz = points.select(
        "station_no", "latitude", "longitude",
        (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z"),
    )
    extent = sum(F.max(c) - F.min(c) for c in ("latitude", "longitude"))
    # A centre of zeros has no projection.
    centres = xyz.groupBy("station_no").agg(*(
        F.when(extent <= 90, F.sum(c)).otherwise(0.0).alias(f"c{c}") for c in "xyz"))
    located = xyz.join(centres, "station_no").withColumn(
        "_sub", F.pmod(F.xxhash64("latitude", "longitude"), F.lit(sub_groups))
    )
    hulls = located.groupBy("station_no", "_sub").applyInPandas(hull_points, POINT_SCHEMA)
    return hulls.groupBy("station_no").applyInPandas(group_max_distance, SPREAD_SCHEMA)
