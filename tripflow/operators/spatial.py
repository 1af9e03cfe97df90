"""Spatial joins between station points without comparing every pair.

Points are placed on a 3-D grid of Earth-centred coordinates (kilometres on the
WGS-84 ellipsoid). The straight-line distance between two points never exceeds
their geodesic distance, so two points within ``r`` km along the surface always
lie in the same or adjacent cells of a grid with cell size ``r``: each point
only meets the points of its 27 neighbouring cells. There is no special case
at the poles or the date line.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geodesic import WGS84_A_KM, WGS84_F, geodesic_km
from tripflow.operators.lookups import spread_for_compute
from tripflow.session import checkpoint_dir

_E2 = WGS84_F * (2 - WGS84_F)
_RAD = math.pi / 180.0

# Cell sizes in km for the nearest-neighbour search, finest first. The last is
# larger than the Earth's diameter, so every point is a candidate there.
NEAREST_LEVELS_KM = (0.5, 2.0, 8.0, 32.0, 128.0, 512.0, 2048.0, 16384.0)


def ecef_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in km of a point on the ellipsoid surface."""
    phi, lam = lat * _RAD, lon * _RAD
    n = F.lit(WGS84_A_KM) / F.sqrt(1 - _E2 * F.sin(phi) * F.sin(phi))
    return (
        n * F.cos(phi) * F.cos(lam),
        n * F.cos(phi) * F.sin(lam),
        n * (1 - _E2) * F.sin(phi),
    )


def with_cells(points: DataFrame, size_km: float) -> DataFrame:
    """Add integer cell coordinates cx, cy, cz for a grid of ``size_km``."""
    x, y, z = ecef_km(F.col("latitude"), F.col("longitude"))
    return points.select(
        "*",
        F.floor(x / size_km).alias("cx"),
        F.floor(y / size_km).alias("cy"),
        F.floor(z / size_km).alias("cz"),
    )


_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def neighbour_cells(cells: DataFrame) -> DataFrame:
    """Each row repeated for its 27 neighbouring cells (itself included) as nx, ny, nz."""
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _OFFSETS])
    return cells.select("*", F.explode(offsets).alias("_o")).select(
        *[c for c in cells.columns],
        (F.col("cx") + F.col("_o.dx")).alias("nx"),
        (F.col("cy") + F.col("_o.dy")).alias("ny"),
        (F.col("cz") + F.col("_o.dz")).alias("nz"),
    )


def candidate_pairs(probe: DataFrame, build: DataFrame, size_km: float) -> DataFrame:
    """Pairs (id, latitude, longitude) x (other_id, other_lat, other_lon) in neighbouring cells.

    Every pair of points within ``size_km`` of each other is among them.
    """
    p = neighbour_cells(with_cells(probe.select("id", "latitude", "longitude"), size_km))
    b = with_cells(build.select("id", "latitude", "longitude"), size_km).select(
        F.col("id").alias("other_id"),
        F.col("latitude").alias("other_lat"),
        F.col("longitude").alias("other_lon"),
        F.col("cx").alias("nx"),
        F.col("cy").alias("ny"),
        F.col("cz").alias("nz"),
    )
    return p.join(b, ["nx", "ny", "nz"]).select("id", "latitude", "longitude", "other_id", "other_lat", "other_lon")


def pairs_within(points: DataFrame, radius_km: float) -> DataFrame:
    """Unordered pairs of distinct ids (id_a < id_b) whose geodesic is at most ``radius_km``."""
    c = spread_for_compute(candidate_pairs(points, points, radius_km).where(F.col("id") < F.col("other_id")))
    km = geodesic_km("latitude", "longitude", "other_lat", "other_lon")
    return c.select(F.col("id").alias("id_a"), F.col("other_id").alias("id_b"), km.alias("km")).where(
        F.col("km") <= radius_km
    )


def nearest_other(points: DataFrame, levels_km: tuple[float, ...] = NEAREST_LEVELS_KM) -> DataFrame:
    """For each point, the nearest other point (ties to the smaller id) and its geodesic km.

    Points are resolved on successively coarser grids: on a grid of size s, a
    nearest candidate at most s km away is exact, since every point outside the
    27 cells is farther than s. Unresolved points move to the next level; the
    last level covers the whole Earth. Each level only compares the points still
    unresolved.
    """
    checkpoint_dir(points.sparkSession)
    remaining = points.select("id", "latitude", "longitude")
    results = []
    for i, size in enumerate(levels_km):
        cand = spread_for_compute(candidate_pairs(remaining, points, size).where(F.col("id") != F.col("other_id")))
        km = geodesic_km("latitude", "longitude", "other_lat", "other_lon")
        best = cand.groupBy("id").agg(F.min(F.struct(km.alias("km"), F.col("other_id").alias("nearest_id"))).alias("b"))
        # Each level is written to the checkpoint folder, so the next level starts
        # from stored rows instead of replanning all earlier levels.
        best = best.select("id", F.col("b.nearest_id").alias("nearest_id"), F.col("b.km").alias("km")).checkpoint()
        last = i == len(levels_km) - 1
        done = best if last else best.where(F.col("km") <= size)
        results.append(done)
        if last:
            break
        remaining = remaining.join(done.select("id"), "id", "left_anti").checkpoint()
        if remaining.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("id").alias("station_id"), "nearest_id", "km")
