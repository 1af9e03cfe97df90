"""The WGS-84 geodesic and the station lookup as DuckDB SQL, for cross-checking.

These texts state what the Spark jobs compute in an independent engine; tests
run them over the same Parquet tables and compare. ``GEODESIC_CTES`` expects a
relation ``legs`` with columns lat1, lon1, lat2, lon2 (degrees) and defines
``legs_km`` with all of its columns plus ``km``: Vincenty's inverse formula on
a = 6378.137 km, f = 1/298.257223563, iterated ten times, one materialized
step per iteration so that the expression does not grow with the iterations.
"""

from __future__ import annotations

ITERATIONS = 10

# Smallest (latitude, longitude) per non-null station id.
STATION_POINTS_SQL = """
SELECT id, min_by(latitude, (latitude, longitude)) AS latitude,
       min_by(longitude, (latitude, longitude)) AS longitude
FROM stations WHERE id IS NOT NULL GROUP BY id
"""


def _geodesic_ctes(iterations: int) -> str:
    f = "(1.0 / 298.257223563)"
    parts = [
        f"""geo_0 AS MATERIALIZED (
  SELECT *, radians(lon2 - lon1) AS geo_l,
         sin(atan((1 - {f}) * tan(radians(lat1)))) AS su1, cos(atan((1 - {f}) * tan(radians(lat1)))) AS cu1,
         sin(atan((1 - {f}) * tan(radians(lat2)))) AS su2, cos(atan((1 - {f}) * tan(radians(lat2)))) AS cu2,
         radians(lon2 - lon1) AS lam_0, 0.0::DOUBLE AS ss_0, 0.0::DOUBLE AS cs_0, 0.0::DOUBLE AS sg_0,
         0.0::DOUBLE AS ca_0, 0.0::DOUBLE AS cm_0
  FROM legs)"""
    ]
    for k in range(1, iterations + 1):
        p = k - 1
        extra = f", sa_{p}, cc_{p}" if p else ""
        parts.append(
            f"""geo_{k} AS MATERIALIZED (
  SELECT * EXCLUDE (lam_{p}, ss_{p}, cs_{p}, sg_{p}, ca_{p}, cm_{p}{extra}),
         sqrt(pow(cu2 * sin(lam_{p}), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam_{p}), 2)) AS ss_{k},
         su1 * su2 + cu1 * cu2 * cos(lam_{p}) AS cs_{k},
         atan2(ss_{k}, cs_{k}) AS sg_{k},
         coalesce(cu1 * cu2 * sin(lam_{p}) / nullif(ss_{k}, 0), 0) AS sa_{k},
         1 - sa_{k} * sa_{k} AS ca_{k},
         cs_{k} - coalesce(2 * su1 * su2 / nullif(ca_{k}, 0), 0) AS cm_{k},
         {f} / 16 * ca_{k} * (4 + {f} * (4 - 3 * ca_{k})) AS cc_{k},
         geo_l + (1 - cc_{k}) * {f} * sa_{k} * (sg_{k} + cc_{k} * ss_{k} * (cm_{k} + cc_{k} * cs_{k} * (-1 + 2 * cm_{k} * cm_{k}))) AS lam_{k}
  FROM geo_{p})"""
        )
    n = iterations
    b = "(6378.137 * (1 - (1.0 / 298.257223563)))"
    a2b2 = f"((6378.137 * 6378.137 - {b} * {b}) / ({b} * {b}))"
    parts.append(
        f"""geo_u AS MATERIALIZED (
  SELECT *, ca_{n} * {a2b2} AS u2 FROM geo_{n}),
geo_ab AS MATERIALIZED (
  SELECT *, 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) AS big_a,
         u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) AS big_b FROM geo_u),
legs_km AS (
  SELECT * EXCLUDE (geo_l, su1, cu1, su2, cu2, u2, big_a, big_b,
                    lam_{n}, ss_{n}, cs_{n}, sg_{n}, ca_{n}, cm_{n}, sa_{n}, cc_{n}),
         {b} * big_a * (sg_{n} - big_b * ss_{n} * (cm_{n} + big_b / 4 * (cs_{n} * (-1 + 2 * cm_{n} * cm_{n})
           - big_b / 6 * cm_{n} * (-3 + 4 * ss_{n} * ss_{n}) * (-3 + 4 * cm_{n} * cm_{n})))) AS km
  FROM geo_ab)"""
    )
    return ",\n".join(parts)


# CTE chain computing km for every row of ``legs``; see the module docstring.
GEODESIC_CTES = _geodesic_ctes(ITERATIONS)
