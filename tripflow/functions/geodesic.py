"""Shortest distance between two points on the WGS-84 ellipsoid, as a Spark Column.

The distance is Vincenty's inverse solution, iterated a fixed number of times.
It is written as one native Spark expression (a higher-order ``aggregate`` over
``sequence(1, n)``), so it runs inside the JVM on whole columns: no row goes to
Python and the plan stays small even when a filter is put on the result.

A null coordinate gives a null distance. A latitude outside [-90, 90] or a NaN
coordinate fails the job, and so does a pair of nearly antipodal points, where
the fixed iteration does not converge; returning a wrong number silently would be
worse than stopping.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in kilometres and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_B_KM = (1 - WGS84_F) * WGS84_A_KM

# Six iterations reach about 1e-11 km on lines up to several thousand km (the
# iteration converges quadratically once close); more cost time for no change.
DEFAULT_ITERATIONS = 6

# Above this length Vincenty's iteration may not have converged (antipodal case).
MAX_RELIABLE_KM = 19000.0

_RAD = math.pi / 180.0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda-bound variable).

    Without the binding, every reference to a shared subexpression would be
    copied into the plan, which grows exponentially with nesting.
    """
    return F.transform(F.array(value), body)[0]


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, or 0 where den is 0 (identical points, lines on the equator)."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def _vincenty(g: Column, iterations: int) -> Column:
    """Distance in km from the bound struct g of L, sin/cos U1 and sin/cos U2."""
    f = WGS84_F
    zero = F.lit(0.0).cast("double")
    init = F.struct(
        g["L"].alias("lam"),
        zero.alias("sin_s"),
        zero.alias("cos_s"),
        zero.alias("sigma"),
        zero.alias("cos2_a"),
        zero.alias("cos_2sm"),
    )

    def step(acc: Column, _i: Column) -> Column:
        def body(t: Column) -> Column:
            sin_s, cos_s = t["sin_s"], t["cos_s"]
            sin_a0 = _safe_div(g["cu1"] * g["cu2"] * t["sin_lam"], sin_s)

            def with_alpha(sin_a: Column) -> Column:
                cos2_a = 1 - sin_a * sin_a

                def with_terms(u: Column) -> Column:
                    c, cos_2sm, sigma = u["c"], u["cos_2sm"], u["sigma"]
                    lam = g["L"] + (1 - c) * f * sin_a * (
                        sigma + c * sin_s * (cos_2sm + c * cos_s * (-1 + 2 * cos_2sm * cos_2sm))
                    )
                    return F.struct(
                        lam.alias("lam"),
                        sin_s.alias("sin_s"),
                        cos_s.alias("cos_s"),
                        sigma.alias("sigma"),
                        u["cos2_a"].alias("cos2_a"),
                        cos_2sm.alias("cos_2sm"),
                    )

                terms = F.struct(
                    (f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))).alias("c"),
                    (cos_s - _safe_div(2 * g["su1"] * g["su2"], cos2_a)).alias("cos_2sm"),
                    F.atan2(sin_s, cos_s).alias("sigma"),
                    cos2_a.alias("cos2_a"),
                )
                return _let(terms, with_terms)

            return _let(sin_a0, with_alpha)

        lam = acc["lam"]
        trig = F.struct(
            F.sin(lam).alias("sin_lam"),
            F.cos(lam).alias("cos_lam"),
        )

        def with_sigma(t: Column) -> Column:
            sin_s = F.hypot(
                g["cu2"] * t["sin_lam"],
                g["cu1"] * g["su2"] - g["su1"] * g["cu2"] * t["cos_lam"],
            )
            cos_s = g["su1"] * g["su2"] + g["cu1"] * g["cu2"] * t["cos_lam"]
            return _let(
                F.struct(
                    sin_s.alias("sin_s"),
                    cos_s.alias("cos_s"),
                    t["sin_lam"].alias("sin_lam"),
                    t["cos_lam"].alias("cos_lam"),
                ),
                body,
            )

        return _let(trig, with_sigma)

    def finish(s: Column) -> Column:
        a2, b2 = WGS84_A_KM**2, WGS84_B_KM**2

        def with_u2(u2: Column) -> Column:
            big_a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
            big_b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))

            def with_b(bb: Column) -> Column:
                c2 = s["cos_2sm"]
                delta = bb * s["sin_s"] * (
                    c2
                    + bb
                    / 4
                    * (
                        s["cos_s"] * (-1 + 2 * c2 * c2)
                        - bb / 6 * c2 * (-3 + 4 * s["sin_s"] * s["sin_s"]) * (-3 + 4 * c2 * c2)
                    )
                )
                return WGS84_B_KM * big_a * (s["sigma"] - delta)

            return _let(big_b, with_b)

        return _let(s["cos2_a"] * (a2 - b2) / b2, with_u2)

    return F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), init, step, finish)


def geodesic_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    iterations: int = DEFAULT_ITERATIONS,
) -> Column:
    """Geodesic distance in kilometres between (lat1, lon1) and (lat2, lon2), in degrees.

    Null if any coordinate is null; raises if a latitude is outside [-90, 90],
    a coordinate is NaN, or the points are nearly antipodal.
    """
    if all(isinstance(c, str) for c in (lat1, lon1, lat2, lon2)):
        return _geodesic_by_name(lat1, lon1, lat2, lon2, iterations)
    return _geodesic(lat1, lon1, lat2, lon2, iterations)


@functools.lru_cache(maxsize=64)
def _geodesic_by_name(lat1: str, lon1: str, lat2: str, lon2: str, iterations: int) -> Column:
    # Building the expression takes many calls into the JVM; an expression over
    # named columns is the same every time, so it is built once and reused.
    return _geodesic(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2), iterations)


def _geodesic(lat1: Column, lon1: Column, lat2: Column, lon2: Column, iterations: int) -> Column:
    one_minus_f = 1 - WGS84_F
    coords = F.struct(
        lat1.cast("double").alias("p1"),
        lon1.cast("double").alias("l1"),
        lat2.cast("double").alias("p2"),
        lon2.cast("double").alias("l2"),
    )

    def reduced(c: Column) -> Column:
        u1 = F.atan(one_minus_f * F.tan(c["p1"] * _RAD))
        u2 = F.atan(one_minus_f * F.tan(c["p2"] * _RAD))
        g = F.struct(
            ((c["l2"] - c["l1"]) * _RAD).alias("L"),
            F.sin(u1).alias("su1"),
            F.cos(u1).alias("cu1"),
            F.sin(u2).alias("su2"),
            F.cos(u2).alias("cu2"),
        )
        km = _let(g, lambda gg: _vincenty(gg, iterations))
        bad = (
            (F.abs(c["p1"]) > 90)
            | (F.abs(c["p2"]) > 90)
            | F.isnan(c["l1"])
            | F.isnan(c["l2"])
            | F.isnan(c["p1"])
            | F.isnan(c["p2"])
        )
        checked = _let(
            km,
            lambda d: F.when(
                d > MAX_RELIABLE_KM,
                F.raise_error(F.lit("geodesic_km: nearly antipodal points, the distance did not converge")),
            ).otherwise(d),
        )
        return F.when(
            bad,
            F.raise_error(F.lit("geodesic_km: latitude outside [-90, 90] or NaN coordinate")),
        ).otherwise(checked)

    return _let(coords, reduced)


def with_geodesic_km(
    df: DataFrame,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    out: str = "km",
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """``df`` with a column ``out``: the geodesic km between two points given as columns.

    The same computation as ``geodesic_km``, written as one plain projection per
    step of the iteration instead of a higher-order function, so every step runs
    in Spark's generated code. Spark keeps the projections apart because each
    step's values are used several times by the next. The result comes out of a
    generator (``inline``), which stops filters on it from being pushed back into
    the steps and copying the whole chain into the predicate. Same null and
    error behaviour as ``geodesic_km``.
    """
    f = WGS84_F
    names = list(df.columns)
    p1, l1, p2, l2 = (F.col(c).cast("double") for c in (lat1, lon1, lat2, lon2))
    bad = (F.abs(p1) > 90) | (F.abs(p2) > 90) | F.isnan(p1) | F.isnan(p2) | F.isnan(l1) | F.isnan(l2)
    err = F.raise_error(F.lit("geodesic_km: latitude outside [-90, 90] or NaN coordinate"))
    d = df.select(*names, F.when(bad, err).otherwise(p1).alias("_p1"), p2.alias("_p2"), ((l2 - l1) * _RAD).alias("_L"))
    u1 = F.atan((1 - f) * F.tan(F.col("_p1") * _RAD))
    u2 = F.atan((1 - f) * F.tan(F.col("_p2") * _RAD))
    d = d.select(*names, "_L", u1.alias("_u1"), u2.alias("_u2"))
    d = d.select(
        *names, "_L", F.sin("_u1").alias("_su1"), F.cos("_u1").alias("_cu1"), F.sin("_u2").alias("_su2"),
        F.cos("_u2").alias("_cu2"), F.col("_L").alias("_lam"),
    )
    base = [*names, "_L", "_su1", "_cu1", "_su2", "_cu2"]
    lng, su1, cu1, su2, cu2 = (F.col(c) for c in ("_L", "_su1", "_cu1", "_su2", "_cu2"))
    for _ in range(iterations):
        d = d.select(*base, F.sin("_lam").alias("_sl"), F.cos("_lam").alias("_cl"))
        sl, cl = F.col("_sl"), F.col("_cl")
        d = d.select(
            *base, F.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl).alias("_ss"),
            (su1 * su2 + cu1 * cu2 * cl).alias("_cs"), "_sl",
        )
        ss, cs = F.col("_ss"), F.col("_cs")
        d = d.select(*base, "_ss", "_cs", _safe_div(cu1 * cu2 * F.col("_sl"), ss).alias("_sa"))
        sa = F.col("_sa")
        d = d.select(*base, "_ss", "_cs", "_sa", (1 - sa * sa).alias("_ca"), F.atan2(ss, cs).alias("_sg"))
        ca, sg = F.col("_ca"), F.col("_sg")
        d = d.select(
            *base, "_ss", "_cs", "_sa", "_ca", "_sg", (cs - _safe_div(2 * su1 * su2, ca)).alias("_cm"),
            (f / 16 * ca * (4 + f * (4 - 3 * ca))).alias("_C"),
        )
        cm, c = F.col("_cm"), F.col("_C")
        lam = lng + (1 - c) * f * sa * (sg + c * ss * (cm + c * cs * (-1 + 2 * cm * cm)))
        d = d.select(*base, "_ss", "_cs", "_ca", "_sg", "_cm", lam.alias("_lam"))
    a2, b2 = WGS84_A_KM**2, WGS84_B_KM**2
    d = d.select(*names, "_ss", "_cs", "_sg", "_cm", (F.col("_ca") * (a2 - b2) / b2).alias("_u2"))
    u = F.col("_u2")
    d = d.select(
        *names, "_ss", "_cs", "_sg", "_cm",
        (1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))).alias("_A"),
        (u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))).alias("_B"),
    )
    bb, c2, ss, cs = F.col("_B"), F.col("_cm"), F.col("_ss"), F.col("_cs")
    delta = bb * ss * (c2 + bb / 4 * (cs * (-1 + 2 * c2 * c2) - bb / 6 * c2 * (-3 + 4 * ss * ss) * (-3 + 4 * c2 * c2)))
    d = d.select(*names, (WGS84_B_KM * F.col("_A") * (F.col("_sg") - delta)).alias("_km"))
    km = F.when(
        F.col("_km") > MAX_RELIABLE_KM,
        F.raise_error(F.lit("geodesic_km: nearly antipodal points, the distance did not converge")),
    ).otherwise(F.col("_km"))
    return d.select(*names, F.inline(F.array(F.struct(km.alias(out)))))
