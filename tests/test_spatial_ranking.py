"""Grid-based spatial joins and top-k against brute force on made-up points."""

import random

import pytest
from pyspark.sql import functions as F

from tripflow.operators.ranking import top_k_with_ties
from tripflow.operators.spatial import nearest_other, pairs_within


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(11)
    pts = [(i, 51.45 + rng.random() * 0.1, -0.2 + rng.random() * 0.2) for i in range(60)]
    # Coincident points, poles, the date line and a lone far point.
    pts += [(100, 0.0, 0.0), (101, 0.0, 0.0), (102, 89.99, 10.0), (103, 89.99, -170.0), (104, 10.0, 179.999),
            (105, 10.0, -179.999), (106, -45.0, 100.0)]
    return spark.createDataFrame(pts, "id bigint, latitude double, longitude double")


def _all_pairs(spark, points):
    from tripflow.functions.geodesic import geodesic_km

    a = points.select(F.col("id").alias("a"), F.col("latitude").alias("la"), F.col("longitude").alias("lo"))
    b = points.select(F.col("id").alias("b"), F.col("latitude").alias("lb"), F.col("longitude").alias("lob"))
    full = a.join(b, F.col("a") != F.col("b"))
    return {(r.a, r.b): r.km for r in full.select("a", "b", geodesic_km("la", "lo", "lb", "lob").alias("km")).collect()}


def test_nearest_and_within_match_brute_force(spark, points):
    d = _all_pairs(spark, points)
    ids = sorted({a for a, _ in d})
    want = {}
    for a in ids:
        best = min((km, b) for (x, b), km in d.items() if x == a)
        want[a] = (best[1], best[0])
    got = {r.station_id: (r.nearest_id, r.km) for r in nearest_other(points).collect()}
    assert got.keys() == want.keys()
    for a in ids:
        assert got[a][0] == want[a][0] and got[a][1] == pytest.approx(want[a][1])
    for radius in (0.3, 2.0):
        within = {(r.id_a, r.id_b) for r in pairs_within(points, radius).collect()}
        assert within == {(a, b) for (a, b), km in d.items() if a < b and km <= radius}


def test_top_k_with_ties(spark):
    rows = [(i, c) for i, c in enumerate([5, 9, 9, 7, 7, 7, 1, 3, 3, 2])]
    df = spark.createDataFrame(rows, "id int, n long")
    for k in (1, 2, 3, 4, 6, 20):
        got = {(r.id, r.rank) for r in top_k_with_ties(df, "n", k).collect()}
        want = set()
        for i, c in rows:
            rank = 1 + sum(1 for _, o in rows if o > c)
            if rank <= k:
                want.add((i, rank))
        assert got == want
