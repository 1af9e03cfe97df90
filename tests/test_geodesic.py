"""The ellipsoidal distance against published and independently computed vectors."""

import pytest
from pyspark.sql import functions as F

from tripflow.functions.geodesic import geodesic_km

# (lat1, lon1, lat2, lon2, km): WGS-84 geodesics, including Karney (2013)'s short line.
VECTORS = [
    (51.5, -0.1, 51.52, -0.12, 2.622839878),
    (51.5, -0.1, 51.49, -0.11, 1.311538215),
    (51.52, -0.12, 51.49, -0.11, 3.409191552),
    (52.52, 13.405, 51.5074, 0.1278, 917.180630277),
    (0.0, 0.0, 51.5, -0.1, 5707.720023541),
    (51.5, -0.1, 51.5, -0.1, 0.0),
    (0.0, 0.0, 0.0, 1.0, 111.319490793),
    (0.0, 0.0, 90.0, 0.0, 10001.965729313),
    (10.0, 179.5, 10.0, -179.5, 109.639322105),
    (-30.12345, 0.0, -30.12344, 0.00005, 0.004944208),
]

SCHEMA = "a double, b double, c double, d double"


def test_vectors(spark):
    df = spark.createDataFrame([v[:4] for v in VECTORS], SCHEMA)
    got = [r.km for r in df.select(geodesic_km("a", "b", "c", "d").alias("km")).collect()]
    for want, km in zip([v[4] for v in VECTORS], got):
        assert km == pytest.approx(want, abs=1e-6)


def test_symmetric(spark):
    df = spark.createDataFrame([v[:4] for v in VECTORS], SCHEMA)
    rows = df.select(geodesic_km("a", "b", "c", "d").alias("x"), geodesic_km("c", "d", "a", "b").alias("y")).collect()
    for r in rows:
        assert r.x == pytest.approx(r.y, abs=1e-9)


def test_null_gives_null(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], SCHEMA)
    assert df.select(geodesic_km("a", "b", "c", "d").alias("km")).first().km is None


@pytest.mark.parametrize("row", [(91.0, 0.0, 0.0, 0.0), (float("nan"), 0.0, 0.0, 0.0), (-30.0, 0.0, 29.9, 179.8)])
def test_raises_on_bad_or_antipodal(spark, row):
    df = spark.createDataFrame([row], SCHEMA)
    with pytest.raises(Exception):
        df.select(geodesic_km("a", "b", "c", "d")).collect()


def test_plan_stays_small_with_a_filter(spark):
    df = spark.createDataFrame([v[:4] for v in VECTORS], SCHEMA)
    filtered = df.where(geodesic_km("a", "b", "c", "d") > 5).select(F.lit(1))
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 100_000
    assert filtered.count() == 5


def test_projection_form_matches_the_column(spark):
    from tripflow.functions.geodesic import with_geodesic_km

    df = spark.createDataFrame([v[:4] for v in VECTORS] + [(None, 0.0, 1.0, 1.0)], SCHEMA)
    got = {r.a: r.km for r in with_geodesic_km(df, "a", "b", "c", "d").collect()}
    want = {r.a: r.km for r in df.select("a", geodesic_km("a", "b", "c", "d").alias("km")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert (got[k] is None and want[k] is None) or got[k] == pytest.approx(want[k], abs=1e-12)
    filtered = with_geodesic_km(df, "a", "b", "c", "d").where(F.col("km") > 5)
    assert filtered.count() == 5
    assert len(filtered._jdf.queryExecution().optimizedPlan().toString()) < 200_000
    for row in [(91.0, 0.0, 0.0, 0.0), (-30.0, 0.0, 29.9, 179.8)]:
        with pytest.raises(Exception):
            with_geodesic_km(spark.createDataFrame([row], SCHEMA), "a", "b", "c", "d").collect()
