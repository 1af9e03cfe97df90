"""Estimates and models checked against exact values, held-out data and reruns."""

import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duckdb_frame
from tripflow.plans import approx, graph, incremental, pair_reports


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_distinct_bikes_within_error(spark, folder):
    exact = {(r[0], r[1]): r[2] for r in duckdb_frame(folder, approx.APPROX_DISTINCT_BIKES_EXACT_SQL).itertuples(index=False)}
    got = {(r.station_id, r.month): r.bikes for r in approx.approx_distinct_bikes(spark, folder).collect()}
    assert len(got) == len(exact)
    ok = 0
    for (s, m), n in exact.items():
        e = got[(s, m.date() if hasattr(m, "date") else m)]
        ok += abs(e - n) <= (2 if n <= 100 else 0.05 * n)
    assert ok >= 0.95 * len(exact)


def test_duration_quantiles_rank_error(spark, folder):
    rows = approx.approx_duration_quantiles(spark, folder).collect()
    from tripflow.plans.ride_stats import current_rentals

    d = current_rentals(spark, folder).where(F.col("start_station_id").isNotNull() & F.col("duration").between(1, 86400))
    by_station = {}
    for r in d.select("start_station_id", "duration").collect():
        by_station.setdefault(r[0], []).append(r[1])
    for r in rows:
        vals = sorted(by_station[r.station_id])
        assert r.rides == len(vals)
        for q, est in ((0.5, r.p50_s), (0.9, r.p90_s)):
            target = math.ceil(q * len(vals))
            lo = sum(1 for v in vals if v < est) + 1
            hi = sum(1 for v in vals if v <= est)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_sample_is_reproducible_and_covers_every_station(spark, folder):
    a = {r.rental_id for r in approx.stratified_ride_sample(spark, folder).collect()}
    b = {r.rental_id for r in approx.stratified_ride_sample(spark, folder).collect()}
    assert a == b
    stations = pair_reports.ride_counts_all(spark, folder)
    from tripflow.plans.ride_stats import current_rentals

    groups = current_rentals(spark, folder).select("start_station_id").distinct().count()
    sampled = approx.stratified_ride_sample(spark, folder).select("start_station_id").distinct().count()
    assert sampled == groups
    assert stations.count() > 0


def test_pagerank_is_a_distribution_and_a_fixed_point(spark, folder):
    ranks = {r.station_id: r.rank for r in graph.station_pagerank(spark, folder).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)
    nodes, edges = graph.ride_graph(spark, folder)
    e = [(r.src, r.dst, r.w) for r in edges.collect()]
    out = {}
    for s, _, w in e:
        out[s] = out.get(s, 0) + w
    n = len(ranks)
    dangling = sum(v for k, v in ranks.items() if k not in out)
    nxt = {k: 0.15 / n + 0.85 * dangling / n for k in ranks}
    for s, d, w in e:
        nxt[d] += 0.85 * ranks[s] * w / out[s]
    for k in ranks:
        assert nxt[k] == pytest.approx(ranks[k], rel=1e-6)


def test_incremental_counts_survive_a_restart(spark, folder):
    import tempfile

    root = tempfile.mkdtemp(prefix="tripflow-incr-")
    state = incremental.run_incremental_pair_counts(spark, folder, root, days_per_batch=200, max_batches=2)
    assert state is not None
    final = incremental.run_incremental_pair_counts(spark, folder, root, days_per_batch=200)
    again = incremental.run_incremental_pair_counts(spark, folder, root, days_per_batch=200)
    assert again == final
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.parquet(final["snapshot"]).collect()}
    want = duckdb_frame(folder, incremental.INCREMENTAL_PAIR_COUNTS_SQL)
    assert len(got) == len(want)
    for r in want.itertuples(index=False):
        assert got[(r[0], r[1])][0] == r[2]
