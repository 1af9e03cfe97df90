"""Jobs that must finish their work: whole plans, whole components, whole fields and whole tables."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tripflow.operators.components import connected_components
from tripflow.operators.lookups import rows_up_to
from tripflow.plans import graph, pair_reports, quality
from tripflow.plans.rebalancing import rebalancing_plan
from tripflow.plans.ride_stats import station_daily_flows
from tripflow.streaming import jobs

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(900, 901), (7, 7), (None, 3)], "a long, b long")))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 300), (900, 2)}
    assert connected_components(chain.limit(0)).count() == 0


def test_pagerank_raises_if_it_does_not_settle(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2), (3, 2, 1)], "src long, dst long, w long")
    with pytest.raises(RuntimeError):
        graph.pagerank(spark.range(1, 4), edges, max_iter=2)


def test_a_day_moves_all_that_can_be_moved(spark):
    plan = {r.day: r.n for r in rebalancing_plan(spark, FOLDER).groupBy("day").agg(F.sum("bikes").alias("n")).collect()}
    known = pair_reports.station_points(spark, FOLDER).select(F.col("id").alias("station_id"))
    net = station_daily_flows(spark, FOLDER).join(known, "station_id")
    sums = net.groupBy("day").agg(F.sum(F.greatest("net", F.lit(0))).alias("up"), F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("down"))
    assert plan == {r.day: min(r.up, r.down) for r in sums.collect() if min(r.up, r.down)}


def test_streams_read_tables_of_many_files(spark, tmp_path):
    spark.read.parquet(f"{FOLDER}/hires.parquet").repartition(4).write.parquet(f"{tmp_path}/hires.parquet")
    for job in (jobs.stream_pair_counts, jobs.stream_hourly_departures):
        assert sorted(map(tuple, job(spark, str(tmp_path)).collect())) == sorted(map(tuple, job(spark, FOLDER).collect()))


def test_sizes_are_measured_anew(spark, tmp_path):
    path = f"{tmp_path}/table"
    spark.range(10).write.parquet(path)
    assert rows_up_to(spark.read.parquet(path), 100) == 10
    spark.range(50).write.mode("overwrite").parquet(path)
    assert rows_up_to(spark.read.parquet(path), 100) == 50


def test_quality_report_compares_a_bounded_number_of_rentals_at_once(spark, monkeypatch, capsys):
    whole = sorted(map(tuple, quality.hires_quality_report(spark, FOLDER).collect()))
    monkeypatch.setattr(quality, "ROWS_TOGETHER", 30)
    parts = quality.hires_quality_report(spark, FOLDER)
    assert sorted(map(tuple, parts.collect())) == whole
    parts.explain()
    n = spark.read.parquet(f"{FOLDER}/hires.parquet").count() // 30
    assert re.search(rf"hashpartitioning\(rental_id#\d+L?, {n}\)", capsys.readouterr().out)
