"""Writes that must be safe to repeat: ingestion reruns, snapshot publishing, stream restarts."""

import os
import tempfile

import pytest

from compare import data_dir
from tripflow.plans import pair_reports
from tripflow.sinks.published import publish, published
from tripflow.sources import tables
from tripflow.streaming import jobs as streaming


def test_versions_follow_each_other(spark):
    root = tempfile.mkdtemp(prefix="tripflow-versions-")
    assert published(spark, root) is None and published(spark, f"{root}/none") is None
    for k in range(11):
        publish(spark, root, {"k": k})
        assert published(spark, root) == {"k": k}


def test_reports_of_supplied_rows_can_run_again_after_a_failure(spark):
    trips = spark.createDataFrame([(1, 2), (1, 2), (2, 9), (None, 1)], "start_station_id long, end_station_id long")
    good = spark.createDataFrame([(1, 51.5, -0.1), (2, 51.5, -0.1)], "id long, latitude double, longitude double")
    bad = spark.createDataFrame([(1, 51.5, -0.1), (2, 151.5, -0.1)], good.schema)
    out = tempfile.mkdtemp(prefix="tripflow-reports-")
    with pytest.raises(Exception, match="(?i)latitude|coordinate"):
        pair_reports.write_reports_of(trips, bad, out)
    paths = pair_reports.write_reports_of(trips, good, out)
    lines = [sorted(open(path).read().split()) for path in paths]
    assert lines == [["1,2,2", "2,9,1"], ["1,2,2,0.00", "2,9,1,0.00"]]


def test_stream_restart_does_not_double_count(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="tripflow-stream-")
    out, state = os.path.join(root, "out"), os.path.join(root, "state")
    cols = ["start_station_id", "end_station_id"]
    streaming.run_pair_counts(streaming._stream(spark, folder, "hires", cols), out, state)
    first = {(r[0], r[1]): r[2] for r in spark.read.parquet(out).collect()}
    streaming.run_pair_counts(streaming._stream(spark, folder, "hires", cols), out, state)
    again = {(r[0], r[1]): r[2] for r in spark.read.parquet(out).collect()}
    assert again == first
    batch = {(r[0], r[1]): r[2] for r in pair_reports.ride_counts(spark, folder).collect()}
    assert first == batch
    assert tables.load_trips(spark, folder).count() >= sum(first.values())


def test_current_rentals_table_round_trip(spark):
    from tripflow.plans import ride_stats

    folder = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="tripflow-current-"), "rentals")
    ride_stats.write_current_rentals(spark, folder, out)
    stored = spark.read.parquet(out)
    assert any(name.startswith("start_month=") for name in os.listdir(out))
    want = ride_stats.current_rentals(spark, folder)
    assert stored.count() == want.count() == want.select("rental_id").distinct().count()
    assert stored.select("rental_id").subtract(want.select("rental_id")).count() == 0
