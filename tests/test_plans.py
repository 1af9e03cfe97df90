"""Physical plans of the flagship: pruned scans, pushed filters, broadcast lookups, no Python."""

from compare import data_dir
from tripflow.plans import pair_reports


def _plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark):
    plan = _plan(pair_reports.pair_totals(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "IsNotNull(start_station_id)" in plan and "IsNotNull(end_station_id)" in plan
    assert "ReadSchema: struct<end_station_id:bigint,start_station_id:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trip_scan_reads_two_columns(spark):
    plan = _plan(pair_reports.ride_counts_all(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<end_station_id:bigint,start_station_id:bigint>" in plan
    assert "HashAggregate" in plan and "partial_count" in plan
