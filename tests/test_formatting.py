"""Report line formatting."""

from pyspark.sql import functions as F

from tripflow.functions.formatting import count_distance_lines, count_lines, two_decimals


def test_two_decimals_rounds_the_binary_value_half_even(spark):
    cases = [(0.0, "0.00"), (0.125, "0.12"), (0.375, "0.38"), (1.005, "1.00"), (2.665, "2.67"), (2.675, "2.67"),
             (1234567.891, "1234567.89")]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r.t for r in df.select(two_decimals("x").alias("t")).collect()]
    assert got == [t for _, t in cases]


def test_null_ids_print_as_none(spark):
    df = spark.createDataFrame([(3, None, 1), (None, None, 2)], "start_station_id bigint, end_station_id bigint, ride_count bigint")
    assert sorted(r.value for r in count_lines(df).collect()) == ["3,None,1", "None,None,2"]


def test_count_distance_lines(spark):
    df = spark.createDataFrame([(1, 2, 2, 5.2456), (1, 99, 2, 0.0)],
                               "start_station_id bigint, end_station_id bigint, ride_count bigint, total_km double")
    assert sorted(r.value for r in count_distance_lines(df).collect()) == ["1,2,2,5.25", "1,99,2,0.00"]
    assert count_distance_lines(df).select(F.length("value")).count() == 2
