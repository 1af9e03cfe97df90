"""The six report variants on small rides built here, with expected lines worked out by hand."""

import pytest

from tripflow.functions.formatting import count_distance_lines, count_lines, distance_lines
from tripflow.operators import pairs
from tripflow.sources.stations import station_points
from tripflow.sources.tables import stations_from_rows, trips_from_rows

STATIONS = [(1, 51.5, -0.1), (2, 51.52, -0.12), (3, 51.49, -0.11)]
A = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 1)]
B = A + [(3, None)]
# Edge rides: a round trip, an unknown station 99, null ids, and station 0 at (0, 0).
C = [(1, 1), (1, 99), (1, 99), (99, 1), (None, 2), (None, None), (0, 1)]
C_STATIONS = STATIONS + [(0, 0.0, 0.0)]


def lines(df):
    return sorted(r.value for r in df.collect())


@pytest.fixture
def st(spark):
    return stations_from_rows(spark, STATIONS)


def test_counts_all_keep_null_keys(spark):
    got = lines(count_lines(pairs.ride_counts(trips_from_rows(spark, B), keep_null_ids=True)))
    assert got == sorted(["1,2,2", "1,3,1", "2,3,1", "3,1,2", "3,None,1"])


def test_counts_drop_nulls(spark):
    assert lines(count_lines(pairs.ride_counts(trips_from_rows(spark, B)))) == sorted(["1,2,2", "1,3,1", "2,3,1", "3,1,2"])


def test_pair_distance(spark, st):
    got = lines(distance_lines(pairs.pair_distance(trips_from_rows(spark, B), st)))
    assert got == sorted(["1,2,5.25", "1,3,1.31", "2,3,3.41", "3,1,2.62"])


@pytest.mark.parametrize("per_trip", [False, True])
def test_pair_totals(spark, st, per_trip):
    got = lines(count_distance_lines(pairs.pair_totals(trips_from_rows(spark, B), st, per_trip=per_trip)))
    assert got == sorted(["1,2,2,5.25", "1,3,1,1.31", "2,3,1,3.41", "3,1,2,2.62"])


def test_edge_rows(spark):
    st = stations_from_rows(spark, C_STATIONS)
    trips = trips_from_rows(spark, C)
    assert lines(count_lines(pairs.ride_counts(trips, keep_null_ids=True))) == sorted(
        ["0,1,1", "1,1,1", "1,99,2", "99,1,1", "None,2,1", "None,None,1"]
    )
    assert lines(distance_lines(pairs.pair_distance(trips, st))) == sorted(["0,1,5707.72", "1,1,0.00"])
    zero = sorted(["0,1,1,5707.72", "1,1,1,0.00", "1,99,2,0.00", "99,1,1,0.00"])
    assert lines(count_distance_lines(pairs.pair_totals(trips, st))) == zero
    assert lines(count_distance_lines(pairs.pair_totals(trips, st, per_trip=True))) == zero
    assert lines(count_distance_lines(pairs.pair_totals(trips, st, on_unknown="drop"))) == sorted(
        ["0,1,1,5707.72", "1,1,1,0.00"]
    )


def test_no_stations(spark):
    st = stations_from_rows(spark, [])
    trips = trips_from_rows(spark, A)
    assert pairs.pair_distance(trips, st).count() == 0
    assert {r.total_km for r in pairs.pair_totals(trips, st).collect()} == {0.0}


def test_no_trips(spark, st):
    assert pairs.pair_totals(trips_from_rows(spark, []), st).count() == 0


def test_duplicate_and_null_station_ids_change_nothing(spark):
    st = stations_from_rows(spark, STATIONS + [(1, 51.6, -0.1), (None, 51.5, -0.1)])
    got = lines(count_distance_lines(pairs.pair_totals(trips_from_rows(spark, A), st)))
    assert got == sorted(["1,2,2,5.25", "1,3,1,1.31", "2,3,1,3.41", "3,1,2,2.62"])
    assert station_points(st).count() == 3


@pytest.mark.parametrize("bad", [(4, None, 0.0), (4, 91.0, 0.0), (4, float("nan"), 0.0), (4, 10.0, 181.0)])
def test_bad_coordinates_fail(spark, bad):
    st = stations_from_rows(spark, STATIONS + [bad])
    with pytest.raises(Exception):
        pairs.pair_totals(trips_from_rows(spark, A), st).collect()


def test_laws_on_random_rides(spark, st):
    import random

    rng = random.Random(7)
    rides = [(rng.choice([1, 2, 3, 4, None]), rng.choice([1, 2, 3, None])) for _ in range(500)]
    trips = trips_from_rows(spark, rides)
    allc = pairs.ride_counts(trips, keep_null_ids=True)
    assert allc.agg({"ride_count": "sum"}).first()[0] == len(rides)
    q5 = {(r[0], r[1]): (r[2], r[3]) for r in pairs.pair_totals(trips, st).collect()}
    q4 = {(r[0], r[1]): (r[2], r[3]) for r in pairs.pair_totals(trips, st, per_trip=True).collect()}
    q6 = {(r[0], r[1]): (r[2], r[3]) for r in pairs.pair_totals(trips, st, on_unknown="drop").collect()}
    assert q5.keys() == q4.keys()
    for k, (n, km) in q5.items():
        assert q4[k][0] == n and q4[k][1] == pytest.approx(km, abs=1e-9)
    for k, v in q6.items():
        assert q5[k][0] == v[0] and q5[k][1] == pytest.approx(v[1])
    repart = {(r[0], r[1]): (r[2], r[3]) for r in pairs.pair_totals(trips.repartition(7), st).collect()}
    assert repart.keys() == q5.keys()
