"""Dock stock, rides in use and restated reports on small made-up tables, against hand-worked and brute-force results."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from tripflow.plans.fleet import rides_in_use
from tripflow.plans.restatements import pair_changes, pair_report_as_of
from tripflow.plans.stock import dock_events, explained_changes, lost_departures

RIDES = "start_station_id long, start_date timestamp, end_station_id long, end_date timestamp"
FEED = "station_id long, observed_at timestamp, nb_bikes int, nb_docks int"


def at(day, hour=0, minute=0):
    return datetime(2024, 3, day, hour, minute, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def events(spark):
    """One dock: polls before and after midnight, with gaps; some rides fall exactly on a poll."""
    feed = [(1, at(1, 10), 5, 9), (1, at(1, 10), 5, 9), (1, at(1, 11), 3, 9), (1, at(1, 12), 12, 9), (1, at(1, 13), -1, 9), (1, at(4, 1), 0, 9), (1, at(4, 3), 2, 9), (2, at(1, 10), 1, 9)]
    rides = [
        (1, at(1, 10), 2, at(1, 10, 5)),  # on the first poll: before the first change
        (1, at(1, 10, 30), 1, at(1, 11)),  # a round trip that ends on a poll
        (1, at(1, 11), None, None),
        (1, at(2, 5), 1, at(3, 5)),
        (1, at(4, 2), 1, at(4, 3)),  # leaves while the last poll said that there is nothing
        (1, at(4, 3), 1, at(5, 3)),  # from the last poll on
        (None, at(4, 2), 1, at(4, 1, 30)),
        (1, None, 3, at(4, 2)),
    ]
    return dock_events(spark.createDataFrame(feed, FEED), spark.createDataFrame(rides, RIDES))


def test_changes_between_polls_are_explained(events):
    rows = explained_changes(events).orderBy("to_time").collect()
    assert [(r.change, r.departures, r.arrivals, r.unexplained) for r in rows] == [(-2, 2, 1, -1), (-3, 1, 1, -3), (2, 2, 2, 2)]
    assert {r.station_id for r in rows} == {1} and sum(r.change for r in rows) == 2 - 5


def test_missed_departures_follow_the_rate_of_their_hour(spark, events):
    (row,) = lost_departures(events).collect()
    assert (row.station_id, row.departures) == (1, 4)
    assert row.stocked_hours == pytest.approx(63) and row.empty_hours == pytest.approx(2)
    assert row.missed_departures == 0  # nobody left between 1 and 3 o'clock while there were bikes
    more = spark.createDataFrame([(1, at(2, 1, 10), None, None), (1, at(3, 2, 10), None, None), (1, at(3, 2, 20), None, None)], RIDES)
    (row,) = lost_departures(events.unionByName(dock_events(spark.createDataFrame([], FEED), more))).collect()
    assert row.missed_departures == pytest.approx(1 / 2 + 2 / 2)  # either hour had bikes on two days, and then lacked them once


def test_rides_in_use_equal_counting_every_minute(spark):
    rng = random.Random(8)
    rides = []
    for _ in range(150):
        start = at(1) + timedelta(minutes=rng.randrange(3 * 1440))
        rides.append((start, start + timedelta(minutes=rng.choice([-5, 0, 3, 40, 700]))))
    rides += [(at(1, 23), at(2)), (at(8, 20), at(11, 4)), (at(8, 21), at(11)), (at(9), None)]
    found = {r.day: (r.peak_rides, r.peak_at, r.avg_rides) for r in rides_in_use(spark.createDataFrame(rides, "start_date timestamp, end_date timestamp")).collect()}
    expected = {}
    for day in range(1, 13):
        levels = [sum(end is not None and start <= at(day) + timedelta(minutes=m) < end for start, end in rides) for m in range(1440)]
        if max(levels):
            expected[date(2024, 3, day)] = (max(levels), (at(day) + timedelta(minutes=levels.index(max(levels)))).replace(tzinfo=None), pytest.approx(sum(levels) / 1440))
    assert found == expected


def test_any_report_can_be_drawn_up_again(spark):
    """Rentals that arrive late, twice, with another pair, with another month, or without a dock."""
    def loaded(month):
        return datetime(2024, month, 9, tzinfo=timezone.utc)

    rows = [
        (1, loaded(3), at(1), 1, 2),
        (1, loaded(3), at(1), 1, 2),
        (1, loaded(5), at(1), 1, 3),
        (2, loaded(4), at(2), 1, 2),
        (2, loaded(6), at(2), 1, None),
        (3, loaded(3), at(3), 1, 3),
        (3, loaded(4), at(3) + timedelta(days=40), 1, 3),
        (4, loaded(4), at(4), 5, 5),
        (4, loaded(7), at(4), 5, 5),
    ]
    changes = pair_changes(spark.createDataFrame(rows, "rental_id long, loaded_at timestamp, start_date timestamp, start_station_id long, end_station_id long"))

    def report(month):
        return {tuple(r)[1:] for r in pair_report_as_of(changes, f"2024-{month:02}-01").where("ride_month = '2024-03-01'").collect()}

    assert report(3) == {(1, 2, 1), (1, 3, 1)}
    assert report(4) == {(1, 2, 2), (5, 5, 1)}
    assert report(5) == {(1, 2, 1), (1, 3, 1), (5, 5, 1)}
    assert report(6) == report(7) == {(1, 3, 1), (5, 5, 1)}
    assert changes.where("as_of_month = '2024-07-01'").isEmpty()
