"""The daily rebalancing plan against the cheapest of all plans on small days."""

import itertools
import random
import time
from datetime import date, timedelta

import numpy as np
import pytest

from tripflow.operators.transport import least_cost_units
from tripflow.plans.rebalancing import planned_moves


def least_cost(cost, give, need):
    """The least cost of any whole plan: bikes and free places one by one, by the set of places already taken."""
    bikes, free = np.repeat(np.arange(len(give)), give), np.repeat(np.arange(len(need)), need)
    if len(bikes) > len(free):
        return least_cost(cost.T, need, give)
    best = {0: 0.0}
    for i in bikes:
        after = {}
        for taken, spent in best.items():
            for k, j in enumerate(free):
                if not taken >> k & 1 and spent + cost[i, j] < after.get(taken | 1 << k, np.inf):
                    after[taken | 1 << k] = spent + cost[i, j]
        best = after
    return min(best.values())


def test_every_day_costs_the_least():
    rng = np.random.default_rng(1)
    days, senders, places = 80, 4, 5
    a, b = rng.random((days, senders, 2)) * 9, rng.random((days, places, 2)) * 9
    b[::5, 0] = a[::5, 0]  # docks at the same point
    b[::7, 1] = [4000, 4000]
    a[::9] = b[::9, :senders]
    cost = np.sqrt(((a[:, :, None] - b[:, None]) ** 2).sum(3))
    give, need = rng.integers(0, 4, (days, senders)), rng.integers(0, 3, (days, places))
    units = least_cost_units(cost, give, need)
    assert (units >= 0).all() and (units.sum(2) <= give).all() and (units.sum(1) <= need).all()
    for d in range(days):
        assert units[d].sum() == min(give[d].sum(), need[d].sum())
        assert (units[d] * cost[d]).sum() <= least_cost(cost[d], give[d], need[d]) * 1.0001 + 1e-9


def test_busy_days_are_planned_quickly():
    """Hundreds of docks with many bikes each, some days with far more bikes than free places."""
    rng = np.random.default_rng(3)
    days, senders, places = 6, 300, 430
    a, b = rng.random((days, senders, 2)) * 15, rng.random((days, places, 2)) * 15
    cost = np.sqrt(((a[:, :, None] - b[:, None]) ** 2).sum(3))
    give, need = rng.geometric(0.2, (days, senders)), rng.geometric(0.15, (days, places))
    give[::2] *= 3
    began = time.process_time()
    units = least_cost_units(cost, give, need)
    assert time.process_time() - began < 10
    assert (units.sum((1, 2)) == np.minimum(give.sum(1), need.sum(1))).all()
    assert (units.sum(2) <= give).all() and (units.sum(1) <= need).all()


def test_small_differences_count():
    """Docks that are almost equally far apart still get the cheapest plan, not one close to it."""
    rng = np.random.default_rng(5)
    cost = 1 + rng.random((40, 4, 5)) / 10_000
    give, need = rng.integers(0, 4, (40, 4)), rng.integers(0, 3, (40, 5))
    units = least_cost_units(cost, give, need)
    for d in range(40):
        assert (units[d] * cost[d]).sum() == pytest.approx(least_cost(cost[d], give[d], need[d]), rel=1e-12)


def test_days_are_spread_over_tasks(spark):
    """Neighbouring days are planned in different tasks, each of which writes a file."""
    flows = [(date(2024, 1, 1) + timedelta(days=d), k, net) for d in range(40) for k, net in ((1, 2), (2, -2))]
    points = spark.createDataFrame([(1, 51.5, -0.1), (2, 51.6, -0.1)], "id long, latitude double, longitude double")
    moves = planned_moves(spark.createDataFrame(flows, "day date, station_id long, net long"), points)
    assert moves.count() == 40 and len(moves.inputFiles()) >= 8


def test_nothing_to_move():
    assert least_cost_units(np.ones((2, 1, 0)), np.ones((2, 1), int), np.ones((2, 0), int)).shape == (2, 1, 0)
    assert least_cost_units(np.ones((1, 1, 1)), np.zeros((1, 1), int), np.ones((1, 1), int)).sum() == 0


def test_planned_moves_keep_to_each_day(spark):
    """Made-up flows over many days; one dock has no point and one lies at (0, 0)."""
    rng = random.Random(6)
    points = [(k, 51.5 + rng.random() / 10, -0.1 + rng.random() / 10) for k in range(9)] + [(9, 0.0, 0.0)]
    flows = [(date(2024, 1, 1) + timedelta(days=d), k, rng.randint(-3, 3)) for d in range(40) for k in range(11) if rng.random() < 0.7]
    flows += [(date(2025, 1, 1), 1, 5), (date(2025, 1, 2), 10, 5), (date(2025, 1, 2), 1, -5)]
    table = spark.createDataFrame(flows, "day date, station_id long, net long")
    moves = planned_moves(table, spark.createDataFrame(points, "id long, latitude double, longitude double")).collect()
    assert len({(r.day, r.from_id, r.to_id) for r in moves}) == len(moves) and all(r.bikes > 0 for r in moves)
    km = {(r.from_id, r.to_id): r.km for r in moves}
    assert all(value == pytest.approx(km.get((b, a), value)) for (a, b), value in km.items())
    for day in {d for d, _, _ in flows}:
        net = {k: n for d, k, n in flows if d == day and k < 10 and n}
        own = [r for r in moves if r.day == day]
        for k, n in net.items():
            assert sum(r.bikes for r in own if r.from_id == k) <= max(n, 0) and sum(r.bikes for r in own if r.to_id == k) <= max(-n, 0)
        assert sum(r.bikes for r in own) == min(sum(max(n, 0) for n in net.values()), sum(max(-n, 0) for n in net.values()))
    assert {r.day for r in moves}.isdisjoint({date(2025, 1, 1), date(2025, 1, 2)})
