"""Least-cost transport between places with a surplus and places with a need.

The side with fewer units is dealt out sender by sender, each time along the cheapest way to a place with room: either
straight there, or to a full place from which another sender's units move on. Every place has a price that says what a
unit there saves compared with the next best way, so each search starts from what the earlier ones found, and the result
has the least cost of all. Units travel together, so the work depends on the number of places, not of units.
"""

from __future__ import annotations

import numpy as np


def _dealt(cost: np.ndarray, give: np.ndarray, need: np.ndarray) -> np.ndarray:
    """Units (from, to) of least total cost that move all of ``give``, which is at most the sum of ``need``."""
    held: list[dict[int, int]] = [{} for _ in need]  # by place, the units of each sender
    room, prices = need.tolist(), np.zeros(len(need))
    onward, nearer = np.empty(len(need)), np.empty(len(need), bool)
    for sender in np.flatnonzero(give).tolist():
        left = int(give[sender])
        while left:
            # What it costs to get to each place, and which sender's units make the last step there.
            reach, last = cost[sender] - prices, np.full(len(need), sender)
            leaves, full, spent, open_prices = {sender: -1}, [], [], prices.copy()
            while not room[place := int(reach.argmin())]:
                here, price = reach.item(place), prices.item(place)
                full.append(place)
                spent.append(here)
                reach[place], open_prices[place] = np.inf, -np.inf  # no way leads there again
                for other in sorted(held[place]):
                    if other not in leaves:
                        leaves[other] = place
                        np.subtract(cost[other], open_prices, out=onward)
                        np.add(onward, here - (cost.item(other, place) - price), out=onward)
                        np.less(onward, reach, out=nearer)
                        np.putmask(last, nearer, other)
                        np.minimum(reach, onward, out=reach)
            if full:
                prices[full] += np.array(spent) - reach[place]
            steps, most = [], min(left, room[place])
            room_at = place
            while (mover := last.item(place)) != sender:
                steps.append((mover, leaves[mover], place))
                place = leaves[mover]
                most = min(most, held[place][mover])
            for mover, origin, target in steps:
                held[origin][mover] -= most
                if not held[origin][mover]:
                    del held[origin][mover]
                held[target][mover] = held[target].get(mover, 0) + most
            held[place][sender] = held[place].get(sender, 0) + most
            room[room_at] -= most
            left -= most
    units = np.zeros(cost.shape, np.int64)
    for place, senders in enumerate(held):
        units[list(senders), place] = list(senders.values())
    return units


def least_cost_units(cost: np.ndarray, give: np.ndarray, need: np.ndarray) -> np.ndarray:
    """Units (day, from, to) that move the smaller of what each day gives and needs, at the least total cost.

    ``cost`` is (day, from, to) and not negative, ``give`` (day, from) and ``need`` (day, to) are whole numbers, 0
    for places that a day doesn't have.
    """
    units = np.zeros(cost.shape, np.int64)
    for day, (km, gives, needs) in enumerate(zip(cost, give, need, strict=True)):
        units[day] = _dealt(km, gives, needs) if gives.sum() <= needs.sum() else _dealt(np.ascontiguousarray(km.T), needs, gives).T
    return units
