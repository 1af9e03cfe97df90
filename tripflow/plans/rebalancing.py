"""Daily rebalancing plan: van moves from docks that gain bikes to docks that lose them, with the fewest bike-kilometres.

For each day, a dock's net flow (arrivals minus departures) says how many bikes it gains. Docks that gain bikes
supply them and docks that lose bikes need them; each day moves the smaller of the two totals. The plan has the least
sum of bikes times kilometres (``tripflow.operators.transport``).

A day's plan needs all docks of the day together, a bounded table however many rides there are. Spark spreads the days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.lookups import broadcast_if_small
from tripflow.operators.pairs import with_pair_km
from tripflow.operators.spatial import ecef_km
from tripflow.operators.transport import least_cost_units
from tripflow.plans.ride_stats import station_daily_flows
from tripflow.sources import tables
from tripflow.sources.stations import station_points
from tripflow.storage import stored

_EARTH_KM = 6371.0


def _planned(flows: pd.DataFrame) -> pd.DataFrame:
    """The moves of one day, from rows of (day, station_id, net, x, y, z)."""
    flows = flows.sort_values("station_id")
    senders, places = flows[flows["net"] > 0], flows[flows["net"] < 0]
    a, b = (side[["x", "y", "z"]].to_numpy() for side in (senders, places))
    straight = np.sqrt(((a[:, None] - b) ** 2).sum(2))
    km = 2 * _EARTH_KM * np.arcsin(np.minimum(straight / (2 * _EARTH_KM), 1))
    (moves,) = least_cost_units(km[None], senders["net"].to_numpy()[None], -places["net"].to_numpy()[None])
    i, j = np.nonzero(moves)
    ids = {"from_id": senders["station_id"].to_numpy()[i], "to_id": places["station_id"].to_numpy()[j]}
    return pd.DataFrame({"day": flows["day"].iloc[0], **ids, "bikes": moves[i, j]})


def planned_moves(flows: DataFrame, points: DataFrame) -> DataFrame:
    """(day, from_id, to_id, bikes, km) for (day, station_id, net) and (id, latitude, longitude).

    Docks without a point take no part. Each pair of docks has at most one move a day.
    """
    located = points.select(F.col("id").alias("station_id"), *(c.alias(n) for n, c in zip("xyz", ecef_km(F.col("latitude"), F.col("longitude")), strict=True)))
    uneven = flows.where("net <> 0").select("day", "station_id", "net").join(broadcast_if_small(located), "station_id")
    # The table is small and the planning is not: a set number of partitions keeps Spark from merging them into few tasks.
    spread = uneven.repartition(4 * uneven.sparkSession.sparkContext.defaultParallelism, "day")
    moves = stored(spread.groupBy("day").applyInPandas(_planned, "day date, from_id bigint, to_id bigint, bikes bigint"))
    used = moves.select(F.col("from_id").alias("start_station_id"), F.col("to_id").alias("end_station_id")).distinct()
    km = with_pair_km(used, points, on_unknown="drop").select(F.col("start_station_id").alias("from_id"), F.col("end_station_id").alias("to_id"), "km")
    return moves.join(km, ["from_id", "to_id"]).select("day", "from_id", "to_id", "bikes", "km")


def rebalancing_plan_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the bikes to move between each two docks, with the fewest bike-kilometres in all."""
    return planned_moves(station_daily_flows(spark, folder), station_points(tables.load_stations(spark, folder)))


def rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The daily plan for the vans: which docks to take bikes from, where to bring them, and how far apart these are."""
    moves = rebalancing_plan_moves(spark, folder)
    return moves.select("day", F.col("from_id").alias("from_station"), F.col("to_id").alias("to_station"), "bikes", "km")


def rebalancing_plan_least_km(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many bikes have to be moved to level out the docks, and the fewest bike-kilometres that takes."""
    return rebalancing_plan_moves(spark, folder).groupBy("day").agg(F.sum("bikes").alias("bikes"), F.sum(F.col("bikes") * F.col("km")).alias("least_km"))
