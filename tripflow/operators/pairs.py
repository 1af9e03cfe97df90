"""Ride counts and kilometres per directed station pair.

A pair is (start_station_id, end_station_id), direction kept, round trips
included. The building blocks below compose into the six report variants, which
differ only in how they treat null and unknown station ids:

==========================  ============  ==================  =====================
job                         null ids      unknown station     distance
==========================  ============  ==================  =====================
ride_counts(keep_nulls)     kept as keys  kept                none
ride_counts                 dropped       kept                none
pair_distance               dropped       dropped             per pair x count
pair_totals(per_trip=True)  dropped       kept at 0 km        per ride, summed
pair_totals                 dropped       kept at 0 km        per pair x count
pair_totals(drop unknown)   dropped       dropped             per pair x count
==========================  ============  ==================  =====================

Counting first and taking one distance per pair is the efficient form: the
trips are scanned once (two columns, null filter pushed into the scan),
aggregated with a map-side partial count, shuffled once on the pair, and only
the distinct pairs, whose number is bounded by the square of the station count,
reach the distance expression. A hot pair or station costs nothing extra, since
the partial aggregation collapses it before the shuffle.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.lookups import attach_points, point_distance_km, rows_up_to, spread_for_compute
from tripflow.sources.stations import station_points
from tripflow.sources.tables import TRIP_KEYS, as_trips

OnUnknown = Literal["zero", "drop"]


def trip_pairs(trips: DataFrame) -> DataFrame:
    """Each trip as its directed pair, duplicates kept."""
    return as_trips(trips)


def drop_null_ids(trips: DataFrame) -> DataFrame:
    """Trips whose start and end ids are both present.

    Written as two ``isNotNull`` predicates, which Spark pushes into the Parquet
    scan (``dropna`` is not pushed down).
    """
    return trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())


def count_per_pair(trips: DataFrame) -> DataFrame:
    """``ride_count`` per pair; a null id groups like any other value."""
    return trips.groupBy(*TRIP_KEYS).agg(F.count(F.lit(1)).alias("ride_count"))


def ride_counts(trips: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """Rides per directed pair, optionally keeping null ids as keys."""
    pairs = trip_pairs(trips)
    if not keep_null_ids:
        pairs = drop_null_ids(pairs)
    return count_per_pair(pairs)


def with_pair_km(pairs: DataFrame, points: DataFrame, on_unknown: OnUnknown = "zero") -> DataFrame:
    """Add ``km``, the geodesic between a pair's two station points.

    ``on_unknown="zero"`` keeps pairs with an unknown station at 0.0 km;
    ``"drop"`` removes them (an inner join on both ends).
    """
    if on_unknown == "drop":
        joined = spread_for_compute(attach_points(pairs, points, "inner"))
        km = point_distance_km()
    elif on_unknown == "zero":
        joined = spread_for_compute(attach_points(pairs, points, "left"))
        km = F.coalesce(point_distance_km(), F.lit(0.0))
    else:
        raise ValueError(f"on_unknown must be 'zero' or 'drop', not {on_unknown!r}")
    return joined.withColumn("km", km).drop("start_lat", "start_lon", "end_lat", "end_lon")


def drop_unresolved(df: DataFrame, km_col: str = "km") -> DataFrame:
    """Rows for which a distance was found."""
    return df.where(F.col(km_col).isNotNull())


def scale_by_count(df: DataFrame, count_col: str = "ride_count", km_col: str = "km") -> DataFrame:
    """``total_km`` = rides x the pair's distance."""
    return df.withColumn("total_km", F.col(count_col) * F.col(km_col))


def sum_per_pair(rides_km: DataFrame, km_col: str = "km") -> DataFrame:
    """``total_km`` summed over the rides of each pair."""
    return rides_km.groupBy(*TRIP_KEYS).agg(F.sum(km_col).alias("total_km"))


def count_sum_per_pair(rides_km: DataFrame, km_col: str = "km") -> DataFrame:
    """``ride_count`` and ``total_km`` per pair in one aggregation."""
    return rides_km.groupBy(*TRIP_KEYS).agg(
        F.count(F.lit(1)).alias("ride_count"), F.sum(km_col).alias("total_km")
    )


def ride_distances(trips: DataFrame, points: DataFrame, on_unknown: OnUnknown | None = None) -> DataFrame:
    """Every trip with ``km``: null (or 0.0 with ``"zero"``, or dropped) when a station is unknown.

    The distance is looked up per distinct pair (see ``with_ride_km``).
    """
    out = with_ride_km(trips, points)
    if on_unknown == "drop":
        return drop_unresolved(out)
    if on_unknown == "zero":
        return out.withColumn("km", F.coalesce("km", F.lit(0.0)))
    return out


def pair_totals_from_counts(counts: DataFrame, stations: DataFrame, on_unknown: OnUnknown = "zero") -> DataFrame:
    """Ride count and total km per pair, from already-counted pairs."""
    km = with_pair_km(counts, station_points(stations), on_unknown)
    return scale_by_count(km).select(*TRIP_KEYS, "ride_count", "total_km")


def pair_totals(
    trips: DataFrame,
    stations: DataFrame,
    on_unknown: OnUnknown = "zero",
    per_trip: bool = False,
) -> DataFrame:
    """Ride count and total km per directed pair of non-null ids.

    By default the rides are counted first and one distance is taken per pair.
    ``per_trip=True`` takes a distance per ride and sums them instead; the
    results agree to rounding, but the per-ride form evaluates the distance once
    for every ride.
    """
    if per_trip:
        rides = drop_null_ids(trip_pairs(trips))
        rides_km = with_ride_km(rides, station_points(stations))
        if on_unknown == "drop":
            rides_km = drop_unresolved(rides_km)
        else:
            rides_km = rides_km.withColumn("km", F.coalesce("km", F.lit(0.0)))
        return count_sum_per_pair(rides_km).select(*TRIP_KEYS, "ride_count", "total_km")
    return pair_totals_from_counts(ride_counts(trips), stations, on_unknown)


def pair_distance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Total km per pair over rides whose two stations are both known."""
    return pair_totals(trips, stations, on_unknown="drop").select(*TRIP_KEYS, "total_km")


def with_ride_km(
    rides: DataFrame,
    points: DataFrame,
    km_col: str = "km",
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Add the geodesic km of each ride, null when a station id is null or unknown.

    The distance is taken once per distinct ridden pair, not once per ride: the
    pairs are found with a partial aggregation, measured, and joined back. The
    pair table has at most n^2 rows for n known stations; when that bound is
    within ``max_broadcast_rows`` it is broadcast, so the rides are never
    shuffled for the join.
    """
    both = F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    ridden = rides.where(both).select(*TRIP_KEYS).distinct()
    n = rows_up_to(points, max_broadcast_rows)
    pair_km = with_pair_km(ridden, points, on_unknown="drop").select(
        F.col("start_station_id").alias("_ps"), F.col("end_station_id").alias("_pe"), F.col("km").alias(km_col)
    )
    if n * n <= max_broadcast_rows:
        pair_km = F.broadcast(pair_km)
    joined = rides.join(
        pair_km,
        (rides["start_station_id"] == pair_km["_ps"]) & (rides["end_station_id"] == pair_km["_pe"]),
        "left",
    )
    return joined.drop("_ps", "_pe")
