"""The validated station lookup every distance job uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.tables import as_stations


def checked_coordinates(lat: str = "latitude", lon: str = "longitude") -> F.Column:
    """True when a point is unusable: null, NaN or out of range."""
    la, lo = F.col(lat), F.col(lon)
    return (
        la.isNull()
        | lo.isNull()
        | F.isnan(la)
        | F.isnan(lo)
        | (la < -90)
        | (la > 90)
        | (lo < -180)
        | (lo > 180)
    )


def station_points(stations: DataFrame) -> DataFrame:
    """One (id, latitude, longitude) per non-null station id.

    An id listed more than once keeps its smallest (latitude, longitude), so a
    repeated id can never multiply the rides joined to it. Any row with a null,
    NaN or out-of-range coordinate fails the job, whether or not a ride uses it:
    a silently missing point would turn into a wrong distance later.
    """
    s = as_stations(stations)
    # The check is folded into the grouping key, so no optimizer rule can prune
    # or reorder it away from any row, including rows whose id is null.
    checked_id = F.when(
        checked_coordinates(),
        F.raise_error(F.concat(F.lit("station_points: bad coordinate for station id "), F.col("id").cast("string"))),
    ).otherwise(F.col("id"))
    return (
        s.groupBy(checked_id.alias("id"))
        .agg(F.min(F.struct("latitude", "longitude")).alias("p"))
        .where(F.col("id").isNotNull())
        .select("id", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))
    )
