"""Report lines: comma-separated text with no header, quoting or spaces.

Ids print in decimal, and a null id prints as ``None``. Kilometres print with
exactly two decimals, rounding the exact binary value half to even (so 2.675,
stored just below, prints as 2.67) and with no thousands separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_ID_TEXT = "None"


def id_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(NULL_ID_TEXT))


def two_decimals(c: Column | str) -> Column:
    """Fixed two-decimal text, half-even on the exact binary value, no grouping."""
    c = F.col(c) if isinstance(c, str) else c
    return F.call_function("format_number", c, F.lit("0.00"))


def count_lines(counts: DataFrame, count_col: str = "ride_count") -> DataFrame:
    """``start,end,count`` per pair, as a single ``value`` column."""
    return counts.select(
        F.concat_ws(",", id_text("start_station_id"), id_text("end_station_id"), F.col(count_col).cast("string")).alias(
            "value"
        )
    )


def distance_lines(distances: DataFrame, km_col: str = "total_km") -> DataFrame:
    """``start,end,km`` per pair, km with two decimals."""
    return distances.select(
        F.concat_ws(",", id_text("start_station_id"), id_text("end_station_id"), two_decimals(km_col)).alias("value")
    )


def count_distance_lines(totals: DataFrame, count_col: str = "ride_count", km_col: str = "total_km") -> DataFrame:
    """``start,end,count,km`` per pair, km with two decimals."""
    return totals.select(
        F.concat_ws(
            ",",
            id_text("start_station_id"),
            id_text("end_station_id"),
            F.col(count_col).cast("string"),
            two_decimals(km_col),
        ).alias("value")
    )
