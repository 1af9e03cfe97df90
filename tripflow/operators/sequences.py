"""Ordered sequences per key (a bike's rides, a dock's status polls) without one task per key.

A window partitioned by the key alone sends all rows of a key to one task; a key
holding a large share of the rows would then make that task the whole job. Here
each key's sequence is cut into buckets (a day, by default): the window runs per
(key, bucket), and the value carried across a bucket boundary comes from a small
per-bucket summary (one row per key and bucket) ordered by bucket. The result is
the same as the unbucketed window; the largest group is one key-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each c in ``carry``: the value on the previous row of the same key.

    Rows are ordered by ``order``, which must be a total order within a key;
    ``bucket`` must be non-decreasing along that order (e.g. the day of the
    first order column). The first row of a key gets nulls, and ``_has_prev``
    tells a first row apart from a previous row whose values are null.
    """
    key, order, carry = list(key), list(order), list(carry)
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*key, "_bucket").orderBy(*order)
    b = b.select(
        "*",
        F.lag(F.struct(*carry)).over(within).alias("_prev_in"),
        F.lead(F.lit(1)).over(within).isNull().alias("_bucket_end"),
    )
    # The last row of each key and bucket, taken from the same windowed rows, one
    # row per key and bucket. It carries every input column, so both branches
    # read the same columns and Spark shares one shuffle between them.
    whole = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    lasts = b.where("_bucket_end").select(*key, "_bucket", whole)
    across = Window.partitionBy(*key).orderBy("_bucket")
    lasts = lasts.select(*key, "_bucket", F.lag("_row").over(across).alias("_r"))
    carried = F.struct(*[F.col("_r")[c].alias(c) for c in carry])
    lasts = lasts.select(*key, "_bucket", F.when(F.col("_r").isNotNull(), carried).alias("_prev_bucket"))
    joined = b.join(lasts, [*key, "_bucket"], "left")
    prev = F.coalesce("_prev_in", "_prev_bucket")
    return joined.select(
        *[F.col(c) for c in df.columns],
        prev.isNotNull().alias("_has_prev"),
        *[prev[c].alias(prefix + c) for c in carry],
    )


def fill_forward(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row of the same key."""
    key, order = list(key), list(order)
    b = df.withColumn("_bucket", bucket).withColumn("_v", value)
    within = Window.partitionBy(*key, "_bucket").orderBy(*order)
    b = b.select(
        "*",
        F.last("_v", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_ff_in"),
        F.lead(F.lit(1)).over(within).isNull().alias("_bucket_end"),
    )
    # As in previous_row, the summary carries every input column so both branches share a shuffle.
    whole = F.struct(*[F.col(c) for c in df.columns], F.col("_ff_in")).alias("_row")
    lasts = b.where("_bucket_end").select(*key, "_bucket", whole)
    across = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.select(
        *key, "_bucket", F.last(F.col("_row")["_ff_in"], ignorenulls=True).over(across).alias("_ff_before")
    )
    joined = b.join(lasts, [*key, "_bucket"], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce("_ff_in", "_ff_before").alias(name))


def since_marked(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    mark: Column,
    carry: Sequence[str],
    totals: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """What happened since the last earlier row of the same key where ``mark`` holds.

    Adds ``prev_<c>`` for each c in ``carry``, the value on that row, and ``since_<t>`` for each t in ``totals``,
    the sum of t over the rows after it up to and including the current one. ``_has_prev`` is false, and the rest
    null, on rows without an earlier mark. ``order`` and ``bucket`` are as in ``previous_row``. Sums run within a
    bucket first; what a bucket adds up to is then carried on to the later ones.
    """
    key, carry, totals = list(key), list(carry), list(totals)
    ordered = Window.partitionBy(*key, "_bucket").orderBy(*order)
    b = df.withColumn("_bucket", bucket).withColumn("_mark", F.coalesce(mark, F.lit(False)))
    b = b.select("*", *(F.sum(t).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum_" + t) for t in totals))
    own = F.when(F.col("_mark"), F.struct(*carry, *("_sum_" + t for t in totals)))
    b = b.select(
        "*",
        F.last(own, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_seen"),
        F.lead(F.lit(1)).over(ordered).isNull().alias("_bucket_end"),
    )
    # As in previous_row, the summary carries every column so both branches share a shuffle.
    whole = F.struct(*b.columns).alias("_row")
    ends = b.where("_bucket_end").select(*key, "_bucket", whole)
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("*", *(F.coalesce(F.sum(F.col("_row")["_sum_" + t]).over(earlier), F.lit(0)).alias("_before_" + t) for t in totals))
    row = F.col("_row")
    last = F.when(row["_mark"], F.struct(*(row[c].alias(c) for c in carry), *(row["_sum_" + t].alias("_sum_" + t) for t in totals))).otherwise(row["_seen"])

    def placed(seen: Column) -> Column:
        """A marked row with sums that run from the first bucket on."""
        return F.when(seen.isNotNull(), F.struct(*(seen[c].alias(c) for c in carry), *((seen["_sum_" + t] + F.col("_before_" + t)).alias("_sum_" + t) for t in totals)))

    ends = ends.select(*key, "_bucket", *("_before_" + t for t in totals), F.last(placed(last), ignorenulls=True).over(earlier).alias("_seen_before"))
    joined = b.join(ends, [*key, "_bucket"]).withColumn("_seen", F.coalesce(placed(F.col("_seen")), F.col("_seen_before")))
    return joined.select(
        *df.columns,
        F.col("_seen").isNotNull().alias("_has_prev"),
        *(F.col("_seen")[c].alias("prev_" + c) for c in carry),
        *((F.col("_before_" + t) + F.col("_sum_" + t) - F.col("_seen")["_sum_" + t]).alias("since_" + t) for t in totals),
    )
