"""Current rentals: one row per rental id, the latest delivered version.

The hires feed can deliver a rental several times: identical re-exports, and
corrected versions with a later ``loaded_at``. Every per-ride job starts from the
latest version of each rental.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.tables import HIRES_COLUMNS

_FIXED_WIDTH = (T.LongType, T.IntegerType, T.ShortType, T.DoubleType, T.FloatType, T.BooleanType, T.DateType,
                T.TimestampType, T.TimestampNTZType)


def current_rentals(hires: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``loaded_at`` for each ``rental_id``.

    ``columns`` limits the carried columns (``rental_id`` is always kept), so a
    job needing three columns does not shuffle eleven. The deduplication is one
    aggregation on rental_id with a map-side partial step, so re-exported
    copies collapse before the shuffle; a rental has a handful of versions, so no
    group can grow with the data. With only fixed-width columns it is a hash
    aggregation; string columns make Spark fall back to a sort-based one.
    """
    wanted = [c for c in (columns or HIRES_COLUMNS) if c != "rental_id"]
    carried = [c for c in wanted if c != "loaded_at"]
    types = {f.name: f.dataType for f in hires.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in carried):
        # One latest value per column: copies sharing (rental_id, loaded_at) are
        # identical, so the columns agree, and fixed-width buffers let Spark
        # hash-aggregate.
        aggs = [F.max_by(c, "loaded_at").alias(c) for c in carried]
        out = hires.groupBy("rental_id").agg(F.max("loaded_at").alias("loaded_at"), *aggs)
        return out.select("rental_id", *wanted)
    # With text columns the aggregation is sort-based either way; one struct keeps it to one buffer.
    latest = F.max_by(F.struct(*carried), "loaded_at").alias("v")
    out = hires.groupBy("rental_id").agg(F.max("loaded_at").alias("loaded_at"), latest)
    return out.select("rental_id", *[F.col("loaded_at") if c == "loaded_at" else F.col(f"v.{c}").alias(c) for c in wanted])
