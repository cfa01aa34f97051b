"""Zone activity: pickups and drop-offs per zone and day.

Each zoned trip yields two endpoints (``stack`` in the scan's codegen stage,
no Python and no RDD), which are counted with one grouped aggregation.
Partial aggregation runs before the shuffle, so a zone holding a large share
of trips does not make a hot task.  The pivot is two conditional sums, so no
extra job is needed to discover pivot values, and a side with no endpoints
stays null rather than 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import clock

PICKUP = "num_pickup"
DROPOFF = "num_dropoff"


def _as_date(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
        return clock.utc_date(c)
    return c


def trip_endpoints(trips: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per trip: ``(pickup date, PULocationID, 'num_pickup')`` and the drop-off's, after the ``keep`` columns."""
    pu = F.struct(_as_date(trips, "pickup_datetime").alias("date"),
                  F.col("PULocationID").alias("area_id"), F.lit(PICKUP).alias("type"))
    do = F.struct(_as_date(trips, "dropoff_datetime").alias("date"),
                  F.col("DOLocationID").alias("area_id"), F.lit(DROPOFF).alias("type"))
    return trips.select(*keep, F.inline(F.array(pu, do)))


def endpoint_counts(endpoints: DataFrame) -> DataFrame:
    """Endpoints per (date, area_id, type); null dates and zones are groups of their own."""
    return endpoints.groupBy("date", "area_id", "type").agg(F.count(F.lit(1)).alias("count"))


def pivot_counts(endpoints: DataFrame, weight: Column | None = None, keys: tuple[str, ...] = ("date", "area_id")) -> DataFrame:
    """``keys, num_dropoff, num_pickup`` from endpoint rows (optionally weighted)."""
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    return endpoints.groupBy(*keys).agg(
        F.sum(F.when(F.col("type") == DROPOFF, w)).alias(DROPOFF),
        F.sum(F.when(F.col("type") == PICKUP, w)).alias(PICKUP),
    )


def daily_areas(trips: DataFrame) -> DataFrame:
    """Pickups and drop-offs per zone and day over zoned trips (``with_areas`` true)."""
    zoned = trips.where(F.col("with_areas"))
    return pivot_counts(trip_endpoints(zoned))


def null_safe_sum(a: Column, b: Column) -> Column:
    """a + b where a missing side counts as nothing; null only when both are null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def hourly_profile(timed_trips: DataFrame) -> DataFrame:
    """Pickups and drop-offs per (zone, UTC hour of day) over zoned trips with timestamps.

    Each trip gives its pickup hour and zone and its drop-off hour and zone;
    one aggregation counts both sides (0 when a side has none).  Null hours
    and zones are groups of their own.
    """
    zoned = timed_trips.where(F.col("with_areas"))
    pu = F.struct(F.col("PULocationID").alias("area_id"), clock.utc_hour("pickup_datetime").alias("hour"),
                  F.lit(PICKUP).alias("type"))
    do = F.struct(F.col("DOLocationID").alias("area_id"), clock.utc_hour("dropoff_datetime").alias("hour"),
                  F.lit(DROPOFF).alias("type"))
    ends = zoned.select(F.inline(F.array(pu, do)))
    return ends.groupBy("area_id", "hour").agg(
        F.count(F.when(F.col("type") == PICKUP, 1)).alias(PICKUP),
        F.count(F.when(F.col("type") == DROPOFF, 1)).alias(DROPOFF),
    )
