"""Trip durations, clock parts, plausibility and the duration model's training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import casts, clock
from tripflow.functions.computed import computed_once
from tripflow.operators import lake, normalize


def timed_trips(zoned_raw: DataFrame, keep=()) -> DataFrame:
    """Layout C raw rows typed with timestamps (every file, every row)."""
    return lake.cast_trips(normalize.normalize_zoned(zoned_raw, keep=keep), timed=True, keep=keep)


def with_durations(trips: DataFrame) -> DataFrame:
    """Add ``duration`` (elapsed seconds modulo one day) and ``elapsed_seconds``.

    The training code measured the seconds component of the time difference,
    so 30 seconds backwards is 86370 and one day plus 600 seconds is 600.
    """
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return trips.withColumns({
        "duration": clock.wrapped_duration(p, d).cast("bigint"),
        "elapsed_seconds": clock.elapsed_seconds(p, d).cast("bigint"),
    })


def with_clock_parts(trips: DataFrame, sides=("pickup", "dropoff")) -> DataFrame:
    """Add UTC hour, minute and second of the pickup and/or drop-off."""
    cols = {}
    for side in sides:
        ts = F.col(f"{side}_datetime")
        cols[f"{side}_hour"] = clock.utc_hour(ts)
        cols[f"{side}_minute"] = clock.utc_minute(ts)
        cols[f"{side}_second"] = clock.utc_second(ts)
    return trips.withColumns(cols)


def plausible_trips(trips: DataFrame, low: int = 60, high: int = 3600) -> DataFrame:
    """Trips with ``low < duration < high``; both bounds strict, null durations dropped."""
    return trips.where((F.col("duration") > low) & (F.col("duration") < high))


def training_rows(zoned_raw: DataFrame, low: int = 60, high: int = 3600, keep: tuple[str, ...] = ()) -> DataFrame:
    """The training table from layout C raw rows, with further raw columns to ``keep``.

    Six features in fixed order and the ``duration`` label, over plausible
    trips with no null feature.  ``trip_distance`` is read from the raw text
    as a 64-bit number, not through the lake's 32-bit float.
    """
    norm = normalize.normalize_zoned(zoned_raw, keep=keep)
    pickup = casts.text_to_utc_timestamp(F.col("pickup_datetime"))
    dropoff = casts.text_to_utc_timestamp(F.col("dropoff_datetime"))
    typed = norm.select(computed_once(
        casts.text_to_double(F.col("trip_distance")).alias("trip_distance"),
        casts.text_to_int(F.col("PULocationID")).alias("PULocationID"),
        casts.text_to_int(F.col("DOLocationID")).alias("DOLocationID"),
        pickup.alias("pickup"), dropoff.alias("dropoff"),
    ), *keep)
    rows = typed.select(
        "trip_distance", "PULocationID", "DOLocationID",
        clock.utc_hour("pickup").alias("pickup_hour"),
        clock.utc_minute("pickup").alias("pickup_minute"),
        clock.utc_second("pickup").alias("pickup_second"),
        clock.wrapped_duration("pickup", "dropoff").cast("bigint").alias("duration"), *keep,
    )
    return features_complete(plausible_trips(rows, low, high))


def training_rows_from_lake(timed_lake: DataFrame, low: int = 60, high: int = 3600) -> DataFrame:
    """The training table from a timed lake (pickup and drop-off kept as timestamps).

    Same rows and label as ``training_rows`` over the zoned trips; the
    distance is the lake's 32-bit value widened to 64 bits.
    """
    zoned = timed_lake.where(F.col("with_areas"))
    rows = zoned.select(
        F.col("trip_distance").cast("double").alias("trip_distance"),
        "PULocationID", "DOLocationID",
        clock.utc_hour("pickup_datetime").alias("pickup_hour"),
        clock.utc_minute("pickup_datetime").alias("pickup_minute"),
        clock.utc_second("pickup_datetime").alias("pickup_second"),
        clock.wrapped_duration("pickup_datetime", "dropoff_datetime").cast("bigint").alias("duration"),
    )
    return features_complete(plausible_trips(rows, low, high))


def features_complete(rows: DataFrame) -> DataFrame:
    """Rows whose six model features are all present."""
    cond = F.lit(True)
    for c in schemas.FEATURES:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def feature_rows(zoned_raw: DataFrame) -> DataFrame:
    """The six features for every layout C raw row (nulls kept), as scoring sees them."""
    norm = normalize.normalize_zoned(zoned_raw)
    pickup = casts.text_to_utc_timestamp(F.col("pickup_datetime"))
    return norm.select(
        casts.text_to_double(F.col("trip_distance")).alias("trip_distance"),
        casts.text_to_int(F.col("PULocationID")).alias("PULocationID"),
        casts.text_to_int(F.col("DOLocationID")).alias("DOLocationID"),
        clock.utc_hour(pickup).alias("pickup_hour"),
        clock.utc_minute(pickup).alias("pickup_minute"),
        clock.utc_second(pickup).alias("pickup_second"),
    )


def first_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the order of ``order_by`` (all columns by default).

    Text compares by code point and nulls come first.  A bare ``limit`` would
    not promise any order, so the order is explicit; Spark keeps the top ``n``
    per task before merging, so the input is never fully sorted.
    """
    order_by = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
