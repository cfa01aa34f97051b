"""Typing normalized trips into the lake's columns.

The lake is the union of the three layouts, each restricted to the export
files its load covers, cast with lenient rules (see ``tripflow.functions.casts``).
``timed=True`` keeps pickup and drop-off as UTC timestamps instead of dates,
so the same lake can feed model training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import casts
from tripflow.operators import normalize
from tripflow.sources import raw_trips


def lake_column(name: str, text: Column, timed: bool = False) -> Column:
    """One lake column typed from its normalized text."""
    if name in schemas.DATE_COLUMNS:
        return casts.wide_row_timestamp(text) if timed else casts.text_to_date(text)
    if name in schemas.INT_COLUMNS:
        return casts.text_to_int(text)
    if name in schemas.FLOAT_COLUMNS:
        return casts.text_to_float(text)
    return text


def cast_trips(df: DataFrame, timed: bool = False, keep=()) -> DataFrame:
    """Type normalized text trips into the 22 lake columns; bad values become null."""
    cols = [lake_column(c, F.col(c), timed).alias(c) for c in schemas.TRIP_COLUMNS + schemas.ZONE_COLUMNS]
    return df.select(*cols, F.col("with_areas"), *[F.col(c) for c in keep])


def lake_frame(legacy: DataFrame | None, positional: DataFrame | None, zoned: DataFrame | None,
               timed: bool = False, keep=()) -> DataFrame:
    """The lake's rows: each layout's covered files, normalized, stacked and cast.

    ``keep`` may name ``source_file`` or ``layout`` to carry them along.
    """
    selected = [
        None if raw is None else raw_trips.select_layout_files(raw, layout)
        for layout, raw in (("A", legacy), ("B", positional), ("C", zoned))
    ]
    stacked = normalize.union_layouts(*selected, keep=("source_file",))
    return cast_trips(stacked, timed=timed, keep=keep)


def with_file_month(df: DataFrame) -> DataFrame:
    """Add ``file_month``, the month in the export file's name."""
    return df.withColumn("file_month", raw_trips.file_month("source_file"))


def zoned_trips(lake: DataFrame) -> DataFrame:
    """Lake trips that carry zone ids rather than coordinates."""
    return lake.where(F.col("with_areas"))


def month_summary(lake_with_month: DataFrame) -> DataFrame:
    """Per export month: trips, fares and tips, mean distance and the share of null pickup dates."""
    return lake_with_month.groupBy("file_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum(F.col("fare_amount").cast("double")).alias("total_fare"),
        F.sum(F.col("tip_amount").cast("double")).alias("total_tips"),
        F.avg(F.col("trip_distance").cast("double")).alias("mean_distance"),
        F.avg(F.when(F.col("pickup_datetime").isNull(), 1.0).otherwise(0.0)).alias("null_pickup_share"),
    )
