"""Zone activity jobs: daily pickups and drop-offs per zone, batch and incremental."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import demand, zones
from tripflow.plans.lake import lake_rows, read_lake
from tripflow.session import work_dir
from tripflow.sources.tables import write_table
from tripflow.operators import daily_table


def zoned_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake rows that carry zone ids, from the raw exports."""
    return lake_rows(spark, data_dir).where(F.col("with_areas"))


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pickup row and a drop-off row per zoned trip."""
    return zones.trip_endpoints(zoned_lake(spark, data_dir))


def endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints per date, zone and side, before the pivot."""
    return zones.endpoint_counts(zones.trip_endpoints(zoned_lake(spark, data_dir)))


def zone_hour_profile(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Pickups and drop-offs per zone and UTC hour of day over the zoned lake trips.

    Reads a timed lake written by ``lake_with_times`` when ``lake_path`` is
    given, else derives the timed lake rows from the raw exports.
    """
    trips = read_lake(spark, lake_path, timed=True) if lake_path else lake_rows(spark, data_dir, timed=True)
    return zones.hourly_profile(trips)


def daily_areas(spark: SparkSession, data_dir: str, table_path: str | None = None,
                mode: str = "errorifexists", lake_path: str | None = None) -> DataFrame:
    """Write ``daily_areas`` (pickups and drop-offs per zone and day) and return its rows.

    Trips come from a written lake at ``lake_path`` when given (only the
    zone flag, dates and zone ids are read), else from the raw exports.
    """
    path = table_path or work_dir(spark, "daily_areas")
    trips = read_lake(spark, lake_path) if lake_path else lake_rows(spark, data_dir)
    result = zones.daily_areas(trips)
    write_table(result, path, mode=mode)
    return spark.read.schema(result.schema).parquet(path)


def daily_areas_upsert(spark: SparkSession, data_dir: str, month: str, table_path: str,
                       lake_path: str | None = None) -> DataFrame:
    """Merge layout C month ``month`` into the incremental ``daily_areas`` table at ``table_path``.

    With ``lake_path`` the month's trips are read from that partition of a
    written lake; otherwise from the month's raw export file.
    """
    trips = read_lake(spark, lake_path) if lake_path else lake_rows(spark, data_dir, keep=("source_file",))
    return daily_table.upsert_month(spark, trips, month, table_path)


def forecast_zone_pickups(spark: SparkSession, data_dir: str, first_day: str = "2018-12-01", lake_path: str | None = None) -> DataFrame:
    """Pickups to expect in each zone on each of the four weeks' days from ``first_day``, with the actual ones."""
    trips = read_lake(spark, lake_path) if lake_path else lake_rows(spark, data_dir)
    return demand.forecast_pickups(zones.daily_areas(trips), dt.date.fromisoformat(first_day))
