"""Incremental ``daily_areas`` table, merged one export month at a time.

The table is stored partitioned by ``date_month`` (the month of ``date``).
Every row carries ``months``, the export months merged into its partition.
Merging month M:

1. counts M's zoned trips per (date, area_id) -- one aggregation over one file;
2. reads only the partitions those counts touch (partition pruning);
3. skips partitions whose ``months`` already hold M, so a re-run, or a run
   after a stop midway, adds nothing twice;
4. full-outer-joins old and new counts with null-safe keys (null dates and
   zones are groups too), summing sides and keeping a side null only while it
   has no endpoints;
5. stages the merged partitions, then swaps them in with dynamic partition
   overwrite.  Untouched partitions are never rewritten;
6. adds M to the list of merged months beside the table (``<path>_months``),
   which also knows the months without trips.  A listed month is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators import zones
from tripflow.session import work_dir
from tripflow.sources import raw_trips
from tripflow.sources.tables import exists

PARTITION = "date_month"

TABLE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("area_id", T.IntegerType(), True),
    T.StructField("num_dropoff", T.LongType(), True),
    T.StructField("num_pickup", T.LongType(), True),
    T.StructField("months", T.ArrayType(T.StringType(), True), True),
    T.StructField(PARTITION, T.StringType(), True),
])
RESULT_COLUMNS = ["date", "area_id", "num_dropoff", "num_pickup"]


def _date_month(c="date"):
    return F.date_format(F.col(c), "yyyy-MM")


def _month_counts(trips: DataFrame, months: list[str]) -> DataFrame:
    """Counts over the trips of export ``months``.

    Trips from a written lake carry ``file_month`` (its partition column, so
    only those partitions are read); raw rows carry ``source_file``.
    """
    if "file_month" in trips.columns:
        in_months = F.col("file_month").isin(months)
    else:
        in_months = F.col("source_file").isin([raw_trips.file_name(m) for m in months])
    zoned = trips.where(F.col("with_areas") & in_months)
    return zones.pivot_counts(zones.trip_endpoints(zoned)).withColumn(PARTITION, _date_month())


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table, including each row's merged months and its partition."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def result(spark: SparkSession, path: str) -> DataFrame:
    """The table as ``daily_areas`` rows."""
    return read_table(spark, path).select(*RESULT_COLUMNS)


def _listed(path: str) -> str:
    return f"{path.rstrip('/')}_months"


def _list_months(spark: SparkSession, months: list[str], path: str, mode: str = "append") -> None:
    spark.createDataFrame([(m,) for m in months], "month string").coalesce(1).write.mode(mode).parquet(_listed(path))


def _months_listed(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, _listed(path)):
        return spark.createDataFrame([], "month string")
    return spark.read.schema("month string").parquet(_listed(path))


def merged_months(spark: SparkSession, path: str) -> DataFrame:
    """Export months merged into the table so far, those without trips among them."""
    in_rows = read_table(spark, path).select(F.explode("months").alias("month"))
    return in_rows.union(_months_listed(spark, path)).distinct()


def create_table(spark: SparkSession, trips: DataFrame, months: list[str], path: str,
                 mode: str = "errorifexists") -> DataFrame:
    """Build the table at once from export ``months`` (trips carry ``file_month`` or ``source_file``)."""
    counts = _month_counts(trips, months).withColumn("months", F.array(*[F.lit(m) for m in sorted(months)]))
    counts.select(*[f.name for f in TABLE_SCHEMA.fields]).write.mode(mode).partitionBy(PARTITION).parquet(path)
    _list_months(spark, months, path, mode)
    return result(spark, path)


def upsert_month(spark: SparkSession, trips: DataFrame, month: str, path: str) -> DataFrame:
    """Merge export month ``month`` into the table at ``path`` and return the whole table."""
    if not exists(spark, path):
        return create_table(spark, trips, [month], path)
    if not _months_listed(spark, path).where(F.col("month") == month).isEmpty():
        return result(spark, path)
    delta = _month_counts(trips, [month])
    touched = [r[0] for r in delta.select(PARTITION).distinct().collect()]
    if not touched:
        _list_months(spark, [month], path)
        return result(spark, path)
    in_touched = F.col(PARTITION).isin([t for t in touched if t is not None])
    if None in touched:
        in_touched = in_touched | F.col(PARTITION).isNull()
    old = read_table(spark, path).where(in_touched)

    part_months = old.groupBy(PARTITION).agg(F.first("months").alias("part_months"))
    done = part_months.where(F.array_contains("part_months", month)).select(PARTITION)
    old = old.join(done, old[PARTITION].eqNullSafe(done[PARTITION]), "left_anti")
    delta = delta.join(done, delta[PARTITION].eqNullSafe(done[PARTITION]), "left_anti")

    o, d = old.alias("o"), delta.alias("d")
    keys = F.col("o.date").eqNullSafe(F.col("d.date")) & F.col("o.area_id").eqNullSafe(F.col("d.area_id"))
    joined = o.join(d, keys, "full")
    # Stored rows always carry ``months``, which tells which side a joined row came from.
    from_old = F.col("o.months").isNotNull()
    part = F.when(from_old, F.col(f"o.{PARTITION}")).otherwise(F.col(f"d.{PARTITION}"))
    merged = joined.select(
        F.when(from_old, F.col("o.date")).otherwise(F.col("d.date")).alias("date"),
        F.when(from_old, F.col("o.area_id")).otherwise(F.col("d.area_id")).alias("area_id"),
        zones.null_safe_sum(F.col("o.num_dropoff"), F.col("d.num_dropoff")).alias("num_dropoff"),
        zones.null_safe_sum(F.col("o.num_pickup"), F.col("d.num_pickup")).alias("num_pickup"),
        part.alias(PARTITION),
    )
    # Every row of a rewritten partition records the same merged months.
    with_months = merged.join(part_months, merged[PARTITION].eqNullSafe(part_months[PARTITION]), "left") \
        .select(merged["*"], F.col("part_months"))
    staged_rows = with_months.select(
        *RESULT_COLUMNS,
        F.array_sort(F.array_union(F.coalesce(F.col("part_months"), F.array().cast("array<string>")),
                                   F.array(F.lit(month)))).alias("months"),
        PARTITION,
    )
    staging = work_dir(spark, "daily_areas_merge")
    staged_rows.write.parquet(staging)
    spark.read.schema(TABLE_SCHEMA).parquet(staging).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)
    _list_months(spark, [month], path)
    return result(spark, path)
