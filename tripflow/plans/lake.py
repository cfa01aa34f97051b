"""Lake jobs: select raw export files, normalize the three layouts, cast and write the lake."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.operators import audit, lake, lake_sync, normalize, zones
from tripflow.operators import features as feat
from tripflow.session import work_dir
from tripflow.sources import raw_trips
from tripflow.sources.tables import read_named, write_table

log = logging.getLogger(__name__)

LAKE_PARTITION = "file_month"


def _raw(spark: SparkSession, data_dir: str):
    return tuple(read_named(spark, data_dir, schemas.LAYOUT_TABLES[k]) for k in ("A", "B", "C"))


def scan_trip_months(spark: SparkSession, data_dir: str, table: str = "raw_trips_zoned",
                     first: str = "2016-07", last: str = "2018-12") -> DataFrame:
    """Raw rows of one layout's export files for months ``first``..``last``, unchanged."""
    return raw_trips.select_months(read_named(spark, data_dir, table), first, last)


def normalize_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout A raw rows under the lake's column names, as text."""
    return normalize.normalize_legacy(read_named(spark, data_dir, "raw_trips_legacy"))


def normalize_positional_trips(spark: SparkSession, data_dir: str, order: list[str] | None = None) -> DataFrame:
    """Layout B raw rows named by position (or by ``order``), as text."""
    return normalize.normalize_positional(read_named(spark, data_dir, "raw_trips_positional"), order=order)


def normalize_zoned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout C raw rows under the lake's column names, as text."""
    return normalize.normalize_zoned(read_named(spark, data_dir, "raw_trips_zoned"))


def union_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw rows of the three layouts as lake-named text, with ``layout`` and ``source_file``."""
    return normalize.union_layouts(*_raw(spark, data_dir))


def cast_trip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row (all files) typed with the lake's lenient casts."""
    return lake.cast_trips(normalize.union_layouts(*_raw(spark, data_dir)))


def lake_rows(spark: SparkSession, data_dir: str, timed: bool = False, keep=(), csv_folder: str | None = None) -> DataFrame:
    """The lake's rows, lazily: covered files only, normalized, stacked and cast.

    With ``csv_folder`` they come from the CSV exports in that folder instead of the raw tables.
    """
    if csv_folder:
        raw = [raw_trips.read_raw_csv_months(spark, csv_folder, k, *schemas.LAYOUT_MONTHS[k]) for k in ("A", "B", "C")]
    else:
        raw = _raw(spark, data_dir)
    return lake.lake_frame(*raw, timed=timed, keep=keep)


def _write_lake(spark: SparkSession, data_dir: str, lake_path: str | None, mode: str, timed: bool,
                csv_folder: str | None = None) -> DataFrame:
    path = lake_path or work_dir(spark, "lake_timed" if timed else "lake")
    rows = lake.with_file_month(lake_rows(spark, data_dir, timed=timed, keep=("source_file",), csv_folder=csv_folder)).drop("source_file")
    # Tasks may read several months each; gathering the months first keeps it to a few files per month,
    # and a month too large for one task is split.
    write_table(rows.hint("rebalance", F.col(LAKE_PARTITION)), path, mode=mode, partition_by=[LAKE_PARTITION], maxRecordsPerFile=5_000_000)
    written = spark.read.schema(rows.schema).parquet(path)
    log.info("lake schema at %s:\n%s", path, written.schema.treeString())
    return written


def load_trip_lake(spark: SparkSession, data_dir: str, lake_path: str | None = None,
                   mode: str = "errorifexists", csv_folder: str | None = None) -> DataFrame:
    """Write the typed 22-column trips lake (partitioned by export month) and return its rows.

    Reads the raw tables, or the CSV exports in ``csv_folder``.  Fails if the
    lake exists unless ``mode`` says otherwise.
    """
    return _write_lake(spark, data_dir, lake_path, mode, timed=False, csv_folder=csv_folder).select(*schemas.LAKE_COLUMNS)


def load_csv_exports(spark: SparkSession, csv_folder: str, lake_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Load the monthly CSV exports in a folder into the typed trips lake and return its rows.

    All headers are checked first: an export with missing columns stops the load before anything is written.
    """
    return load_trip_lake(spark, csv_folder, lake_path, mode, csv_folder=csv_folder)


def lake_with_times(spark: SparkSession, data_dir: str, lake_path: str | None = None,
                    mode: str = "errorifexists", csv_folder: str | None = None) -> DataFrame:
    """The lake with pickup and drop-off kept as UTC timestamps, so it can feed training."""
    return _write_lake(spark, data_dir, lake_path, mode, timed=True, csv_folder=csv_folder).select(*schemas.LAKE_COLUMNS)


def trip_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (file, lake column): non-blank values of the loaded files that the casts turned null."""
    legacy, positional, zoned = _raw(spark, data_dir)
    selected = [raw_trips.select_layout_files(r, k) for k, r in (("A", legacy), ("B", positional), ("C", zoned))]
    return audit.cast_failures(normalize.union_layouts(*selected))


def lake_load_audit(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Per raw file: rows read, rows loaded, null pickups, off-month pickups and distinct rows."""
    return audit.load_audit(normalize.union_layouts(*_raw(spark, data_dir)), exact=exact)


def lake_month_summary(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Per export month of the lake: trips, fares and tips, mean distance and null pickup share."""
    if lake_path:
        rows = read_lake(spark, lake_path).filter(F.col(LAKE_PARTITION).rlike("^[0-9]{4}-[0-9]{2}$"))  # not what streams added
    else:
        rows = lake.with_file_month(lake_rows(spark, data_dir, keep=("source_file",)))
    return lake.month_summary(rows)


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows whose pickup date lies outside their export file's month, and by how many months."""
    return audit.late_rows(normalize.union_layouts(*_raw(spark, data_dir)))


def reload_trip_month(spark: SparkSession, data_dir: str, month: str = "2018-06",
                      lake_path: str | None = None) -> DataFrame:
    """Rewrite partition ``month`` of the month-partitioned lake from that month's export file.

    Only that partition changes.  Rows are staged and swapped in at commit
    (dynamic partition overwrite), so a stopped run leaves the old partition
    in place and a re-run completes it.  A month whose file has no rows gets
    an empty partition.  Returns the partition's rows after the run.
    """
    layout = raw_trips.layout_for_month(month)
    path = lake_path or work_dir(spark, "lake")
    raw = read_named(spark, data_dir, schemas.LAYOUT_TABLES[layout])
    raw = raw.where(F.col("source_file") == raw_trips.file_name(month))
    rows = lake.cast_trips(normalize.normalize_layout(raw, layout)).withColumn(LAKE_PARTITION, F.lit(month))
    if rows.isEmpty():
        # Nothing to stage: replace the partition folder with an empty table.
        write_table(rows.drop(LAKE_PARTITION), f"{path}/{LAKE_PARTITION}={month}", mode="overwrite")
    else:
        write_table(rows, path, mode="overwrite", partition_by=[LAKE_PARTITION], partitionOverwriteMode="dynamic")
    return spark.read.schema(rows.schema).parquet(path).where(F.col(LAKE_PARTITION) == month)


def sync_trip_lake(spark: SparkSession, data_dir: str, lake_path: str | None = None, areas_path: str | None = None) -> DataFrame:
    """Load added and changed exports into the lake, take out withdrawn ones, and correct ``daily_areas``.

    Other months are not rewritten.  Returns what was done with each export; the next run completes one that stopped.
    """
    return lake_sync.sync_lake(spark, *_raw(spark, data_dir), lake_path or work_dir(spark, "lake"), areas_path or work_dir(spark, "daily_areas"))


def publish_lake_tables(spark: SparkSession, data_dir: str, database: str | None = None, format: str = "parquet",
                        mode: str | None = None) -> DataFrame:
    """Save the lake and its zone counts as catalog tables ``trips`` and ``daily_areas`` of ``database``.

    Without a ``database``, a new one is made.  Without a save ``mode``, it is an error if either table exists, and neither
    is changed.  Zones are counted from the saved trips, so after appending trips they are counted anew.  Returns the
    number of rows, the first and last date and the pickups of both tables.
    """
    if database is None:
        folder = work_dir(spark, "published")
        database = folder.rsplit("/", 1)[-1].replace("-", "_")
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{folder}'")
    trips, areas = (f"`{database}`.`{name}`" for name in ("trips", "daily_areas"))
    taken = [name for name in (trips, areas) if spark.catalog.tableExists(name)]
    if taken and mode is None:
        raise ValueError(f"{' and '.join(taken)} already there; give a save mode to change them")
    lake_rows(spark, data_dir).write.format(format).mode(mode or "errorifexists").saveAsTable(trips)
    counted = zones.daily_areas(spark.table(trips))
    counted.write.format(format).mode("overwrite" if mode == "append" else mode or "errorifexists").saveAsTable(areas)

    def summary(name: str, date: str, pickups: Column) -> DataFrame:
        return spark.table(f"`{database}`.`{name}`").agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date"),
            F.coalesce(F.sum(pickups), F.lit(0)).cast("bigint").alias("pickups"))

    return summary("trips", "pickup_datetime", F.col("with_areas").cast("int")).union(summary("daily_areas", "date", F.col("num_pickup")))


def first_trip_rows(spark: SparkSession, data_dir: str, source_file: str = "yellow_2018-01.csv",
                    n: int = 1_000_000) -> DataFrame:
    """The first ``n`` rows of one layout C export file, ordered by all its columns as text."""
    raw = read_named(spark, data_dir, "raw_trips_zoned").where(F.col("source_file") == source_file)
    return feat.first_rows(raw, n, order_by=schemas.ZONED_COLUMNS)


def read_lake(spark: SparkSession, lake_path: str, timed: bool = False) -> DataFrame:
    """A written lake table's 22 columns (its ``file_month`` partitions stay prunable)."""
    template = lake.cast_trips(spark.createDataFrame([], schemas.text_schema(schemas.LAKE_COLUMNS[:-1]))
                               .withColumn("with_areas", F.lit(None).cast("boolean")), timed=timed)
    schema = template.schema.add(LAKE_PARTITION, "string")
    return spark.read.schema(schema).parquet(lake_path)


def zoned_trips(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Lake trips with zone ids.

    From the raw exports the coordinate layouts are pruned from the plan;
    from a written lake (``lake_path``) the flag filter is pushed into the scan.
    """
    trips = read_lake(spark, lake_path).select(*schemas.LAKE_COLUMNS) if lake_path else lake_rows(spark, data_dir)
    return lake.zoned_trips(trips)
