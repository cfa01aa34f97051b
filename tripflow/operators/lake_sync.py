"""Keep the trips lake and ``daily_areas`` in line with a changing set of export files.

A run reads every export once to take its fingerprint, and rewrites only the months whose fingerprint changed.  Four
tables belong together:

* the lake, partitioned by export month;
* ``<lake>_files``, a log of the exports that each month was loaded from, whose last entry counts;
* ``<areas>_by_export``, the zone counts that each export month adds;
* ``daily_areas``, their sum, partitioned by the month of the date.

Counts of a changed or withdrawn month are taken away by replacing what it adds, and only dates that it touches are summed
again, so every step can be repeated.  A month is marked as being loaded before anything changes.  The mark keeps the
dates touched before, so the next run completes one that stopped midway, whatever the exports look like by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import lake, normalize, zones
from tripflow.session import work_dir
from tripflow.sources import raw_trips
from tripflow.sources.tables import exists, write_table

LAKE_PARTITION, DATE_PARTITION = "file_month", "date_month"
#: Partition of rows without a date.
NO_DATE = "none"

#: Fingerprint of an export that is not there; one that is being loaded has none.
ABSENT = "absent"

FILES = "file_month string, entry int, fingerprint string, touched array<string>"
COUNTS = "date date, area_id int, num_dropoff bigint, num_pickup bigint"
REPORT = "source_file string, action string, rows_before bigint, rows_after bigint"


def fingerprints(stacked: DataFrame) -> DataFrame:
    """Rows and fingerprint per export month of stacked raw rows.

    The fingerprint sums two hashes of every row, so the order of rows does not matter and repeated rows do.
    """
    # A null leaves a hash as it is, so each cell is followed by whether it is null.
    cells = [x for c in sorted(set(stacked.columns) - {"source_file"}) for x in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return (stacked.groupBy(raw_trips.file_month("source_file").alias(LAKE_PARTITION))
            .agg(F.count("*").alias("rows"), F.concat_ws("/", *sums).alias("fingerprint")))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _replace(df: DataFrame, path: str, column: str, partitions: list[str]) -> None:
    """Replace the named partitions by the rows of ``df``; those it has no rows for become empty."""
    # Written aside first, as the rows may come from the partitions they replace.
    staged = work_dir(df.sparkSession, "staged")
    df.write.parquet(staged)
    rows = df.sparkSession.read.schema(df.schema).parquet(staged)
    held = {r[0] for r in rows.select(column).distinct().collect()}
    write_table(rows.hint("rebalance", F.col(column)), path, mode="overwrite", partition_by=[column],
                partitionOverwriteMode="dynamic", maxRecordsPerFile=5_000_000)
    for name in sorted(set(partitions) - held):
        if exists(df.sparkSession, f"{path}/{column}={name}"):
            write_table(rows.limit(0).drop(column), f"{path}/{column}={name}", mode="overwrite")


def _last_entries(spark: SparkSession, path: str) -> dict:
    log = _read(spark, path, FILES).groupBy(LAKE_PARTITION)
    return {r[LAKE_PARTITION]: r for r in log.agg(F.max("entry").alias("entry"), *[F.max_by(c, "entry").alias(c) for c in ("fingerprint", "touched")]).collect()}


def _log(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, FILES).coalesce(1).write.mode("append").parquet(path)


def daily_areas(spark: SparkSession, areas_path: str) -> DataFrame:
    """The current ``daily_areas`` rows."""
    return _read(spark, areas_path, f"{COUNTS}, {DATE_PARTITION} string").drop(DATE_PARTITION)


def sync_lake(spark: SparkSession, legacy: DataFrame, positional: DataFrame, zoned: DataFrame, lake_path: str, areas_path: str) -> DataFrame:
    """Bring lake and ``daily_areas`` in line with the given raw rows of all present exports.

    Returns a row per export present now or in the lake: ``source_file``, ``action`` (added, removed, changed or
    unchanged), and its rows in the lake before and after.  The names of months, a few hundred at most, pass through the
    driver; rows do not.
    """
    layouts = {"A": legacy, "B": positional, "C": zoned}
    raw = [raw_trips.select_layout_files(df, layout) for layout, df in layouts.items()]
    files_path, added_path = f"{lake_path.rstrip('/')}_files", f"{areas_path.rstrip('/')}_by_export"

    now = {r[LAKE_PARTITION]: r for r in fingerprints(normalize.union_layouts(*raw, keep=("source_file",))).collect()}
    known = _last_entries(spark, files_path)
    stored = _read(spark, lake_path, f"{LAKE_PARTITION} string").filter(F.col(LAKE_PARTITION).rlike("^[0-9]{4}-[0-9]{2}$"))
    before = {r[0]: r[1] for r in stored.groupBy(LAKE_PARTITION).count().collect()}

    months = sorted({*now, *known, *before})
    there = {m: now[m]["fingerprint"] if m in now else ABSENT for m in months}
    pending = [m for m in months if m not in known or known[m]["fingerprint"] != there[m]]
    if pending:
        _load(spark, raw, pending, known, there, lake_path, areas_path, files_path, added_path)

    def row(month: str) -> tuple:
        old, new = before.get(month, 0), now[month]["rows"] if month in now else 0
        action = "added" if not old else "removed" if not new else "changed" if month in pending else "unchanged"
        return raw_trips.file_name(month), action, old, new

    return spark.createDataFrame([row(m) for m in months if m in now or before.get(m)], REPORT)


def _load(spark: SparkSession, raw: list[DataFrame], pending: list[str], known: dict, there: dict, lake_path: str, areas_path: str,
          files_path: str, added_path: str) -> None:
    def touched_dates() -> dict[str, list[str]]:
        added = _read(spark, added_path, f"{DATE_PARTITION} string, {LAKE_PARTITION} string").filter(F.col(LAKE_PARTITION).isin(pending))
        return {r[0]: r[1] for r in added.groupBy(LAKE_PARTITION).agg(F.collect_set(DATE_PARTITION)).collect()}

    old = touched_dates()
    marks = {m: sorted({*old.get(m, []), *((known[m]["touched"] or []) if m in known else [])}) for m in pending}
    entry = max((r["entry"] for r in known.values()), default=0) + 1
    _log(spark, files_path, [(m, entry, None, marks[m]) for m in pending])

    names = [raw_trips.file_name(m) for m in pending]
    rows = lake.with_file_month(lake.lake_frame(*[df.filter(F.col("source_file").isin(names)) for df in raw], keep=("source_file",)))
    _replace(rows.drop("source_file"), lake_path, LAKE_PARTITION, pending)

    trips = spark.read.schema(rows.drop("source_file").schema).parquet(lake_path).filter(F.col(LAKE_PARTITION).isin(pending) & F.col("with_areas"))
    ends = zones.trip_endpoints(trips, keep=(LAKE_PARTITION,))
    _replace(zones.pivot_counts(ends, keys=(LAKE_PARTITION, "date", "area_id"))
             .withColumn(DATE_PARTITION, F.coalesce(F.date_format("date", "yyyy-MM"), F.lit(NO_DATE))), added_path, LAKE_PARTITION, pending)

    dates = sorted({d for touched in (*marks.values(), *touched_dates().values()) for d in touched})
    added = _read(spark, added_path, f"{COUNTS}, {DATE_PARTITION} string").filter(F.col(DATE_PARTITION).isin(dates))
    _replace(added.groupBy("date", "area_id", DATE_PARTITION).agg(F.sum("num_dropoff").alias("num_dropoff"), F.sum("num_pickup").alias("num_pickup"))
             .select("date", "area_id", "num_dropoff", "num_pickup", DATE_PARTITION), areas_path, DATE_PARTITION, dates)

    _log(spark, files_path, [(m, entry + 1, there[m], None) for m in pending])
