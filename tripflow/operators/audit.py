"""Load audits: cast failures per file and column, and per-file row accounting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.operators import lake
from tripflow.sources import raw_trips
from tripflow.functions import casts


def cast_failures(stacked: DataFrame) -> DataFrame:
    """Per (source_file, lake column): non-blank raw values the lake's casts turn into null.

    ``stacked`` is normalized text with ``source_file``.  Each row emits only
    its failing (column, value) pairs, which are rare, so the aggregation
    that finds counts and the smallest failing value per group works on
    those pairs alone and the full rows are never shuffled or sorted.
    """
    pairs = []
    for c in schemas.CAST_COLUMNS:
        raw = F.col(c)
        failed = raw.isNotNull() & (F.trim(raw) != "") & lake.lake_column(c, raw).isNull()
        pairs.append(F.when(failed, F.struct(F.lit(c).alias("column"), raw.alias("example"))))
    failing = stacked.select("source_file", F.explode(F.array_compact(F.array(*pairs))).alias("f"))
    return failing.groupBy("source_file", F.col("f.column").alias("column")).agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.min("f.example").alias("example"),
    )


def joined_text(columns: Iterable[str]) -> Column:
    """One text of several columns, equal for two rows only if all of the columns are, with nulls equal.

    Commas and backslashes in a value get a backslash before them, and a null is written ``\\N``.
    """
    def escaped(name: str) -> Column:
        text = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit("\\\\"))
        return F.coalesce(F.replace(text, F.lit(","), F.lit("\\,")), F.lit("\\N"))

    return F.concat_ws(",", *[escaped(c) for c in columns])


def load_audit(stacked: DataFrame, exact: bool = True) -> DataFrame:
    """Per (layout, source_file): rows, loaded rows, null pickups, off-month and distinct rows.

    ``stacked`` is the union of all raw rows (normalized text with ``layout``
    and ``source_file``).  Rows are first grouped by their content, which
    gives the distinct-row count and lets the other counts be summed from the
    group sizes.  Partial aggregation combines copies before the shuffle, so
    a large group of copies is not a hot task.

    With ``exact`` the shuffle carries whole rows, their columns joined to one
    text, which takes much less room than a row of many short texts.
    ``exact=False`` groups by a 96-bit fingerprint of the row instead (two
    independent hashes), which shuffles about 12 bytes per distinct row; two
    different rows then count as one only on a fingerprint collision
    (probability about n^2 / 2^97).
    """
    pickup = casts.text_to_date(F.col("pickup_datetime"))
    month = raw_trips.file_month("source_file")
    selected = F.lit(False)
    for layout in ("A", "B", "C"):
        selected = selected | ((F.col("layout") == layout) & F.col("source_file").isin(raw_trips.layout_file_names(layout)))
    flags = [
        selected.alias("loaded"),
        pickup.isNull().alias("null_pickup"),
        (pickup.isNotNull() & (F.date_format(pickup, "yyyy-MM") != month)).alias("off_month"),
    ]
    if exact:
        keys = ["layout", "source_file", "pickup_datetime"]
        others = joined_text(c for c in stacked.columns if c not in keys)
        grouped = stacked.groupBy(*keys, others.alias("others")).agg(F.count(F.lit(1)).alias("n"))
        flagged = grouped.select("layout", "source_file", "n", *flags)
    else:
        # The hashes skip nulls, so which columns are null goes in as text.
        filled = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in stacked.columns])
        content = [filled, *[F.col(c) for c in stacked.columns]]
        keyed = stacked.select("layout", "source_file", F.xxhash64(*content).alias("_h1"),
                               F.hash(*content).alias("_h2"), *flags)
        flagged = keyed.groupBy("layout", "source_file", "_h1", "_h2", "loaded", "null_pickup", "off_month") \
            .agg(F.count(F.lit(1)).alias("n"))
    return flagged.groupBy("layout", "source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("loaded"), F.col("n")).otherwise(0)).cast("bigint").alias("loaded"),
        F.sum(F.when(F.col("loaded") & F.col("null_pickup"), F.col("n")).otherwise(0)).cast("bigint").alias("null_pickup"),
        F.sum(F.when(F.col("loaded") & F.col("off_month"), F.col("n")).otherwise(0)).cast("bigint").alias("off_month"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )


def late_rows(stacked: DataFrame) -> DataFrame:
    """Loaded raw rows whose pickup date lies outside the month their export file covers.

    ``stacked`` is normalized text with ``layout`` and ``source_file``.  Rows
    are returned with their file, the file's month, the typed pickup date and
    how many months it lies from the file's month (negative when earlier).
    """
    pickup = casts.text_to_date(F.col("pickup_datetime"))
    month = raw_trips.file_month("source_file")
    selected = F.lit(False)
    for layout in ("A", "B", "C"):
        selected = selected | ((F.col("layout") == layout) & F.col("source_file").isin(raw_trips.layout_file_names(layout)))
    typed = stacked.where(selected).select(
        "layout", "source_file", month.alias("file_month"), pickup.alias("pickup_date"),
        F.col("pickup_datetime").alias("raw_pickup"), "vendor_id", "PULocationID", "DOLocationID",
    )
    start = F.to_date(F.concat(F.col("file_month"), F.lit("-01")))
    return typed.where(F.col("pickup_date").isNotNull() & (F.date_format("pickup_date", "yyyy-MM") != F.col("file_month"))) \
        .withColumn("months_off", (F.year("pickup_date") * 12 + F.month("pickup_date")
                                   - F.year(start) * 12 - F.month(start)).cast("int"))
