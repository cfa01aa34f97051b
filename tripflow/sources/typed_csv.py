"""Typed CSV files: numbers typed by a declared schema (or inferred), two time columns parsed.

This is how ad-hoc trip extracts such as training files arrive: a header,
numeric columns, and pickup and drop-off times written ``yyyy-MM-dd HH:mm:ss``.
Times are read as UTC wall-clock times; unparseable cells become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow.functions import casts
from tripflow.sources.raw_trips import CSV_CELLS

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")


def read_typed_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None,
                   time_columns=TIME_COLUMNS) -> DataFrame:
    """Read header CSV with typed numbers and UTC timestamps for ``time_columns``.

    Pass a ``schema`` for production reads; without one Spark infers the
    number types, which costs an extra pass over the files.  Time columns
    are read as text and parsed here, so a bad cell is null instead of
    failing the read.
    """
    reader = spark.read.options(**CSV_CELLS).option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        if isinstance(schema, str):
            schema = T._parse_datatype_string(schema)
        schema = T.StructType([
            T.StructField(f.name, T.StringType(), True) if f.name in time_columns else f for f in schema.fields
        ])
        reader = reader.schema(schema)
    df = reader.csv(path)
    present = [c for c in time_columns if c in df.columns]
    return df.withColumns({c: casts.text_to_utc_timestamp(df[c].cast("string")) for c in present})
