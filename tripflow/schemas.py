"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The lake's 19 trip columns, in lake order.
TRIP_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "rate_code", "store_and_fwd_flag", "pickup_longitude",
    "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]

# The full 22-column lake: trip columns, zone ids and the zone flag.
LAKE_COLUMNS = TRIP_COLUMNS + ["PULocationID", "DOLocationID", "with_areas"]

COORDINATE_COLUMNS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
ZONE_COLUMNS = ["PULocationID", "DOLocationID"]

# Lake casts by column.
DATE_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
INT_COLUMNS = ["passenger_count", "PULocationID", "DOLocationID"]
FLOAT_COLUMNS = [
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
]
TEXT_COLUMNS = ["vendor_id", "rate_code", "store_and_fwd_flag"]
CAST_COLUMNS = DATE_COLUMNS + ["passenger_count"] + FLOAT_COLUMNS + ZONE_COLUMNS

# Raw layouts: the raw column names in stored order (without source_file).
LEGACY_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "rate_code", "store_and_fwd_flag", "pickup_longitude",
    "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "payment_type",
    "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount",
]
POSITIONAL_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RateCodeID", "store_and_fwd_flag", "pickup_longitude",
    "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]
ZONED_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "PULocationID", "DOLocationID",
]
# Layout C names that differ from the lake's.
ZONED_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code",
}

# Months covered by each layout's monthly export files, inclusive.
LAYOUT_MONTHS = {
    "A": ("2010-01", "2014-12"),
    "B": ("2015-01", "2016-06"),
    "C": ("2016-07", "2018-12"),
}
LAYOUT_TABLES = {"A": "raw_trips_legacy", "B": "raw_trips_positional", "C": "raw_trips_zoned"}

# Ongoing-trip event: 16 fields and their types.
EVENT_FIELDS = [
    ("vendor_id", T.StringType()),
    ("pickup_datetime", T.IntegerType()),
    ("dropoff_datetime", T.IntegerType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.FloatType()),
    ("rate_code", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.FloatType()),
    ("extra", T.FloatType()),
    ("mta_tax", T.FloatType()),
    ("tip_amount", T.FloatType()),
    ("tolls_amount", T.FloatType()),
    ("improvement_surcharge", T.FloatType()),
    ("total_amount", T.FloatType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Duration model: features in fixed order, and the label.
FEATURES = ["trip_distance", "PULocationID", "DOLocationID", "pickup_hour", "pickup_minute", "pickup_second"]
LABEL = "duration"

# Message topics as dumped with the broker's envelope.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

# Experiment store: one row per training run.
RUN_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("start_time", T.TimestampType(), True),
    T.StructField("params", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType()), True),
    T.StructField("model_path", T.StringType(), True),
])


def text_schema(columns: list[str]) -> T.StructType:
    """All-string schema, as raw CSV exports are read."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
