"""Records in any order, appends to a loaded lake, and results that do not depend on partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripflow.functions.json import parse_document
from tripflow.operators import audit, events
from tripflow.plans import lake, messages
from tripflow.sources import topics
from tripflow.sources.tables import read_named


def test_stream_keeps_records_in_any_order_and_the_loaded_lake(spark, small_dir, scratch):
    data, path = f"{scratch}/data", f"{scratch}/lake"
    topic = read_named(spark, small_dir, "trip_messages")
    # Many small files in random offset order, with the first hundred records delivered again.
    topic.union(topic.limit(100)).repartition(70, F.rand(1)).write.parquet(f"{data}/trip_messages.parquet")
    loaded = lake.load_trip_lake(spark, small_dir, lake_path=path).count()
    streamed = messages.trip_messages_to_lake(spark, data, path, f"{scratch}/cp", max_files_per_trigger=30)
    once = messages.decode_trip_messages(spark, small_dir).count()
    assert streamed.count() == once
    assert lake.read_lake(spark, path).count() == loaded + once
    again = messages.trip_messages_to_lake(spark, data, path, f"{scratch}/cp", max_files_per_trigger=30)
    assert again.count() == once


def test_text_after_a_document_is_invalid(spark):
    texts = ['{"trips": []}', " [1, 2] ", "7", '"a"', "null", "-1.5e3", '{"trips": []} {"x": 1}', '{"trips": []}}', "{}], [{}", "1, 2", "", "1}, {", "tru", "[1"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("ok", parse_document(F.col("t")).isNotNull())
    assert [r.ok for r in rows.orderBy("i").collect()] == [True] * 6 + [False] * 8


def test_anchor_keeps_its_fraction(spark):
    at = dt.datetime(2024, 1, 1, 12, 0, 0, 500_000, tzinfo=dt.timezone.utc)
    trips = spark.createDataFrame([(90,)], "duration int")
    row = events.rebase_trips(trips, at).select(F.unix_micros("dropoff_datetime").alias("end"), F.unix_micros("pickup_datetime").alias("start")).first()
    assert row.end % 1_000_000 == row.start % 1_000_000 == 500_000 and row.end - row.start == 90_000_000


def test_infinite_numbers_are_written_as_null(spark):
    rows = spark.createDataFrame([(float("inf"), 1.5)], "fare float, tip float")
    assert topics.encode_json(rows, ["fare", "tip"], "t").select(F.col("value").cast("string")).first()[0] == '{"fare":null,"tip":1.5}'


def test_digest_tells_which_column_is_null(spark):
    names = ["layout", "source_file", "pickup_datetime", "vendor_id", "rate_code"]
    rows = spark.createDataFrame([("C", "f", None, "1", None), ("C", "f", None, None, "1")], ", ".join(f"{n} string" for n in names))
    assert audit.load_audit(rows, exact=False).first().distinct_rows == 2


def test_audit_tells_rows_apart(spark):
    names = ["layout", "source_file", "pickup_datetime", "vendor_id", "rate_code"]
    # Made-up values that read alike once their columns are joined carelessly.
    odd = [("a,b", "c"), ("a", "b,c"), ("a\\", "b,c"), ("a\\,b", "c"), ("a", None), (None, "a"), ("a", "\\N"), ("a", ""), ("", "a"), (None, None), ("", "")]
    rows = spark.createDataFrame([("C", "f", pickup, *pair) for pair in odd for pickup in (None, "", "a") for _ in range(2)],
                                 ", ".join(f"{n} string" for n in names))
    found = audit.load_audit(rows).first()
    assert (found["rows"], found.distinct_rows) == (6 * len(odd), 3 * len(odd))


def test_mixed_months_make_few_files(spark, small_dir, scratch):
    lake.load_trip_lake(spark, small_dir, lake_path=f"{scratch}/lake")
    files = spark.read.parquet(f"{scratch}/lake").select("file_month", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("file_month").count().agg(F.max("count")).first()[0] <= 2
