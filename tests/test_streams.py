"""Streaming jobs: exactly-once appends across restarts and results equal to their batch forms."""

import time

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tripflow.plans import events, messages


def publish(spark, df, folder, name):
    # One file per delivery, written in order so modification times rise.
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet", mode="append")
    time.sleep(1.1)


def split_topic(spark, src_dir, name, folder, parts=3):
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    bounds = df.agg(F.min("offset"), F.max("offset")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    chunks = [df.where((F.col("offset") >= bounds[0] + i * step) & (F.col("offset") < bounds[0] + (i + 1) * step))
              for i in range(parts)]
    return chunks


def test_trip_messages_to_lake_once_across_restart(spark, small_dir, scratch):
    data = scratch + "/data"
    chunks = split_topic(spark, small_dir, "trip_messages", data)
    publish(spark, chunks[0], data, "trip_messages")
    lake, cp = scratch + "/lake", scratch + "/cp"
    messages.trip_messages_to_lake(spark, data, lake, cp, max_files_per_trigger=1)
    publish(spark, chunks[1], data, "trip_messages")
    publish(spark, chunks[2].union(chunks[0].limit(5)), data, "trip_messages")  # late redeliveries
    streamed = messages.trip_messages_to_lake(spark, data, lake, cp, max_files_per_trigger=1)
    from tripflow.operators import messages as MSG
    batch = MSG.events_to_lake(messages.decode_trip_messages(spark, small_dir).drop("partition", "offset", "timestamp"))
    assert spark_rows(streamed) == spark_rows(batch)


def test_zone_activity_stream_equals_batch(spark, small_dir, scratch):
    data = scratch + "/data"
    for chunk in split_topic(spark, small_dir, "trip_messages", data):
        publish(spark, chunk, data, "trip_messages")
    streamed = messages.zone_day_activity_stream(spark, data, scratch + "/out", scratch + "/cp", max_files_per_trigger=1)
    from tripflow.operators import messages as MSG
    from tripflow.operators import zones
    lake_rows = MSG.events_to_lake(messages.decode_trip_messages(spark, small_dir).drop("partition", "offset", "timestamp"))
    assert spark_rows(streamed) == spark_rows(zones.daily_areas(lake_rows))


def test_trip_event_stream_round_trip(spark, small_dir, scratch):
    streamed = events.trip_event_stream(spark, small_dir, out=scratch + "/topic", checkpoint=scratch + "/cp")
    batch = events.replayed_events(events._timed(spark, small_dir), events.DEFAULT_DAY)
    assert spark_rows(streamed) == spark_rows(batch)
    again = events.trip_event_stream(spark, small_dir, out=scratch + "/topic", checkpoint=scratch + "/cp")
    assert again.count() == streamed.count()
    published = events.publish_trip_events(spark, small_dir, out=scratch + "/published")
    assert spark_rows(events.decode_events(published)) == spark_rows(batch)
    vendor = F.from_json(F.col("value").cast("string"), "vendor_id string")["vendor_id"]
    mismatched = published.where(~F.decode(F.col("key"), "UTF-8").eqNullSafe(vendor))
    assert mismatched.count() == 0


def test_message_log_restart_resumes(spark, small_dir, scratch):
    data = scratch + "/data"
    chunks = split_topic(spark, small_dir, "text_messages", data)
    publish(spark, chunks[0], data, "text_messages")
    out, cp = scratch + "/out", scratch + "/cp"
    first = messages.message_log(spark, data, out, cp).count()
    for c in chunks[1:]:
        publish(spark, c, data, "text_messages")
    total = messages.message_log(spark, data, out, cp)
    assert first <= total.count() == spark.read.parquet(f"{small_dir}/text_messages.parquet").count()


def test_continuous_query_resumes_after_stop(spark, small_dir, scratch):
    """A long-running log query is stopped and started again on the same checkpoint."""
    from tripflow import schemas
    from tripflow.sources.tables import stream_named
    from tripflow.streaming import jobs as SJ

    data = scratch + "/data"
    chunks = split_topic(spark, small_dir, "text_messages", data)
    publish(spark, chunks[0], data, "text_messages")
    out, cp = scratch + "/out", scratch + "/cp"

    def run_once():
        stream = stream_named(spark, data, "text_messages", schemas.TOPIC_SCHEMA)
        q = SJ.start_message_log(stream, out, cp, processing_time="1 second")
        q.processAllAvailable()
        q.stop()

    run_once()
    first = spark.read.parquet(out).count()
    for c in chunks[1:]:
        publish(spark, c, data, "text_messages")
    run_once()
    total = spark.read.parquet(out)
    assert first == chunks[0].count()
    assert total.count() == spark.read.parquet(f"{small_dir}/text_messages.parquet").count()
    assert total.select("partition", "offset", "line").distinct().count() == total.distinct().count()
