"""Topic reading and publishing through file dumps, batch and stream."""

from pyspark.sql import functions as F

from tripflow.sources import topics


def test_text_messages_round_trip(spark, scratch):
    rows = spark.createDataFrame([("été",), ("hello",), (None,)], "text string")
    messages = topics.encode_text(rows, "text", "text-demo")
    topics.write_topic(messages.withColumns({
        "partition": F.lit(0), "offset": F.monotonically_increasing_id(),
        "timestamp": F.current_timestamp(),
    }), scratch + "/dump")
    back = topics.read_topic(spark, scratch + "/dump")
    assert back.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert sorted((r["value"] or b"").decode("utf-8") for r in back.collect()) == ["", "hello", "été"]


def test_streamed_publish_is_checkpointed(spark, scratch):
    src = spark.createDataFrame([("1", 2.5), (None, None)], "vendor_id string, fare_amount float")
    src.write.parquet(scratch + "/src")
    stream = spark.readStream.schema(src.schema).parquet(scratch + "/src")
    messages = topics.encode_json(stream, ["vendor_id", "fare_amount"], "ongoing-trips", key="vendor_id")
    query = topics.write_topic(messages, scratch + "/topic", checkpoint=scratch + "/cp")
    query.processAllAvailable()
    query.stop()
    out = {r["key"]: r["value"].decode() for r in spark.read.parquet(scratch + "/topic").collect()}
    assert out == {b"1": '{"vendor_id":"1","fare_amount":2.5}', None: '{"vendor_id":null,"fare_amount":null}'}


def test_topic_dump_streams_with_the_envelope(spark, small_dir):
    stream = topics.read_topic(spark, small_dir, streaming=True, pathGlobFilter="number_messages.parquet")
    assert stream.isStreaming and stream.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
