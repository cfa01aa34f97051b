"""Topic jobs: message log, numbers and rolling sums, redeliveries, offsets and trip decoding.

Jobs read the topic dumps in ``data_dir``, or the ``source`` they are given: the arguments of
``tripflow.sources.topics.read_topic``, such as ``{"format": "kafka", "kafka.bootstrap.servers": ..., "subscribe": ...}``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.operators import messages as MSG
from tripflow.operators import rolling
from tripflow.session import work_dir
from tripflow.sources import topics
from tripflow.sources.tables import read_named, stream_named
from tripflow.streaming import jobs as SJ
from tripflow.streaming import runner

TOPIC_TABLES = ("trip_messages", "text_messages", "number_messages")
LAKE_SCHEMA = ", ".join(
    f"{c} {t}" for c, t in zip(
        schemas.LAKE_COLUMNS,
        ["string", "date", "date", "int", "float", "string", "string"] + ["float"] * 12 + ["int", "int", "boolean"],
    )
)


def _topic(spark: SparkSession, data_dir: str, name: str, source: dict | None = None) -> DataFrame:
    if source:
        return topics.read_topic(spark, **source)
    return read_named(spark, data_dir, name).select(*[f.name for f in schemas.TOPIC_SCHEMA.fields])


def _all_topics(spark: SparkSession, data_dir: str, source: dict | None) -> DataFrame:
    if source:
        return topics.read_topic(spark, **source)
    frames = [_topic(spark, data_dir, t) for t in TOPIC_TABLES]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def _topic_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                  source: dict | None = None) -> DataFrame:
    if source:
        return topics.read_topic(spark, streaming=True, **source)
    return stream_named(spark, data_dir, name, schemas.TOPIC_SCHEMA, max_files_per_trigger)


def _outputs(spark: SparkSession, label: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if out and checkpoint else work_dir(spark, label)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def message_log(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None,
                source: dict | None = None) -> DataFrame:
    """Stream the text topic into a running log of formatted lines; returns every emitted line."""
    out, checkpoint = _outputs(spark, "message_log", out, checkpoint)
    stream = _topic_stream(spark, data_dir, "text_messages", source=source)
    _await(SJ.start_message_log(stream, out, checkpoint, available_now=True))
    return spark.read.schema("partition int, offset bigint, line string").parquet(out)


def json_numbers(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """Number-topic records with their payload as a bigint, or null when it is not a plain integer."""
    return MSG.json_numbers(_topic(spark, data_dir, "number_messages", source))


def rolling_sum(spark: SparkSession, data_dir: str, n: int = 3, block_size: int = rolling.DEFAULT_BLOCK,
                source: dict | None = None) -> DataFrame:
    """Per partition, in offset order: each number plus the ``n - 1`` before it (copies dropped)."""
    topic = _topic(spark, data_dir, "number_messages", source)
    typed = MSG.dedupe_messages(topic.select("topic", "partition", "offset", MSG.number_value().alias("number")))
    out = rolling.rolling_sum(typed, "number", "offset", ["partition"], n, block_size)
    return out.select("partition", "offset", "number", "rolling_sum")


def rolling_sum_stream(spark: SparkSession, data_dir: str, n: int = 3, out: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                       source: dict | None = None, rows_per_file: int = topics.REPLAY_ROWS) -> DataFrame:
    """Streamed rolling sums with checkpointed per-partition state; returns every emitted row.

    The stored topic is replayed in offset order from a sorted copy beside the checkpoint, ``rows_per_file`` to a file.
    """
    out, checkpoint = _outputs(spark, "rolling_sum", out, checkpoint)
    if source:
        stream = topics.read_topic(spark, streaming=True, **source)
    else:
        stored = _topic(spark, data_dir, "number_messages").select("partition", "offset", "value")
        stream = topics.replay_topic(stored, f"{checkpoint.rstrip('/')}_replay", max_files_per_trigger, rows_per_file)
    _await(SJ.start_rolling_sum(stream, out, checkpoint, n, available_now=True))
    return spark.read.schema("partition int, offset bigint, number bigint, rolling_sum bigint").parquet(out)


def dedupe_messages(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """Every record of the topic dumps once per (topic, partition, offset)."""
    return MSG.dedupe_messages(_all_topics(spark, data_dir, source))


def land_topics(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None,
                topics_to_land: list[str] | None = None, source: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every record of the subscribed topics once in a table by ``day``, from the oldest record on.

    ``source`` holds a stream source's ``format`` and options; by default the three stored topics are read as one stream.
    ``topics_to_land`` names the topics, by default all.  With the same ``out`` and ``checkpoint``, the next run goes on
    where the last one stopped.  Returns the landed table.
    """
    out, checkpoint = _outputs(spark, "landed_topics", out, checkpoint)
    if source:
        first = {"startingOffsets": "earliest"} if source.get("format") == "kafka" else {}
        named = {"subscribe": ",".join(topics_to_land)} if first and topics_to_land else {}
        stream = topics.read_topic(spark, streaming=True, **{**first, **named, **source})
    else:
        stream = reduce(DataFrame.unionByName, [_topic_stream(spark, data_dir, t, max_files_per_trigger) for t in TOPIC_TABLES])
    if topics_to_land:
        stream = stream.filter(F.col("topic").isin(topics_to_land))
    _await(SJ.start_landing(stream, out, checkpoint, available_now=True))
    return spark.read.schema(stream.schema.add("day", "date")).parquet(out)


def committed_offsets(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """Per topic partition: distinct records, offset range, resume offset and time range."""
    return MSG.committed_offsets(_all_topics(spark, data_dir, source))


def decode_trip_messages(spark: SparkSession, data_dir: str, out: str | None = None,
                         source: dict | None = None) -> DataFrame:
    """Decode the trip topic once per record; write decoded rows and quarantined ones.

    One pass parses every payload and writes ``<out>`` partitioned by
    ``outcome`` (``decoded`` or ``quarantined`` with its ``reason``).
    Returns the decoded trips.
    """
    out = out or work_dir(spark, "decoded_trips")
    classified = MSG.classify_trip_messages(MSG.dedupe_messages(_topic(spark, data_dir, "trip_messages", source)))
    outcome = F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantined"))
    rows = classified.withColumn("outcome", outcome)
    rows.write.partitionBy("outcome").parquet(out)
    written = spark.read.schema(rows.schema).parquet(out)
    return written.where(F.col("outcome") == "decoded").select(
        "partition", "offset", "timestamp", *schemas.EVENT_COLUMNS
    )


def quarantined_trip_messages(spark: SparkSession, decoded_out: str) -> DataFrame:
    """The quarantined records of a table written by ``decode_trip_messages``."""
    return spark.read.parquet(decoded_out).where(F.col("outcome") == "quarantined").select("partition", "offset", "reason")


def trip_message_rejects(spark: SparkSession, data_dir: str, source: dict | None = None) -> DataFrame:
    """Trip-topic records that cannot be decoded, once each, with the reason."""
    classified = MSG.classify_trip_messages(MSG.dedupe_messages(_topic(spark, data_dir, "trip_messages", source)))
    return MSG.undecodable_trips(classified)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def trip_messages_to_lake(spark: SparkSession, data_dir: str, lake_path: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          source: dict | None = None) -> DataFrame:
    """Append decoded trip events to a lake table, each (partition, offset) once across restarts."""
    lake_path, checkpoint = _outputs(spark, "trip_lake_stream", lake_path, checkpoint)
    stream = _topic_stream(spark, data_dir, "trip_messages", max_files_per_trigger, source)
    _await(SJ.start_trips_to_lake(stream, lake_path, checkpoint, available_now=True))
    appended = spark.read.schema(f"{LAKE_SCHEMA}, file_month string").parquet(lake_path)
    return appended.filter(F.col("file_month").startswith(runner.batch_partition(checkpoint))).drop("file_month")


def zone_day_activity_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                             source: dict | None = None) -> DataFrame:
    """Keep daily pickups and drop-offs per zone current from the trip topic.

    Counts are kept in checkpointed state; each micro-batch replaces the
    output table with the complete current counts.
    """
    out, checkpoint = _outputs(spark, "zone_day_activity", out, checkpoint)
    stream = _topic_stream(spark, data_dir, "trip_messages", max_files_per_trigger, source)
    _await(SJ.start_zone_day_activity(stream, out, checkpoint, available_now=True))
    return spark.read.schema("date date, area_id int, num_dropoff bigint, num_pickup bigint").parquet(out)


def score_trip_messages_stream(spark: SparkSession, data_dir: str, model: PipelineModel, out: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                               source: dict | None = None) -> DataFrame:
    """Predict each ongoing trip's duration as it arrives on the trip topic.

    The model is loaded once by the caller and applied to every micro-batch.
    """
    out, checkpoint = _outputs(spark, "trip_scores", out, checkpoint)
    stream = _topic_stream(spark, data_dir, "trip_messages", max_files_per_trigger, source)
    _await(SJ.start_trip_scoring(stream, model, out, checkpoint, available_now=True))
    return spark.read.parquet(out).select(
        "partition", "offset", *schemas.FEATURES, "prediction"
    )
