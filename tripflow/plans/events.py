"""Trip replay jobs: select trips by drop-off clock, re-time them and publish them as events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import clock
from tripflow.operators import events as EV
from tripflow.operators import features as feat
from tripflow.session import work_dir
from tripflow.sources import topics
from tripflow.sources.tables import read_named, stream_named
from tripflow.streaming import jobs as SJ

DEFAULT_ANCHOR = "2024-01-01 14:18:39"
DEFAULT_DAY = "2024-01-01"
TRIP_TOPIC = "ongoing-trips"


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.timed_trips(read_named(spark, data_dir, "raw_trips_zoned"))


def _with_duration(trips: DataFrame) -> DataFrame:
    return feat.with_durations(trips).where(F.col("duration").isNotNull()).drop("elapsed_seconds")


def trips_at_clock(spark: SparkSession, data_dir: str, at: str = "14:18:39", seconds: int = 1) -> DataFrame:
    """Trips from any date whose drop-off falls in ``[at, at + seconds)`` of the day."""
    return EV.trips_at_clock(_timed(spark, data_dir), at, seconds)


def rebase_trips(spark: SparkSession, data_dir: str, anchor: str | dt.datetime = DEFAULT_ANCHOR) -> DataFrame:
    """Every trip with a duration, its drop-off moved to ``anchor``."""
    return EV.rebase_trips(_with_duration(_timed(spark, data_dir)), anchor)


def trip_events(spark: SparkSession, data_dir: str, anchor: str | dt.datetime = DEFAULT_ANCHOR) -> DataFrame:
    """Every trip with a duration as a typed ongoing-trip event, re-timed to ``anchor``."""
    return EV.trip_events(rebase_trips(spark, data_dir, anchor))


def replayed_events(trips: DataFrame, day: str) -> DataFrame:
    """Events of trips re-timed onto ``day`` at their own drop-off time of day."""
    return EV.trip_events(EV.rebase_trips(_with_duration(trips), EV.replay_anchor(day)))


def trip_event_stream(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, topic: str = TRIP_TOPIC,
                      out: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream arriving zoned trips as JSON events replayed onto ``day`` into a topic folder.

    The sink is exactly-once with its checkpoint, so a stop and restart loses
    and repeats nothing.  Returns the published events, decoded.
    """
    base = work_dir(spark, "trip_events") if not (out and checkpoint) else None
    out = out or f"{base}/topic"
    checkpoint = checkpoint or f"{base}/checkpoint"
    raw = stream_named(spark, data_dir, "raw_trips_zoned", schemas.text_schema(schemas.ZONED_COLUMNS + ["source_file"]),
                       max_files_per_trigger)
    query = SJ.start_trip_event_publisher(raw, day, topic, checkpoint, out, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return decode_events(spark.read.parquet(out))


def decode_events(messages: DataFrame) -> DataFrame:
    """Our own published event messages back into the 16 typed fields."""
    parsed = F.from_json(F.col("value").cast("string"), schemas.EVENT_SCHEMA)
    return messages.select(parsed.alias("e")).select("e.*")


def trip_replay_hour(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, start: str = "14:00:00") -> DataFrame:
    """One hour of drop-offs from ``start`` replayed onto ``day`` (later day past midnight)."""
    t0 = clock.clock_to_seconds(start)
    kept = EV.trips_at_clock(_timed(spark, data_dir), t0, 3600)
    return EV.trip_events(EV.rebase_trips(_with_duration(kept), EV.replay_anchor(day, wrap_from=t0)))


def publish_trip_events(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, topic: str = TRIP_TOPIC,
                        out: str | None = None, format: str = "parquet", **options) -> DataFrame:
    """Encode the events replayed onto ``day`` as keyed JSON messages and publish them.

    ``format="kafka"`` with broker options publishes to a topic; the default
    writes the messages to a folder.  Returns the messages.
    """
    messages = topics.encode_json(replayed_events(_timed(spark, data_dir), day), schemas.EVENT_COLUMNS, topic,
                                  key="vendor_id")
    if format == "kafka":
        topics.write_topic(messages, format="kafka", **options)
        return messages
    out = out or work_dir(spark, "published_events")
    topics.write_topic(messages, out, format=format, **options)
    return spark.read.parquet(out)


def current_trip_events(spark: SparkSession, data_dir: str, now: dt.datetime | str | None = None,
                        seconds: int = 1) -> DataFrame:
    """One publishing tick: trips whose drop-off clock matches ``now``, re-timed to ``now``.

    ``now`` is read once (the current UTC time when omitted).
    """
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now).replace(tzinfo=dt.timezone.utc)
    now = now.astimezone(dt.timezone.utc).replace(microsecond=0)
    at = now.hour * 3600 + now.minute * 60 + now.second
    kept = EV.trips_at_clock(_with_duration(_timed(spark, data_dir)), at, seconds)
    return EV.trip_events(EV.rebase_trips(kept, now))
