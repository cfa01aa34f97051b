"""Long-running streaming jobs: each builds its streaming DataFrame and starts it.

Every ``start_*`` function takes a streaming source (topic records or raw
trip files), a sink location and a checkpoint folder, and returns the
running ``StreamingQuery``.  ``available_now=True`` processes what is
available and stops (for scheduled runs and tests); otherwise the query
runs until stopped, on Spark's default micro-batch trigger or on
``processing_time``.  Restarting with the same checkpoint resumes after the
last committed micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.functions import clock
from tripflow.functions import json as J
from tripflow.operators import events as EV
from tripflow.operators import features as feat
from tripflow.operators import messages as MSG
from tripflow.operators import model as M
from tripflow.operators import zones
from tripflow.sources import topics
from tripflow.streaming import runner
from tripflow.streaming.deliveries import first_deliveries
from tripflow.streaming.rolling import rolling_sum_stream


def _start(stream: DataFrame, checkpoint: str, path: str | None, available_now: bool,
           processing_time: str | None, **kwargs) -> StreamingQuery:
    return runner.start(stream, checkpoint, path, available_now=available_now, processing_time=processing_time,
                        **kwargs)


def decoded_trip_stream(messages: DataFrame, keep_document: bool = False) -> DataFrame:
    """Trip-topic records once each, decoded into event fields.

    Records may arrive in any order; the state grows by a bit for each.
    """
    needed = messages.select("topic", "partition", "offset", "timestamp", "value")
    return MSG.decoded_trips(MSG.classify_trip_messages(first_deliveries(needed), keep_document=keep_document))


def start_landing(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                  processing_time: str | None = None) -> StreamingQuery:
    """Append every record once, unchanged, to a table partitioned by ``day``, the UTC date of its timestamp."""
    landed = first_deliveries(messages).withColumn("day", clock.utc_date("timestamp"))
    return _start(landed, checkpoint, path, available_now, processing_time, partition_by=["day"])


def start_message_log(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append one formatted log line per text record (redeliveries are logged too)."""
    return _start(MSG.message_log(messages), checkpoint, path, available_now, processing_time)


def start_rolling_sum(messages: DataFrame, path: str, checkpoint: str, n: int = 3, available_now: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append each number record with the sum of it and the ``n - 1`` before it in its partition."""
    numbers = messages.select("partition", "offset", MSG.number_value().alias("number"))
    return _start(rolling_sum_stream(numbers, ["partition"], n), checkpoint, path, available_now, processing_time)


def start_trips_to_lake(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append decoded ongoing trips to a month-partitioned lake table, each (partition, offset) exactly once.

    Every micro-batch becomes one more partition beside the months of the export files.
    """
    rows = MSG.events_to_lake(decoded_trip_stream(messages))
    return _start(rows, checkpoint, None, available_now, processing_time,
                  foreach_batch=runner.append_each_batch(path, checkpoint, "file_month"))


def zone_day_counts(messages: DataFrame) -> DataFrame:
    """Streaming pickups and drop-offs per (UTC date, zone) from the trip topic."""
    events = decoded_trip_stream(messages)
    trips = events.select(
        clock.epoch_date(F.col("pickup_datetime").cast("bigint")).alias("pickup_datetime"),
        clock.epoch_date(F.col("dropoff_datetime").cast("bigint")).alias("dropoff_datetime"),
        "PULocationID", "DOLocationID",
    )
    return zones.pivot_counts(zones.trip_endpoints(trips))


def start_zone_day_activity(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep ``path`` equal to the current zone-day counts (replaced each micro-batch)."""
    return _start(zone_day_counts(messages), checkpoint, None, available_now, processing_time,
                  output_mode="complete", foreach_batch=runner.overwrite_each_batch(path))


def trip_score_rows(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Streaming duration predictions for decoded ongoing trips."""
    events = decoded_trip_stream(messages, keep_document=True)
    pickup = F.timestamp_seconds(F.col("pickup_datetime").cast("bigint"))
    rows = events.select(
        "partition", "offset",
        J.json_number(J.field(F.col("_doc"), "trip_distance"), "double").alias("trip_distance"),
        "PULocationID", "DOLocationID",
        clock.utc_hour(pickup).alias("pickup_hour"),
        clock.utc_minute(pickup).alias("pickup_minute"),
        clock.utc_second(pickup).alias("pickup_second"),
    )
    return M.predict_duration(model, rows)


def start_trip_scoring(messages: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                       available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append a predicted duration for each ongoing trip; the model is loaded once by the caller."""
    return _start(trip_score_rows(messages, model), checkpoint, path, available_now, processing_time)


def replayed_event_messages(raw_zoned: DataFrame, day: str | dt.date, topic: str) -> DataFrame:
    """Raw layout C rows as keyed JSON event messages replayed onto ``day``."""
    trips = feat.with_durations(feat.timed_trips(raw_zoned)).where(F.col("duration").isNotNull())
    events = EV.trip_events(EV.rebase_trips(trips, EV.replay_anchor(day)))
    return topics.encode_json(events, schemas.EVENT_COLUMNS, topic, key="vendor_id")


def start_trip_event_publisher(raw_zoned: DataFrame, day: str | dt.date, topic: str, checkpoint: str,
                               path: str | None = None, format: str = "parquet", available_now: bool = False,
                               processing_time: str | None = None, **options) -> StreamingQuery:
    """Publish arriving raw trips as ongoing-trip events to a broker (``format="kafka"``) or a folder."""
    messages = replayed_event_messages(raw_zoned, day, topic)
    return _start(messages, checkpoint, path, available_now, processing_time, format=format, **options)
