"""Operators over topic records: decoding, logging, numbers, redeliveries and offsets.

All of them work on batch dumps and on streams alike.  A redelivered record
equals its original in every envelope column, so the key
``(topic, partition, offset)`` identifies a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import casts, clock
from tripflow.functions import json as J
from tripflow.functions.computed import computed_once

RECORD_KEY = ["topic", "partition", "offset"]


def message_log(messages: DataFrame) -> DataFrame:
    """``<dd/MM/yyyy HH:mm:ss> : <text> (offset <n>)`` per record; null for bad text."""
    text = J.utf8_text("value")
    line = F.concat(
        clock.utc_text("timestamp"), F.lit(" : "), text,
        F.lit(" (offset "), F.col("offset").cast("string"), F.lit(")"),
    )
    return messages.select("partition", "offset", line.alias("line"))


def number_value(value_col: str = "value"):
    """A bare JSON integer payload as bigint: trimmed, sign and ASCII digits, fits 64 bits."""
    text = F.regexp_replace(J.utf8_text(value_col), r"^\s+|\s+\z", "")
    return F.when(text.rlike(casts.INTEGER_PATTERN), text.try_cast("bigint"))


def json_numbers(messages: DataFrame) -> DataFrame:
    """Typed number records; payloads that are not plain integers give null."""
    return messages.select("partition", "offset", "timestamp", number_value().alias("number"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Each record once per ``(topic, partition, offset)``.

    Copies are combined before the shuffle by partial aggregation; the key is
    close to unique, so the shuffle is evenly spread.
    """
    return messages.dropDuplicates(RECORD_KEY)


def committed_offsets(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct records, offset range, resume offset and time range."""
    return messages.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def _event_field(name: str, dtype: str):
    v, kind = F.col(f"_m_{name}"), F.col(f"_k_{name}")
    if dtype == "string":
        return J.json_string(v, kind)
    if dtype == "int":
        return J.json_int(v, kind)
    return J.json_number(v, "float", kind)


def classify_trip_messages(messages: DataFrame, keep_document: bool = False) -> DataFrame:
    """Parse ongoing-trip payloads once: the 16 event fields and a rejection ``reason``.

    ``reason`` is null for a decoded trip, else one of ``null_value``,
    ``invalid_utf8``, ``invalid_json``, ``not_object`` or ``missing_fields``.
    A field of the wrong JSON type, or an integer beyond 32 bits, is null.
    ``keep_document`` keeps the parsed payload as ``_doc`` for further fields.

    The work is split into projections (text, document, members, reason, kinds,
    fields); each parsed value is computed once and referenced by later stages,
    also when rows are then filtered by ``reason``.
    """
    texts = messages.select("partition", "offset", "timestamp",
                            F.col("value").isNull().alias("_no_value"), J.utf8_text("value").alias("_text"))
    docs = texts.select("*", J.parse_document(F.col("_text")).alias("_doc"), J.first_char(F.col("_text")).alias("_first"))
    members = docs.select("*", *[J.field(F.col("_doc"), n).alias(f"_m_{n}") for n in schemas.EVENT_COLUMNS])
    has_all = F.lit(True)
    for name in schemas.EVENT_COLUMNS:
        has_all = has_all & F.col(f"_m_{name}").isNotNull()
    reason = (
        F.when(F.col("_no_value"), F.lit("null_value"))
        .when(F.col("_text").isNull(), F.lit("invalid_utf8"))
        .when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(F.col("_first") != "{", F.lit("not_object"))
        .when(~has_all, F.lit("missing_fields"))
    )
    judged = members.select("*", computed_once(reason.alias("reason")))
    kinds = judged.select("*", *[J.json_kind(F.col(f"_m_{n}")).alias(f"_k_{n}") for n in schemas.EVENT_COLUMNS])
    return kinds.select(
        "partition", "offset", "timestamp",
        *[_event_field(n, t.simpleString()).alias(n) for n, t in schemas.EVENT_FIELDS],
        "reason",
        *([F.col("_doc")] if keep_document else []),
    )


def decoded_trips(classified: DataFrame) -> DataFrame:
    """The decoded trips of a classified trip topic (rejection reason dropped)."""
    return classified.where(F.col("reason").isNull()).drop("reason")


def undecodable_trips(classified: DataFrame) -> DataFrame:
    """The records of a classified trip topic that could not be decoded, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def events_to_lake(events: DataFrame) -> DataFrame:
    """Decoded ongoing-trip events as lake rows (dates are the UTC dates of the epoch times)."""
    f = F.col
    return events.select(
        f("vendor_id"),
        clock.epoch_date(f("pickup_datetime").cast("bigint")).alias("pickup_datetime"),
        clock.epoch_date(f("dropoff_datetime").cast("bigint")).alias("dropoff_datetime"),
        f("passenger_count"),
        f("trip_distance"),
        f("rate_code").cast("string").alias("rate_code"),
        F.lit(None).cast("string").alias("store_and_fwd_flag"),
        *[F.lit(None).cast("float").alias(c) for c in schemas.COORDINATE_COLUMNS],
        f("payment_type").cast("float").alias("payment_type"),
        *[f(c) for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                         "improvement_surcharge", "total_amount", "PULocationID", "DOLocationID")],
        F.lit(True).alias("with_areas"),
    )
