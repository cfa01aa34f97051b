"""Prediction requests: validation, trip extraction, rejects and scoring.

A request body is one JSON document ``{"trips": [ {six features}, ... ]}``.
Each body is parsed once into a variant; checks and feature extraction read
that value.  Scoring explodes the trips of accepted requests, predicts them
and gathers the predictions back per request in array order.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import json as J
from tripflow.operators import model as M

MISSING_FIELDS = "Missing fields."
INVALID_BODY = "Body is not a JSON document."
NOT_OBJECT = "Body is not a JSON object."
REASON_TEXT = {
    "invalid_json": INVALID_BODY,
    "not_object": NOT_OBJECT,
    "missing_trips": MISSING_FIELDS,
    "trips_not_list": "trips is not a list.",
    "bad_trip": "Some trips are not objects with the six features.",
}


def parsed_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (the parsed body, null if not one JSON document) and ``_is_obj``."""
    parsed = requests.select("*", J.parse_document(F.col(body)).alias("_doc"), J.first_char(F.col(body)).alias("_first"))
    return parsed.select("*", (F.col("_doc").isNotNull() & (F.col("_first") == "{")).alias("_is_obj"))


def _has_keys(keys) -> Column:
    return F.col("_is_obj") & J.has_fields(F.col("_doc"), keys)


def validate_requests(requests: DataFrame, required=("trips",)) -> DataFrame:
    """``request_id, status, error``: 200 when the body is an object with every required key."""
    p = parsed_requests(requests)
    status = F.when(_has_keys(required), F.lit(200)).otherwise(F.lit(400))
    error = (
        F.when(F.col("_doc").isNull(), F.lit(INVALID_BODY))
        .when(~F.col("_is_obj"), F.lit(NOT_OBJECT))
        .when(~_has_keys(required), F.lit(MISSING_FIELDS))
    )
    return p.select("request_id", status.cast("int").alias("status"), error.alias("error"))


def trip_features(element: Column) -> list[Column]:
    """The six features of one trip element, bound by key; wrong JSON types give null.

    An element that is not an object has no members, so all six are null.
    """
    out = [J.json_number(J.field(element, "trip_distance"), "double").alias("trip_distance")]
    for name in schemas.FEATURES[1:]:
        out.append(J.json_int(J.field(element, name)).alias(name))
    return out


def _bad_element(e: Column) -> Column:
    """Not an object, or some feature null (a non-object has no features)."""
    bad = J.json_number(J.field(e, "trip_distance"), "double").isNull()
    for name in schemas.FEATURES[1:]:
        bad = bad | J.json_int(J.field(e, name)).isNull()
    return bad


def classify_requests(requests: DataFrame) -> DataFrame:
    """Per request: the parsed trips array and the first reason it cannot be scored.

    Reasons, in order: ``invalid_json``, ``not_object``, ``missing_trips``,
    ``trips_not_list``, ``bad_trip`` (with ``bad_trips``, the number of
    elements that are not objects or have a null feature).
    """
    p = parsed_requests(requests)
    p = p.select("*", F.when(F.col("_is_obj"), J.as_array(J.field(F.col("_doc"), "trips"))).alias("_trips"))
    bad_count = F.size(F.filter(F.col("_trips"), _bad_element))
    p = p.select("*", F.when(F.col("_trips").isNotNull(), bad_count).alias("_bad"))
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(~F.col("_is_obj"), F.lit("not_object"))
        .when(~_has_keys(["trips"]), F.lit("missing_trips"))
        .when(F.col("_trips").isNull(), F.lit("trips_not_list"))
        .when(F.col("_bad") > 0, F.lit("bad_trip"))
    )
    return p.select(
        "request_id", "_trips", reason.alias("reason"),
        F.when(reason == "bad_trip", F.col("_bad")).cast("int").alias("bad_trips"),
    )


def request_rejects(requests: DataFrame) -> DataFrame:
    """``request_id, reason, bad_trips`` for every request that cannot be scored."""
    c = classify_requests(requests)
    return c.where(F.col("reason").isNotNull()).select("request_id", "reason", "bad_trips")


def request_trips(requests: DataFrame, required=("trips",)) -> DataFrame:
    """One feature row per trip of every valid request whose ``trips`` is an array."""
    p = parsed_requests(requests)
    trips = J.as_array(J.field(F.col("_doc"), "trips"))
    ok = _has_keys(required) & trips.isNotNull()
    exploded = p.where(ok).select("request_id", F.posexplode(trips).alias("position", "_e"))
    return exploded.select("request_id", F.col("position").cast("int"), *trip_features(F.col("_e")))


def score_requests(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """``request_id, status, durations, error``: predictions per trip, in request order.

    Each body is parsed once.  ``posexplode_outer`` turns an accepted request
    into one row per trip and any other request into a single row, every row
    carrying the request's verdict; the rows are scored and grouped back by
    ``request_id`` with a single shuffle.  A bad request never stops the job.
    """
    return scored_with_reasons(requests, model).select("request_id", "status", "durations", "error")


def scored_with_reasons(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """``score_requests`` plus each request's rejection ``reason`` and ``bad_trips``."""
    c = classify_requests(requests)
    rows = c.select(
        "request_id", "reason", "bad_trips",
        F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("_trips"))).alias("position", "_e"),
    ).select("request_id", "reason", "bad_trips", F.col("position").cast("int"), *trip_features(F.col("_e")))
    scored = M.predict_duration(model, rows)
    grouped = scored.groupBy("request_id").agg(
        F.first("reason", ignorenulls=True).alias("reason"),
        F.first("bad_trips", ignorenulls=True).alias("bad_trips"),
        F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "prediction"))).alias("_p"),
    )
    durations = F.transform(F.array_sort(F.col("_p")), lambda x: x["prediction"])
    accepted = F.col("reason").isNull()
    return grouped.select(
        "request_id",
        F.when(accepted, F.lit(200)).otherwise(F.lit(400)).cast("int").alias("status"),
        F.when(accepted, durations).alias("durations"),
        F.when(~accepted, _reason_text(F.col("reason"))).alias("error"),
        "reason", "bad_trips",
    )


def _reason_text(reason: Column) -> Column:
    out = F.lit(None).cast("string")
    for k, v in REASON_TEXT.items():
        out = F.when(reason == k, F.lit(v)).otherwise(out)
    return out


def response_bodies(scored: DataFrame, keep=()) -> DataFrame:
    """``request_id, status, body``: ``{"durations": [...]}`` or ``{"error": text}`` (plus ``keep`` columns)."""
    body = F.when(
        F.col("status") == 200, F.to_json(F.struct(F.col("durations").alias("durations")))
    ).otherwise(F.to_json(F.struct(F.col("error").alias("error"))))
    return scored.select("request_id", "status", body.alias("body"), *keep)
