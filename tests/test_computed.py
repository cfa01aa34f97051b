"""Text is parsed once per row, also when rows are then filtered, so that Java compiles the generated code."""

import datetime as dt
import re

import pytest

from tripflow import schemas
from tripflow.operators import features as feat
from tripflow.operators import messages as MSG
from tripflow.streaming import jobs

#: Java only interprets methods with more bytes of code.
COMPILED = 8000


@pytest.fixture
def topic(spark):
    # A heartbeat made up for the test.
    row = (None, b"{}", "ongoing-trips", 0, 1, dt.datetime(2024, 1, 1))
    return spark.createDataFrame([row], schemas.TOPIC_SCHEMA)


@pytest.fixture
def longest_method(capsys):
    def measure(df) -> int:
        df.explain("codegen")
        return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
    return measure


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_undecodable_trips(topic, longest_method):
    rejects = MSG.undecodable_trips(MSG.classify_trip_messages(topic))
    assert longest_method(rejects) < COMPILED
    assert [tuple(r) for r in rejects.collect()] == [(0, 1, "missing_fields")]


def test_trips_for_the_lake(topic, longest_method):
    assert longest_method(MSG.events_to_lake(MSG.decoded_trips(MSG.classify_trip_messages(topic)))) < COMPILED


def test_zone_day_counts(topic, monkeypatch):
    # Deliveries are told apart in a stream only; the topic is a table here.
    monkeypatch.setattr(jobs, "first_deliveries", lambda messages: messages)
    assert plan(jobs.zone_day_counts(topic)).count("parseJson") <= 4


def test_training_rows(spark):
    columns = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
               "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
               "PULocationID", "DOLocationID"]
    trip = {"tpep_pickup_datetime": "2018-01-01 23:59:00", "tpep_dropoff_datetime": "2018-01-02 00:09:01", "trip_distance": "1.5",
            "PULocationID": "7", "DOLocationID": "8"}
    rows = feat.training_rows(spark.createDataFrame([tuple(trip.get(c) for c in columns)], ", ".join(f"{c} string" for c in columns)))
    assert plan(rows).count("RLIKE") <= 5
    assert [tuple(r) for r in rows.collect()] == [(1.5, 7, 8, 23, 59, 0, 601)]
