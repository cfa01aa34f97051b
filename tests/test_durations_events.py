"""Wrapped durations, plausibility, clock slices and replayed events on hand-worked trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators import events as EV
from tripflow.operators import features as feat

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=UTC)


def trips_with_elapsed(spark, seconds):
    rows = [(START, START + dt.timedelta(seconds=s)) for s in seconds]
    return spark.createDataFrame(rows, "pickup_datetime timestamp, dropoff_datetime timestamp")


def test_wrapped_duration_and_plausibility(spark):
    elapsed = [-30, 0, 60, 61, 3599, 3600, 87000, -85800]
    out = feat.with_durations(trips_with_elapsed(spark, elapsed)).orderBy("elapsed_seconds").collect()
    got = {r["elapsed_seconds"]: r["duration"] for r in out}
    assert got == {-30: 86370, 0: 0, 60: 60, 61: 61, 3599: 3599, 3600: 3600, 87000: 600, -85800: 600}
    kept = feat.plausible_trips(feat.with_durations(trips_with_elapsed(spark, elapsed)))
    assert sorted(r["elapsed_seconds"] for r in kept.collect()) == [-85800, 61, 3599, 87000]


def test_null_times_give_null_durations(spark):
    df = spark.createDataFrame([(START, None)], "pickup_datetime timestamp, dropoff_datetime timestamp")
    r = feat.with_durations(df).first()
    assert r["duration"] is None and r["elapsed_seconds"] is None


def test_clock_slice_wraps_past_midnight(spark):
    base = dt.datetime(2018, 3, 3, tzinfo=UTC)
    drops = [base + dt.timedelta(hours=23, minutes=59, seconds=57), base + dt.timedelta(hours=23, minutes=59, seconds=58),
             base + dt.timedelta(days=1, seconds=2), base + dt.timedelta(days=1, seconds=3)]
    df = spark.createDataFrame([(d,) for d in drops], "dropoff_datetime timestamp")
    secs = sorted(r[0] for r in EV.trips_at_clock(df, "23:59:58", 5).select(F.unix_seconds("dropoff_datetime")).collect())
    assert secs == sorted(int(d.timestamp()) for d in drops[1:3])


def test_rebase_and_event_times(spark):
    df = spark.createDataFrame([(1200,)], "duration bigint").withColumn("dropoff_datetime", F.lit(None).cast("timestamp"))
    anchor = dt.datetime(2024, 1, 1, 14, 18, 39, tzinfo=UTC)
    r = EV.rebase_trips(df, anchor).select(F.unix_seconds("pickup_datetime"), F.unix_seconds("dropoff_datetime")).first()
    assert tuple(r) == (1704117519, 1704118719)


def test_events_beyond_32_bits_raise(spark):
    row = {"vendor_id": "1", "pickup_datetime": dt.datetime(2040, 1, 1, tzinfo=UTC),
           "dropoff_datetime": dt.datetime(2040, 1, 1, 0, 10, tzinfo=UTC), "passenger_count": 1,
           "trip_distance": 1.0, "rate_code": "1", "payment_type": 1.0, "fare_amount": 1.0, "extra": 0.0,
           "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3,
           "total_amount": 1.8, "PULocationID": 1, "DOLocationID": 2}
    schema = ("vendor_id string, pickup_datetime timestamp, dropoff_datetime timestamp, passenger_count int, "
              "trip_distance float, rate_code string, payment_type float, fare_amount float, extra float, "
              "mta_tax float, tip_amount float, tolls_amount float, improvement_surcharge float, "
              "total_amount float, PULocationID int, DOLocationID int")
    df = spark.createDataFrame([tuple(row.values())], schema)
    with pytest.raises(Exception, match="32-bit"):
        EV.trip_events(df).collect()


def test_replay_hour_anchors_after_midnight_on_next_day(spark):
    day = "2024-01-01"
    base = dt.datetime(2018, 3, 3, tzinfo=UTC)
    drops = [base + dt.timedelta(hours=23, minutes=30), base + dt.timedelta(days=1, minutes=10)]
    df = spark.createDataFrame([(d,) for d in drops], "dropoff_datetime timestamp")
    t0 = 23 * 3600 + 1800
    kept = EV.trips_at_clock(df, t0, 3600).select(F.unix_seconds(EV.replay_anchor(day, wrap_from=t0)).alias("a"))
    got = sorted(r["a"] for r in kept.collect())
    d0 = int(dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp())
    assert got == [d0 + 23 * 3600 + 1800, d0 + 86400 + 600]
