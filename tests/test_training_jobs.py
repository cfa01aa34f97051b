"""Training jobs without a fixed expected output: sweep, fit and the current publishing tick."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tripflow.plans import events, training
from tripflow.plans.duckdb_sql import current_trip_events_sql


def test_fit_reports_importances(spark, small_dir, scratch):
    out = training.fit_duration_model(spark, small_dir, n_estimators=5, max_depth=5, model_path=scratch + "/m")
    rows = out.collect()
    assert [r["feature"] for r in rows] == ["trip_distance", "PULocationID", "DOLocationID",
                                           "pickup_hour", "pickup_minute", "pickup_second"]
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert training.load_model(scratch + "/m") is not None


@pytest.mark.parametrize("seconds", [1, 5, 60])
def test_current_trip_events_tick(spark, medium_dir, seconds):
    now = dt.datetime(2024, 3, 5, 17, 42, 10, tzinfo=dt.timezone.utc)
    df = events.current_trip_events(spark, medium_dir, now=now, seconds=seconds)
    assert_same(df, duck(medium_dir), current_trip_events_sql(int(now.timestamp()), seconds))
    assert df.where(F.col("dropoff_datetime") != int(now.timestamp())).count() == 0
