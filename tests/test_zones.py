"""Zone counts on hand-worked trips, their laws, and the shape of the plan."""

import datetime as dt

from pyspark.sql import functions as F

from tripflow.operators import zones
from tripflow.plans import zones as zone_jobs

D = dt.date


def trips(spark):
    rows = [
        (D(2018, 1, 1), 41, D(2018, 1, 1), 244, True),
        (D(2018, 1, 1), 41, D(2018, 1, 1), 244, True),
        (D(2018, 1, 1), 244, D(2018, 1, 2), 41, True),
        (D(2018, 1, 2), None, D(2018, 1, 2), None, True),
        (D(2014, 6, 1), None, D(2014, 6, 1), None, False),
    ]
    return spark.createDataFrame(
        rows, "pickup_datetime date, PULocationID int, dropoff_datetime date, DOLocationID int, with_areas boolean"
    )


def test_hand_worked_daily_areas(spark):
    got = {tuple(r) for r in zones.daily_areas(trips(spark)).collect()}
    assert got == {
        (D(2018, 1, 1), 41, None, 2),
        (D(2018, 1, 1), 244, 2, 1),
        (D(2018, 1, 2), 41, 1, None),
        (D(2018, 1, 2), None, 1, 1),
    }


def test_endpoints_and_counts_laws(spark):
    t = trips(spark).where("with_areas")
    ends = zones.trip_endpoints(t)
    assert ends.count() == 2 * t.count()
    assert ends.where("type = 'num_pickup'").count() == t.count()
    pivot = zones.pivot_counts(ends)
    sums = pivot.agg(F.sum("num_pickup"), F.sum("num_dropoff")).first()
    assert sums[0] == sums[1] == t.count()


def test_empty_input_gives_no_rows(spark):
    assert zones.daily_areas(trips(spark).where("false")).count() == 0


def test_plan_has_one_exchange_pruned_scan_and_no_python(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    lake = zone_jobs.lake_rows(spark, small_dir)
    plan = zones.daily_areas(lake)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert plan.count("Exchange") == 1, plan
    assert "Python" not in plan and "BatchEvalPython" not in plan
    # Only layout C reaches the count; its scan reads just the five needed columns.
    assert "raw_trips_legacy" not in plan and "raw_trips_positional" not in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:string,tpep_dropoff_datetime:string,PULocationID:string,DOLocationID:string,source_file:string>" in plan
    assert "PushedFilters: [In(source_file" in plan


def test_daily_areas_table_fails_if_it_exists(spark, small_dir, scratch):
    zone_jobs.daily_areas(spark, small_dir, scratch)
    try:
        zone_jobs.daily_areas(spark, small_dir, scratch)
    except Exception as err:
        assert "already exists" in str(err) or "PATH_ALREADY_EXISTS" in str(err)
    else:
        raise AssertionError("second write should fail")
    again = zone_jobs.daily_areas(spark, small_dir, scratch, mode="overwrite")
    assert again.count() > 0


def test_daily_areas_from_a_written_lake(spark, small_dir, scratch):
    from tripflow.plans import lake as lake_jobs

    lake_jobs.load_trip_lake(spark, small_dir, scratch + "/lake")
    from_lake = zone_jobs.daily_areas(spark, small_dir, scratch + "/a", lake_path=scratch + "/lake")
    from_raw = zone_jobs.daily_areas(spark, small_dir, scratch + "/b")
    assert sorted(map(tuple, from_lake.collect()), key=repr) == sorted(map(tuple, from_raw.collect()), key=repr)
    zoned = lake_jobs.zoned_trips(spark, small_dir, lake_path=scratch + "/lake")
    assert zoned.count() == lake_jobs.zoned_trips(spark, small_dir).count()
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = zones.daily_areas(lake_jobs.read_lake(spark, scratch + "/lake"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(with_areas), EqualTo(with_areas,true)]" in plan
    assert "ReadSchema: struct<pickup_datetime:date,dropoff_datetime:date,PULocationID:int,DOLocationID:int,with_areas:boolean>" in plan


def test_hour_profile_from_a_timed_lake(spark, small_dir, scratch):
    from tripflow.plans import lake as lake_jobs

    lake_jobs.lake_with_times(spark, small_dir, scratch + "/lake")
    a = zone_jobs.zone_hour_profile(spark, small_dir, lake_path=scratch + "/lake")
    b = zone_jobs.zone_hour_profile(spark, small_dir)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    totals = b.agg(F.sum("num_pickup"), F.sum("num_dropoff")).first()
    zoned = lake_jobs.zoned_trips(spark, small_dir).count()
    assert totals[0] == totals[1] == zoned
