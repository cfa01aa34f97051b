"""Bootstrap and split: sizes within their bounds, seeded repeatability, independence from values."""

import math

from pyspark.sql import functions as F
from tripflow.plans import training


def test_bootstrap_bounds_and_seed(spark, medium_dir):
    rows = training.training_table(spark, medium_dir)
    n = rows.count()
    sample = training.bootstrap_sample(spark, medium_dir, 0.1, 7)
    k = sample.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.1 * n) + 1
    again = training.bootstrap_sample(spark, medium_dir, 0.1, 7)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    assert sample.join(rows.distinct(), on=list(rows.columns), how="left_anti").count() == 0


def test_split_bounds_and_independence(spark, medium_dir):
    split = training.split_train_test(spark, medium_dir, 0.3, 3)
    n = split.count()
    test_rows = split.where("side = 'test'").count()
    assert abs(test_rows - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1
    stats = split.agg(F.avg("duration"), F.stddev("duration")).first()
    for side, count in (("test", test_rows), ("train", n - test_rows)):
        mean = split.where(F.col("side") == side).agg(F.avg("duration")).first()[0]
        assert abs(mean - stats[0]) <= 4 * stats[1] / math.sqrt(count)
    again = training.split_train_test(spark, medium_dir, 0.3, 3)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_notebook_set_rows_come_from_the_capped_file(spark, medium_dir):
    out = training.notebook_training_set(spark, medium_dir, n=1_000_000, seed=1)
    capped = training.feat.training_rows(
        training.first_trip_rows(spark, medium_dir, training.NOTEBOOK_FILE, 1_000_000)
    )
    assert out.drop("side").join(capped.distinct(), on=list(capped.columns), how="left_anti").count() == 0


def test_training_table_from_a_timed_lake(spark, small_dir, scratch):
    from tripflow.plans import lake as lake_jobs
    from tripflow.sources import raw_trips

    lake_jobs.lake_with_times(spark, small_dir, scratch + "/lake")
    from_lake = training.training_table(spark, small_dir, lake_path=scratch + "/lake")
    raw = spark.read.parquet(f"{small_dir}/raw_trips_zoned.parquet")
    covered = raw.where(F.col("source_file").isin(raw_trips.layout_file_names("C")))
    from_raw = training.feat.training_rows(covered).withColumn(
        "trip_distance", F.col("trip_distance").cast("float").cast("double"))
    key = lambda r: repr(tuple(r))
    assert sorted(from_lake.collect(), key=key) == sorted(from_raw.collect(), key=key)
