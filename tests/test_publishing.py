"""Catalog tables, training from CSV, promoted models and their decay."""

import pytest

from tests.compare import spark_rows
from tripflow import schemas
from tripflow.plans import lake, training
from tripflow.sources.tables import read_named


def test_published_tables(spark, small_dir, scratch):
    spark.sql(f"CREATE DATABASE published_test LOCATION '{scratch}/db'")
    first = lake.publish_lake_tables(spark, small_dir, "published_test")
    rows = {r.table_name: r for r in first.collect()}
    assert rows["trips"].pickups == rows["daily_areas"].pickups > 0
    assert spark_rows(spark.table("published_test.trips")) == spark_rows(lake.lake_rows(spark, small_dir))
    assert spark.table("published_test.trips").columns == schemas.LAKE_COLUMNS
    assert spark_rows(lake.publish_lake_tables(spark, small_dir, format="orc")) == spark_rows(first)
    # With only one of the tables there, the other is not made.
    spark.sql("DROP TABLE published_test.trips")
    with pytest.raises(ValueError, match="daily_areas"):
        lake.publish_lake_tables(spark, small_dir, "published_test")
    assert not spark.catalog.tableExists("published_test.trips")
    spark.sql("DROP DATABASE published_test CASCADE")


def test_later_exports_do_not_change_the_frozen_model(spark, small_dir, scratch):
    zoned = read_named(spark, small_dir, "raw_trips_zoned")
    zoned.filter("source_file <> 'yellow_2018-05.csv'").write.parquet(f"{scratch}/raw_trips_zoned.parquet")
    whole, part = ({r.file_month: (r.trips, round(r.mae, 6), round(r.baseline_mae, 6)) for r in training.model_decay_by_month(
        spark, d, n_estimators=5, max_depth=8).collect()} for d in (small_dir, scratch))
    assert part == {m: v for m, v in whole.items() if m != "2018-05"} and min(whole) >= "2018-01"
    assert sum(n * mae for n, mae, _ in whole.values()) <= 0.5 * sum(n * base for n, _, base in whole.values())
