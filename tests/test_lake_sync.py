"""The lake and zone counts after added, changed and withdrawn exports equal a fresh load."""

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tripflow import schemas
from tripflow.operators import lake, lake_sync, zones
from tripflow.plans.lake import read_lake
from tripflow.sources.tables import read_named


@pytest.fixture(scope="module")
def exports(spark, small_dir):
    """Raw rows of a few export months of each layout."""
    raw = [read_named(spark, small_dir, schemas.LAYOUT_TABLES[k]) for k in "ABC"]
    return [df.filter(F.col("source_file").rlike(r"yellow_(2014-0[1-3]|2016-0[1-9]|2017-0[1-5]|2019-01)\.csv")).cache() for df in raw]


def assert_in_line(spark, exports, lake_path, areas_path):
    fresh = lake.lake_frame(*exports)
    assert spark_rows(read_lake(spark, lake_path).select(*schemas.LAKE_COLUMNS)) == spark_rows(fresh)
    assert spark_rows(lake_sync.daily_areas(spark, areas_path)) == spark_rows(zones.daily_areas(fresh))


def actions(report):
    return {r.source_file[7:14]: r.action for r in report.collect() if r.action != "unchanged"}


def test_added_changed_and_withdrawn_exports(spark, exports, scratch):
    legacy, positional, zoned = exports
    paths = f"{scratch}/lake", f"{scratch}/areas"
    earlier = zoned.filter("source_file <> 'yellow_2017-05.csv' and (source_file <> 'yellow_2017-02.csv' or payment_type = '1')")
    first = lake_sync.sync_lake(spark, legacy, positional, earlier, *paths)
    assert set(actions(first).values()) == {"added"}
    assert_in_line(spark, (legacy, positional, earlier), *paths)

    present = zoned.filter("source_file <> 'yellow_2017-03.csv'")
    report = lake_sync.sync_lake(spark, legacy, positional, present, *paths)
    assert actions(report) == {"2017-02": "changed", "2017-03": "removed", "2017-05": "added"}
    counts = {r[0]: r[1] for r in zoned.groupBy("source_file").count().collect()}
    rows = {r.source_file: (r.rows_before, r.rows_after) for r in report.collect()}
    assert rows["yellow_2017-03.csv"] == (counts["yellow_2017-03.csv"], 0)
    assert rows["yellow_2017-04.csv"] == (counts["yellow_2017-04.csv"],) * 2
    assert_in_line(spark, (legacy, positional, present), *paths)

    # Another order of the same rows is no change; one row more is one, even if it repeats another.
    assert actions(lake_sync.sync_lake(spark, legacy, positional, present.orderBy(F.rand(3)), *paths)) == {}
    more = present.union(present.filter("source_file = 'yellow_2017-01.csv'").limit(1))
    assert actions(lake_sync.sync_lake(spark, legacy, positional, more, *paths)) == {"2017-01": "changed"}
    assert_in_line(spark, (legacy, positional, more), *paths)


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_next_run_completes_a_stopped_one(spark, exports, scratch, monkeypatch, writes):
    legacy, positional, zoned = exports
    zoned = zoned.filter("source_file like 'yellow_2017%'")
    none = legacy.limit(0), positional.limit(0)
    paths = f"{scratch}/lake", f"{scratch}/areas"
    lake_sync.sync_lake(spark, *none, zoned, *paths)

    replace, done = lake_sync._replace, []

    def stopping(*args):
        if len(done) == writes:
            raise RuntimeError("stopped")
        done.append(args)
        replace(*args)

    moved = zoned.withColumn("tpep_pickup_datetime", F.when(F.col("source_file") == "yellow_2017-02.csv", "2018-02-03 10:00:00").otherwise(F.col("tpep_pickup_datetime")))
    with monkeypatch.context() as patch:
        patch.setattr(lake_sync, "_replace", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            lake_sync.sync_lake(spark, *none, moved.filter("source_file <> 'yellow_2017-04.csv'"), *paths)
    # By the next run the changed export is back in its first version.
    report = lake_sync.sync_lake(spark, *none, zoned.filter("source_file <> 'yellow_2017-04.csv'"), *paths)
    assert "2017-02" in actions(report)
    assert_in_line(spark, (*none, zoned.filter("source_file <> 'yellow_2017-04.csv'")), *paths)
