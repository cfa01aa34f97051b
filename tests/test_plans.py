"""Plan shapes of the main jobs: shuffles, pruned scans and no Python evaluation where none is needed."""

import re

import pytest

from tripflow.operators import lake as L
from tripflow.plans import events, lake, messages, training


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def long_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_lake_rows_need_no_shuffle(spark, small_dir, long_metadata):
    plan = plan_of(L.with_file_month(lake.lake_rows(spark, small_dir, keep=("source_file",))))
    assert "Exchange" not in plan
    assert plan.count("PushedFilters: [In(source_file, [yellow_") == 3
    assert "Python" not in plan


def test_training_table_reads_five_columns(spark, small_dir, long_metadata):
    plan = plan_of(training.training_table(spark, small_dir))
    assert "Exchange" not in plan
    assert ("ReadSchema: struct<tpep_pickup_datetime:string,tpep_dropoff_datetime:string,trip_distance:string,"
            "PULocationID:string,DOLocationID:string>") in plan


def test_decode_shuffles_once_by_record_key(spark, small_dir):
    plan = plan_of(messages.trip_message_rejects(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(topic") == 1
    assert plan.count("Exchange") == 1


def test_audit_shuffles_rows_then_files(spark, small_dir):
    plan = plan_of(lake.lake_load_audit(spark, small_dir))
    assert plan.count("Exchange") == 2
    assert plan.count("HashAggregate") == 4  # partial and final, twice


def test_audit_shuffles_most_columns_as_one_text(spark, small_dir):
    plan = plan_of(lake.lake_load_audit(spark, small_dir))
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(k.count("#") for k in keys) == [2, 4]


def test_code_for_trip_events_gets_compiled(spark, small_dir):
    execution = events.trip_events(spark, small_dir)._jdf.queryExecution()
    code = execution.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # Java only interprets longer methods
