"""Topics landed once, and rolling sums over stored topics, in any arrangement of files and across restarts."""

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tripflow.plans import messages
from tripflow.sources.tables import read_named


def test_every_record_lands_once(spark, small_dir, scratch):
    data, out = f"{scratch}/data", (f"{scratch}/landed", f"{scratch}/progress")
    halves = {}
    for name in messages.TOPIC_TABLES:
        rows = read_named(spark, small_dir, name)
        # Files in random order; the second half of them arrives after a stop and repeats some records.
        halves[name] = rows.filter("offset % 3 > 0"), rows.filter("offset % 3 = 0").union(rows.limit(50))
        halves[name][0].repartition(9, F.rand(2)).write.parquet(f"{data}/{name}.parquet")
    messages.land_topics(spark, data, *out, max_files_per_trigger=4)
    for name, (_, later) in halves.items():
        later.repartition(5, F.rand(3)).write.mode("append").parquet(f"{data}/{name}.parquet")
    landed = messages.land_topics(spark, data, *out, max_files_per_trigger=2)
    once = spark_rows(messages.dedupe_messages(spark, small_dir))
    assert spark_rows(landed.drop("day")) == once
    assert landed.filter(F.col("day") != F.to_date(F.to_utc_timestamp("timestamp", "America/New_York"))).isEmpty()
    assert spark_rows(messages.land_topics(spark, data, *out).drop("day")) == once


def test_chosen_topics_from_a_source(spark, small_dir, scratch):
    read_named(spark, small_dir, "number_messages").write.parquet(f"{scratch}/topic")
    source = {"format": "parquet", "location": f"{scratch}/topic"}
    assert messages.land_topics(spark, small_dir, source=source, topics_to_land=["other"]).count() == 0
    numbers = messages.land_topics(spark, small_dir, source=source, topics_to_land=["numbers"])
    assert numbers.count() == read_named(spark, small_dir, "number_messages").select("partition", "offset").distinct().count()


@pytest.mark.parametrize("files_per_batch", [1, 7, 64])
def test_rolling_sums_of_a_table_in_many_files(spark, small_dir, scratch, files_per_batch):
    numbers = read_named(spark, small_dir, "number_messages")
    half = numbers.agg(F.percentile_approx("offset", 0.5)).first()[0]
    path, progress = f"{scratch}/data/number_messages.parquet", (f"{scratch}/out", f"{scratch}/progress")
    numbers.filter(F.col("offset") < half).repartition(40, F.rand(1)).write.parquet(path)
    options = {"max_files_per_trigger": files_per_batch, "rows_per_file": 40}
    messages.rolling_sum_stream(spark, f"{scratch}/data", 3, *progress, **options)
    numbers.filter(F.col("offset") >= half).union(numbers.limit(30)).repartition(40, F.rand(2)).write.mode("append").parquet(path)
    sums = messages.rolling_sum_stream(spark, f"{scratch}/data", 3, *progress, **options)
    assert spark_rows(sums) == spark_rows(messages.rolling_sum(spark, small_dir))
