"""Raw CSV exports, month selection, lake writes, month reloads and the incremental zone table."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.operators import daily_table, lake, normalize
from tripflow.plans import lake as lake_jobs
from tripflow.plans import zones as zone_jobs
from tripflow.sources import raw_trips
from tripflow.sources.tables import write_table


def write_csv(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_month_range_and_names():
    assert raw_trips.month_range("2016-11", "2017-02") == ["2016-11", "2016-12", "2017-01", "2017-02"]
    assert len(raw_trips.layout_file_names("A")) == 60
    assert len(raw_trips.layout_file_names("B")) == 18
    assert len(raw_trips.layout_file_names("C")) == 30
    assert raw_trips.layout_for_month("2016-07") == "C"
    with pytest.raises(ValueError):
        raw_trips.layout_for_month("2019-01")


def test_csv_exports_by_layout_and_month(spark, scratch):
    folder = local(scratch) + "/csv"
    zoned_header = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                    "RatecodeID", "store_and_fwd_flag", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
                    "tolls_amount", "improvement_surcharge", "total_amount", "PULocationID", "DOLocationID"]
    row = ["2", "2017-01-05 10:00:00", "2017-01-05 10:20:00", "1", "3.04", "1", "N", "1", "12.5", "0", "0.5", "2",
           "0", "0.3", "15.3", " 42", "264.0"]
    write_csv(folder, "yellow_2017-01.csv", zoned_header, [row, row])
    write_csv(folder, "yellow_2017-02.csv", zoned_header, [row])
    write_csv(folder, "yellow_2019-01.csv", zoned_header, [row])      # outside layout C
    write_csv(folder, "yellow_2017-01.csv.bak", zoned_header, [row])  # not an export name
    raw = raw_trips.read_raw_csv_months(spark, folder, "C", "2017-01", "2017-12")
    files = sorted(r["source_file"] for r in raw.collect())
    assert files == ["yellow_2017-01.csv", "yellow_2017-01.csv", "yellow_2017-02.csv"]
    typed = lake.cast_trips(normalize.normalize_zoned(raw)).first()
    assert (typed["PULocationID"], typed["DOLocationID"], typed["with_areas"]) == (42, 264, True)

    positional = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                  "RateCodeID", "store_and_fwd_flag", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                  "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount"]
    b_row = ["1", "2015-03-01 09:00:00", "2015-03-01 09:10:00", "n/a", "1.2", "1", "N", "-73.9", "40.7", "-73.8",
             "40.6", "2", "7", "0.5", "0.5", "1", "0", "0.3", "9.3"]
    write_csv(folder + "/b", "yellow_2015-03.csv", positional, [b_row])
    b = lake.cast_trips(normalize.normalize_positional(raw_trips.read_raw_csv(spark, folder + "/b/yellow_2015-03.csv", "B"))).first()
    assert b["passenger_count"] is None and b["improvement_surcharge"] == pytest.approx(0.3)
    assert b["payment_type"] == 2.0 and b["PULocationID"] is None and b["with_areas"] is False


def test_lake_from_csv_binds_columns_by_header(spark, scratch):
    folder = local(scratch) + "/shuffled"
    values = {c: "1" for c in schemas.ZONED_COLUMNS} | {"payment_type": "2", "total_amount": "15.5", "PULocationID": "140"}
    for month, header in (("2017-01", schemas.ZONED_COLUMNS), ("2017-02", schemas.ZONED_COLUMNS[::-1]), ("2017-03", ["note", *schemas.ZONED_COLUMNS])):
        write_csv(folder, f"yellow_{month}.csv", header, [[values.get(c, "") for c in header]])
    rows = lake_jobs.load_trip_lake(spark, "unused", scratch + "/csv_lake", csv_folder=folder).collect()
    assert [(r["payment_type"], r["total_amount"], r["PULocationID"]) for r in rows] == [(2.0, 15.5, 140)] * 3
    write_csv(folder, "yellow_2017-04.csv", schemas.ZONED_COLUMNS[1:], [])
    with pytest.raises(ValueError, match="VendorID"):
        raw_trips.read_raw_csv_months(spark, folder, "C", "2017-04", "2017-04")


def test_headers_are_read_without_jobs_per_file(spark, scratch):
    folder = local(scratch) + "/many"
    columns = schemas.ZONED_COLUMNS
    for month in raw_trips.month_range("2017-01", "2017-06"):
        header = columns if month < "2017-04" else columns[::-1]
        write_csv(folder, f"yellow_{month}.csv", header, [[month if c == "VendorID" else "1" for c in header]])
    spark.sparkContext.setJobGroup("headers", "")
    rows = raw_trips.read_raw_csv_months(spark, folder, "C", "2017-01", "2017-12")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs) == 1  # it lists the files
    assert sorted(r.VendorID for r in rows.collect()) == raw_trips.month_range("2017-01", "2017-06")


def test_odd_headers(spark, scratch):
    folder = local(scratch) + "/headers"
    os.makedirs(folder)
    odd = {  # made-up headers
        "\ufeffA,B \r\n1,2\r\n": ("a", "b"),
        '\n\n"A\nx", "B""",\n1,2,3\n': ("a\nx", '"b"""', ""),
        "É": ("é",),
        "": (),
    }
    for k, (text, names) in enumerate(odd.items()):
        for name, opened in ((f"{k}.csv", open), (f"{k}.csv.gz", gzip.open)):
            with opened(f"{folder}/{name}", "wt", encoding="utf-8", newline="") as f:
                f.write(text)
            assert raw_trips._header(spark, f"{folder}/{name}") == names


def test_legacy_and_positional_union_types(spark):
    legacy = spark.createDataFrame([tuple(["AVC", "2012-01-01 10:00:00", "2012-01-01 10:05:00", "1", "1.0", "1", None,
                                           "-73.9", "40.7", "-73.8", "40.6", "CSH", "5", "0.5", "0.5", "0", "0", "6",
                                           "yellow_2012-01.csv"])],
                                   schemas.text_schema(schemas.LEGACY_COLUMNS + ["source_file"]))
    out = lake.cast_trips(normalize.union_layouts(legacy, None, None)).first()
    assert out["improvement_surcharge"] == 0.0 and out["extra"] == 0.5 and out["payment_type"] is None


def test_positional_order_parameter(spark):
    order = list(reversed(schemas.TRIP_COLUMNS))
    raw = spark.createDataFrame([tuple(str(i) for i in range(19)) + ("f",)],
                                schemas.text_schema(schemas.POSITIONAL_COLUMNS + ["source_file"]))
    out = normalize.normalize_positional(raw, order=order).first()
    assert out["total_amount"] == "0" and out["vendor_id"] == "18"


def test_reload_month_is_repeatable_and_local(spark, small_dir, scratch):
    lake_path = scratch + "/lake"
    lake_jobs.load_trip_lake(spark, small_dir, lake_path)
    before = spark.read.parquet(lake_path).groupBy("file_month").count().collect()
    first = lake_jobs.reload_trip_month(spark, small_dir, "2018-06", lake_path).count()
    second = lake_jobs.reload_trip_month(spark, small_dir, "2018-06", lake_path).count()
    after = spark.read.parquet(lake_path).groupBy("file_month").count().collect()
    assert first == second == dict((r[0], r[1]) for r in before)["2018-06"]
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    assert lake_jobs.reload_trip_month(spark, small_dir, "2016-07", lake_path).count() > 0


def test_reload_month_without_file_leaves_empty_partition(spark, small_dir, scratch):
    lake_path = scratch + "/lake"
    lake_jobs.load_trip_lake(spark, small_dir, lake_path)
    assert spark.read.parquet(lake_path).where("file_month = '2018-06'").count() > 0
    before = {r[0]: r[1] for r in spark.read.parquet(lake_path).groupBy("file_month").count().collect()}
    # The same tables without the month's export file.
    data = scratch + "/data"
    for name in ("raw_trips_legacy", "raw_trips_positional", "raw_trips_zoned"):
        raw = spark.read.parquet(f"{small_dir}/{name}.parquet")
        raw.where(F.col("source_file") != "yellow_2018-06.csv").write.parquet(f"{data}/{name}.parquet")
    assert lake_jobs.reload_trip_month(spark, data, "2018-06", lake_path).count() == 0
    after = {r[0]: r[1] for r in spark.read.parquet(lake_path).groupBy("file_month").count().collect()}
    assert after.pop("2018-06", 0) == 0
    before.pop("2018-06")
    assert after == before


def test_lake_write_fails_if_it_exists(spark, small_dir, scratch):
    lake_jobs.load_trip_lake(spark, small_dir, scratch + "/lake")
    with pytest.raises(Exception):
        lake_jobs.load_trip_lake(spark, small_dir, scratch + "/lake")
    assert lake_jobs.load_trip_lake(spark, small_dir, scratch + "/lake", mode="overwrite").count() > 0


def test_upsert_equals_bulk_and_is_idempotent(spark, medium_dir, scratch):
    trips = lake_jobs.lake_rows(spark, medium_dir, keep=("source_file",))
    months = raw_trips.month_range("2016-07", "2017-03")
    path = scratch + "/daily"
    daily_table.create_table(spark, trips, months[:-2], path)
    daily_table.upsert_month(spark, trips, months[-2], path)
    once = sorted(map(tuple, daily_table.upsert_month(spark, trips, months[-1], path).collect()), key=repr)
    again = sorted(map(tuple, daily_table.upsert_month(spark, trips, months[-1], path).collect()), key=repr)
    bulk_path = scratch + "/bulk"
    bulk = sorted(map(tuple, daily_table.create_table(spark, trips, months, bulk_path).collect()), key=repr)
    assert once == again == bulk
    merged = {r[0] for r in daily_table.merged_months(spark, path).collect()}
    assert merged == set(months)


def test_months_without_trips_are_listed_as_merged(spark, small_dir, scratch):
    trips = lake_jobs.lake_rows(spark, small_dir, keep=("source_file",))
    without = trips.where(F.col("source_file") != "yellow_2016-09.csv")
    path = scratch + "/daily"
    before = sorted(map(tuple, daily_table.create_table(spark, without, ["2016-07", "2016-08"], path).collect()), key=repr)
    after = sorted(map(tuple, daily_table.upsert_month(spark, without, "2016-09", path).collect()), key=repr)
    assert after == before
    assert {r[0] for r in daily_table.merged_months(spark, path).collect()} == {"2016-07", "2016-08", "2016-09"}


def test_write_table_partitioned(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string")
    write_table(df, scratch + "/t", partition_by=["p"])
    assert sorted(r["x"] for r in spark.read.parquet(scratch + "/t").where("p = 'b'").collect()) == [2]


def test_audit_fingerprint_mode_matches_exact(spark, medium_dir):
    exact = sorted(map(tuple, lake_jobs.lake_load_audit(spark, medium_dir).collect()))
    hashed = sorted(map(tuple, lake_jobs.lake_load_audit(spark, medium_dir, exact=False).collect()))
    assert exact == hashed


def test_upsert_from_a_written_lake_reads_one_partition(spark, small_dir, scratch):
    lake_jobs.load_trip_lake(spark, small_dir, scratch + "/lake")
    lake_rows = lake_jobs.read_lake(spark, scratch + "/lake")
    raw_rows = lake_jobs.lake_rows(spark, small_dir, keep=("source_file",))
    months = raw_trips.month_range("2016-07", "2016-12")
    daily_table.create_table(spark, lake_rows, months[:-1], scratch + "/a")
    from_lake = zone_jobs.daily_areas_upsert(spark, small_dir, months[-1], scratch + "/a", lake_path=scratch + "/lake")
    daily_table.create_table(spark, raw_rows, months, scratch + "/b")
    assert sorted(map(tuple, from_lake.collect()), key=repr) == \
        sorted(map(tuple, daily_table.result(spark, scratch + "/b").collect()), key=repr)
    plan = daily_table._month_counts(lake_rows, [months[-1]])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_month" in plan


def test_csv_cells_survive_and_bad_exports_stop_the_load(spark, scratch):
    import csv

    # Made-up cells with everything that a CSV file has to quote.
    odd = ['a "b", c', "line\nbreak", "back\\slash\\", " blanks ", "é", '"', ""]
    folder = local(scratch) + "/odd"
    os.makedirs(folder)
    for layout, month in (("B", "2015-02"), ("C", "2017-02")):
        names = raw_trips.raw_columns(layout)
        with open(f"{folder}/yellow_{month}.csv", "w", encoding="utf-8", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([names, *[[cell, *["1"] * (len(names) - 1)] for cell in odd]])
    rows = lake_jobs.load_csv_exports(spark, folder, scratch + "/odd_lake").collect()
    assert sorted(r.vendor_id or "" for r in rows) == sorted(odd * 2) and sum(r.vendor_id is None for r in rows) == 2
    assert all(r.total_amount == 1.0 for r in rows)
    write_csv(folder, "yellow_2015-03.csv", schemas.POSITIONAL_COLUMNS[1:], [])
    with pytest.raises(ValueError, match="18 columns"):
        lake_jobs.load_csv_exports(spark, folder, scratch + "/never")
    assert not os.path.exists(local(scratch) + "/never")
