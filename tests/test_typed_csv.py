"""Typed CSV extracts: declared or inferred number types and UTC times."""

import os

from pyspark.sql import functions as F

from tripflow.sources.typed_csv import read_typed_csv


def write(folder, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


CSV = (
    "pickup_datetime,dropoff_datetime,trip_distance,PULocationID,DOLocationID\n"
    "2018-01-01 14:18:39,2018-01-01 14:38:39,3.04,41,244\n"
    "2018-01-01 23:59:59,not a time,0.5,7,\n"
)


def test_declared_schema(spark, scratch):
    path = write(scratch.replace("file:", ""), CSV)
    df = read_typed_csv(spark, path, "pickup_datetime timestamp, dropoff_datetime timestamp, "
                                     "trip_distance double, PULocationID int, DOLocationID int")
    rows = df.select(F.unix_seconds("pickup_datetime"), F.unix_seconds("dropoff_datetime"), "trip_distance",
                     "PULocationID", "DOLocationID").collect()
    assert tuple(rows[0]) == (1514816319, 1514817519, 3.04, 41, 244)
    assert tuple(rows[1]) == (1514851199, None, 0.5, 7, None)


def test_inferred_schema(spark, scratch):
    path = write(scratch.replace("file:", ""), CSV)
    df = read_typed_csv(spark, path)
    types = dict(df.dtypes)
    assert types["trip_distance"] == "double" and types["PULocationID"] == "int"
    assert types["pickup_datetime"] == "timestamp"
