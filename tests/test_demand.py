"""Fleet peaks, route durations and forecasts against plain counts."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripflow.operators import demand
from tripflow.plans import training, zones

UTC = dt.timezone.utc


def test_peaks_equal_a_count_of_every_second(spark):
    draw = random.Random(6)
    midnight = int(dt.datetime(2018, 3, 2, tzinfo=UTC).timestamp())
    trips = [(midnight + draw.randint(-9000, 9000), draw.choice([61, 600, 3599, draw.randint(61, 3599)])) for _ in range(300)]
    trips += [(midnight - 600, 600), (midnight, 90), (midnight + 5 * 86400, 61)] + trips[:20]
    under_way, crossing, time = Counter(), defaultdict(set), Counter()
    for i, (start, length) in enumerate(trips):
        for second in range(start, start + length):
            day = second // 86400
            under_way[second] += 1
            crossing[day].add(i)
            time[day] += 1
    expected = set()
    for day, found in crossing.items():
        peak, second = max((n, -s) for s, n in under_way.items() if s // 86400 == day)
        expected.add((dt.date(1970, 1, 1) + dt.timedelta(day), len(found), peak, -second, time[day]))
    rows = spark.createDataFrame(trips, "start long, elapsed_seconds long").withColumn("pickup_datetime", F.timestamp_seconds("start"))
    for block in (3600, 600, 86400):
        found = demand.fleet_peaks(rows, block).withColumn("peak_time", F.unix_seconds("peak_time"))
        assert {tuple(r) for r in found.collect()} == expected
    assert demand.fleet_peaks(rows.limit(0)).collect() == []


def test_trip_time_adds_up(spark, small_dir):
    trips = training.trip_durations(spark, small_dir).filter("elapsed_seconds > 60 and elapsed_seconds < 3600")
    assert training.fleet_peak_by_day(spark, small_dir).agg(F.sum("trip_seconds")).first()[0] == trips.agg(F.sum("elapsed_seconds")).first()[0]


def test_route_values_equal_sorted_lists(spark, small_dir):
    table = training.training_table(spark, small_dir).select("PULocationID", "DOLocationID", "pickup_hour", "duration", "trip_distance")
    busy = [(7, 8, h % 3, 100 * (h + 1), float(h)) for h in range(4)] + [(9, 9, 5, 61 + i % 90, i / 100) for i in range(3000)]
    table = table.union(spark.createDataFrame(busy, table.schema))
    groups = defaultdict(list)
    for *route, hour, duration, distance in table.collect():
        groups[*route, hour].append((duration, distance))
        groups[*route, None].append((duration, distance))

    def reach(values, tenths):
        return sorted(values)[-(-len(values) * tenths // 10) - 1]

    expected = {(*key, len(v), reach([d for d, _ in v], 5), reach([d for d, _ in v], 9), reach([m for _, m in v], 5)) for key, v in groups.items()}
    found = demand.route_durations(table).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert (7, 8, None, 4, 200, 400, 1.0) in expected


def test_route_values_are_dealt_into_all_partitions(spark):
    trips = [(i % 40, i % 7, i % 24, 60 + i, i / 10) for i in range(2000)]
    table = spark.createDataFrame(trips, "PULocationID int, DOLocationID int, pickup_hour int, duration long, trip_distance double")
    plan = demand.route_durations(table)._jdf.queryExecution().executedPlan().toString()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert len(re.findall(rf"hashpartitioning\([^)]*, {partitions}\), REPARTITION_BY_NUM", plan)) == 2


@pytest.mark.parametrize("first_day", ["2018-12-01", "2017-05-10"])
def test_forecast_beats_the_last_month(spark, medium_dir, first_day):
    rows = zones.forecast_zone_pickups(spark, medium_dir, first_day).cache()
    areas = zones.daily_areas(spark, medium_dir).filter("area_id is not null and num_pickup > 0").select("area_id", F.date_add("date", 28).alias("date"), "num_pickup")
    assert rows.filter("forecast is null or forecast < 0").isEmpty()
    assert {r[0] for r in rows.groupBy("area_id").count().select("count").distinct().collect()} == {28}
    errors = rows.join(areas, ["area_id", "date"], "left").fillna(0).agg(
        F.sum("actual"), F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)), F.sum(F.pow(F.col("num_pickup") - F.col("actual"), 2))).first()
    assert errors[0] >= 500 and errors[1] <= 0.8 * errors[2], errors


def test_forecast_ignores_what_comes_later(spark):
    day = dt.date(2018, 5, 7)
    past = [(1, day - dt.timedelta(d), 7) for d in range(1, 15)] + [(2, day - dt.timedelta(300), 3), (None, day - dt.timedelta(1), 9), (3, None, 9)]
    later = [(1, day, 100), (4, day, 5)]

    def forecast(rows):
        table = spark.createDataFrame(rows, "area_id int, date date, num_pickup long")
        return {(r.area_id, r.date): (r.forecast, r.actual) for r in demand.forecast_pickups(table, day, weeks=2).collect()}

    before, after = forecast(past), forecast(past + later)
    assert {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in after.items()}
    assert {k[0] for k in after} == {1, 2} and len(after) == 56
    assert before[1, day] == (7.0, 0) and after[1, day] == (7.0, 100) and after[2, day] == (0.0, 0)
    assert forecast([]) == {}


def most_pairs(times, wait):
    """The largest matching of trips at most ``wait`` apart, by trying every partner."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    joined = [1 + most_pairs(rest[:i] + rest[i + 1:], wait) for i, t in enumerate(rest) if abs(t - first) <= wait]
    return max([most_pairs(rest, wait), *joined])


def test_shared_rides_are_the_most_possible(spark):
    draw = random.Random(3)
    routes = {(1, 2): [0, 500, 1000, 5000], (2, 1): [0, 500, 1000, 1500], (3, 3): [86_399, 86_400], (4, 4): [7] * 5, (5, 5): [9]}
    routes |= {(6, i): [draw.randint(-4000, 4000) for _ in range(draw.randint(1, 7))] for i in range(40)}
    rows = [(*route, t) for route, times in routes.items() for t in times]
    odd = [(None, 1, 5), (1, None, 5), (1, 2, None)]
    trips = spark.createDataFrame(rows + odd, "PULocationID int, DOLocationID int, at long").withColumn("pickup_datetime", F.timestamp_seconds("at"))
    for wait, block in ((600, 86400), (600, 1000), (600, 300), (0, 86400)):
        found = {tuple(r) for r in demand.shared_rides(trips, wait, block).collect()}
        assert found == {(*route, len(times), most_pairs(times, wait)) for route, times in routes.items()}
    assert demand.shared_rides(trips.limit(0)).collect() == []
