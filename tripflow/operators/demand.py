"""Demand figures from trips: the fleet in use, usual durations by route, and pickups to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import clock

#: Seconds in one block of the fleet's running count.
BLOCK = 3600


def fleet_peaks(trips: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per UTC date: the trips under way on it, their largest number in one second, when that was first, and their time.

    ``trips`` has ``pickup_datetime`` and ``elapsed_seconds`` above 0.  A trip is under way from its pickup second up to,
    but not including, its drop-off second.  Trips are cut at the borders of blocks of ``block`` seconds, a divisor of a
    day, so each block is counted by itself.  Its changes are summed by second first, so a block is never more than
    ``block`` rows, however many trips it has.
    """
    start = clock.epoch_seconds("pickup_datetime")
    pieces = (trips.select(start.alias("start"), (start + F.col("elapsed_seconds")).alias("end"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
              .select("block", F.greatest("start", F.col("block") * block).alias("from"), F.least("end", (F.col("block") + 1) * block).alias("to"), "start"))
    # A piece that begins at midnight is the trip's first on its date, as is the one with the pickup.
    first = (F.col("from") == F.col("start")) | (F.col("from") % clock.DAY_SECONDS == 0)
    begins = F.struct(F.col("from").alias("second"), F.lit(1).alias("change"), first.cast("int").alias("trips"), (F.col("to") - F.col("from")).alias("time"))
    ends = F.struct(F.col("to").alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("trips"), F.lit(0).cast("bigint").alias("time"))
    seconds = (pieces.select("block", F.inline(F.array(begins, ends))).groupBy("block", "second")
               .agg(*[F.sum(c).alias(c) for c in ("change", "trips", "time")]))
    running = F.sum("change").over(Window.partitionBy("block").orderBy("second"))
    # Of equal numbers, the earliest second is the largest by its negative.
    peak = F.max(F.struct("under_way", (-F.col("second")).alias("before")))
    return (seconds.withColumn("under_way", running).groupBy(clock.epoch_date(F.col("block") * block).alias("date"))
            .agg(F.sum("trips").alias("trips"), peak.alias("peak"), F.sum("time").alias("trip_seconds"))
            .select("date", "trips", F.col("peak.under_way").alias("peak"), F.timestamp_seconds(-F.col("peak.before")).alias("peak_time"), "trip_seconds"))


def route_durations(training: DataFrame) -> DataFrame:
    """Usual durations and distances per pair of pickup and drop-off zone, by pickup hour and (hour null) over all hours.

    The median is the smallest value that at least half of the trips don't exceed, the 90th percentile the same for nine
    tenths.  Both are exact.  Equal values of a route and hour are counted first, so a route's task gets a row per
    different value, not per trip.  These counts are dealt into all shuffle partitions, as Spark would
    join small ones until a task holds too many different values.
    """
    route = ["PULocationID", "DOLocationID", "pickup_hour"]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in ("duration", "trip_distance")])
    counts = training.select(*route, F.inline(values)).groupBy(*route, "measure", "value").agg(F.count("*").alias("n"))
    hours = F.explode(F.array("pickup_hour", F.lit(None).cast("int")))
    partitions = int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = counts.repartition(partitions, "PULocationID", "DOLocationID", "measure", "value").withColumn("pickup_hour", hours).groupBy(*route, "measure", "value").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*route, "measure")
    ranked = both.repartition(partitions, *route, "measure").withColumns({"up_to": F.sum("n").over(group.orderBy("value")), "trips": F.sum("n").over(group)})

    def least(measure: str, share: int):
        """The smallest value that ``share`` tenths of the trips don't exceed."""
        return F.min(F.when((F.col("measure") == measure) & (10 * F.col("up_to") >= share * F.col("trips")), F.col("value")))

    return ranked.groupBy(*route).agg(
        F.max("trips").alias("trips"), least("duration", 5).cast("bigint").alias("median_duration"),
        least("duration", 9).cast("bigint").alias("p90_duration"), least("trip_distance", 5).alias("median_distance"))


def shared_rides(trips: DataFrame, wait: int = 600, block: int = clock.DAY_SECONDS) -> DataFrame:
    """Per pair of pickup and drop-off zone: ``trips``, and the most rides of two trips that begin within ``wait`` seconds.

    Trips without a pickup time or a zone are left out.  A run is a series of pickups, each at most ``wait`` after the
    one before; pairing neighbours leaves at most one trip of it alone, which is the best there is.  Runs are found
    within blocks of ``block`` seconds.  Only those near a block's border, two a block at most, are then joined along
    the route, so a busy route is not gathered in one task.
    """
    route = ["PULocationID", "DOLocationID"]

    def runs(rows: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("start")
        begins = F.when(F.col("start") - F.lag("end").over(order) <= wait, 0).otherwise(1)
        return (rows.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order)).groupBy(*within, "run")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")))

    seconds = (trips.select(*route, clock.epoch_seconds("pickup_datetime").alias("start")).dropna()
               .groupBy(*route, "start").agg(F.count("*").alias("n")))
    found = runs(seconds.withColumns({"end": F.col("start"), "block": F.floor(F.col("start") / block)}), *route, "block")
    at_border = (F.col("start") - F.col("block") * block <= wait) | ((F.col("block") + 1) * block - F.col("end") <= wait)
    whole = found.filter(~at_border).select(*route, "n").union(runs(found.filter(at_border), *route).select(*route, "n"))
    return whole.groupBy(*route).agg(F.sum("n").alias("trips"), F.sum(F.expr("n div 2")).alias("shared_rides"))


def forecast_pickups(areas: DataFrame, first_day: dt.date, days: int = 28, weeks: int = 8) -> DataFrame:
    """Expected pickups per zone and day for ``days`` days from ``first_day``, beside the actual ones.

    ``areas`` has the rows of ``daily_areas``.  A zone is expected to have its mean of the last ``weeks`` weeks before,
    days without pickups included, times the weekday's share in the pickups of all zones.  Zones without any earlier
    pickup get no row; null zones and dates are left out.  Nothing from ``first_day`` on is used for the forecast.
    """
    day, span = F.lit(first_day), 7 * weeks
    pickups = areas.filter("area_id is not null and date is not null and num_pickup > 0").select("area_id", "date", "num_pickup")
    past = pickups.filter(F.col("date") < day)
    recent = F.when(F.col("date") >= F.date_sub(day, span), F.col("num_pickup")).otherwise(0)
    # Where the data begins later than the window, only the days since then count.
    known = past.select(F.greatest(F.lit(1), F.least(F.lit(span), F.datediff(day, F.min("date"))))).scalar()
    means = past.groupBy("area_id").agg((F.sum(recent) / known).alias("mean"))

    week = F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")
    totals = past.groupBy(F.dayofweek("date").alias("weekday")).agg(F.sum(recent).alias("total"))
    every = areas.sparkSession.range(1).select(week).join(totals, "weekday", "left").fillna(0, ["total"])
    whole = totals.select(F.sum("total")).scalar()
    shares = every.select("weekday", F.when(whole > 0, 7 * F.col("total") / whole).otherwise(1.0).alias("share"))

    calendar = F.explode(F.sequence(day, F.date_add(day, days - 1))).alias("date")
    return (means.select("area_id", "mean", calendar).withColumn("weekday", F.dayofweek("date")).join(F.broadcast(shares), "weekday")
            .join(pickups, ["area_id", "date"], "left")
            .select("area_id", "date", (F.col("mean") * F.col("share")).alias("forecast"), F.coalesce("num_pickup", F.lit(0)).cast("bigint").alias("actual")))
