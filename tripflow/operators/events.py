"""Replaying historical trips as ongoing-trip events.

A trip is selected by the time of day of its drop-off, moved so that its
drop-off falls at an anchor time (its pickup one wrapped duration earlier),
and shaped into the 16 typed event fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import casts, clock


def to_timestamp_literal(value: str | dt.datetime) -> Column:
    """A UTC instant given as ``yyyy-MM-dd HH:mm:ss`` text or an aware datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        since = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))
    return casts.text_to_utc_timestamp(F.lit(value))


def day_start(day: str | dt.date) -> int:
    """Epoch seconds of UTC midnight starting ``day``."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


def trips_at_clock(trips: DataFrame, at: str | int, seconds: int = 1) -> DataFrame:
    """Trips from any date whose drop-off second of day lies in ``[at, at + seconds)``, wrapping at midnight."""
    at_s = clock.clock_to_seconds(at) if isinstance(at, str) else int(at)
    offset = F.pmod(clock.second_of_day("dropoff_datetime") - F.lit(at_s), F.lit(clock.DAY_SECONDS))
    return trips.where(offset < seconds)


def rebase_trips(trips: DataFrame, anchor: Column | str | dt.datetime) -> DataFrame:
    """Drop-off at ``anchor``, pickup ``duration`` seconds (wrapped) earlier.

    ``anchor`` is a timestamp column or a UTC instant; ``trips`` must carry a
    non-null ``duration``.
    """
    a = anchor if isinstance(anchor, Column) else to_timestamp_literal(anchor)
    return trips.withColumns({
        "dropoff_datetime": a,
        "pickup_datetime": F.timestamp_micros(F.unix_micros(a) - F.col("duration").cast("bigint") * 1_000_000),
    })


def replay_anchor(day: str | dt.date, wrap_from: int | None = None) -> Column:
    """Anchor on ``day`` at the trip's own drop-off time of day.

    With ``wrap_from``, drop-offs earlier in the day than ``wrap_from``
    seconds land on the next day (a replay window that runs past midnight).
    """
    sod = clock.second_of_day("dropoff_datetime")
    base = F.lit(day_start(day)) + sod
    if wrap_from is not None:
        base = base + F.when(sod < wrap_from, F.lit(clock.DAY_SECONDS)).otherwise(F.lit(0))
    return F.timestamp_seconds(base)


def _int_from_text_or_number(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType.simpleString()
    if dtype == "string":
        return casts.text_to_int(c)
    if dtype in ("float", "double"):
        return c.try_cast("int")
    return c.cast("int")


def trip_events(trips: DataFrame) -> DataFrame:
    """The 16 event fields of rebased trips; times become 32-bit epoch seconds.

    An epoch time beyond the 32-bit range raises an error instead of wrapping.
    """
    out = []
    for name, dtype in schemas.EVENT_FIELDS:
        c = F.col(name)
        if name in ("pickup_datetime", "dropoff_datetime"):
            c = casts.checked_int(clock.epoch_seconds(c), name)
        elif name == "vendor_id":
            c = c.cast("string")
        elif dtype.simpleString() == "int":
            c = _int_from_text_or_number(trips, name)
        else:
            c = c.cast("float")
        out.append(c.alias(name))
    return trips.select(*out)
