"""UTC clock arithmetic on timestamps, independent of the session time zone.

Everything is derived from epoch seconds, so hour, date and formatted text are
the UTC wall clock whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (floored)."""
    return F.unix_seconds(_col(ts))


def second_of_day(ts: Column | str) -> Column:
    """Seconds since UTC midnight, 0 to 86399."""
    return F.pmod(epoch_seconds(ts), F.lit(DAY_SECONDS))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return epoch_date(epoch_seconds(ts))


def epoch_date(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(DAY_SECONDS)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of a timestamp, 0 to 23."""
    return F.floor(second_of_day(ts) / 3600).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """UTC minute of a timestamp, 0 to 59."""
    return F.pmod(F.floor(second_of_day(ts) / 60), F.lit(60)).cast("int")


def utc_second(ts: Column | str) -> Column:
    """UTC second of a timestamp, 0 to 59."""
    return F.pmod(second_of_day(ts), F.lit(60)).cast("int")


def utc_text(ts: Column | str) -> Column:
    """UTC time truncated to the second, written ``dd/MM/yyyy HH:mm:ss``."""
    return F.concat(
        F.date_format(utc_date(ts), "dd/MM/yyyy"),
        F.lit(" "),
        F.format_string("%02d:%02d:%02d", utc_hour(ts), utc_minute(ts), utc_second(ts)),
    )


def clock_to_seconds(hms: str) -> int:
    """``HH:mm:ss`` as seconds after midnight."""
    h, m, s = (int(p) for p in hms.split(":"))
    if not (0 <= h < 24 and 0 <= m < 60 and 0 <= s < 60):
        raise ValueError(f"not a time of day: {hms!r}")
    return h * 3600 + m * 60 + s


def wrapped_duration(pickup: Column | str, dropoff: Column | str) -> Column:
    """Drop-off minus pickup in seconds, modulo one day (0 to 86399)."""
    return F.pmod(elapsed_seconds(pickup, dropoff), F.lit(DAY_SECONDS))


def elapsed_seconds(pickup: Column | str, dropoff: Column | str) -> Column:
    """True elapsed seconds from pickup to drop-off; may be negative."""
    return epoch_seconds(dropoff) - epoch_seconds(pickup)
