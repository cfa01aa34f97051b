"""Lenient casts from raw text: bad values become null and never stop a job.

Each function takes a string column and returns a typed column.  The text is
validated with a pattern first, so that only the number or date forms the lake
accepts reach Spark's cast (which on its own also accepts forms such as
``1d`` or ``Infinity``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z (the very end of the text): unlike $, it does not also
# match before a final line break.
# Plain decimal numbers: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Decimal numbers with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole numbers: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _year_is_valid(t: Column) -> Column:
    # Year 0000 parses as a proleptic date but never occurs in trip data.
    return F.substring(t, 1, 4) != "0000"


def text_to_date(c: Column | str) -> Column:
    """The valid ``yyyy-MM-dd`` date a trimmed value starts with, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PREFIX_PATTERN) & _year_is_valid(t), F.substring(t, 1, 10).try_cast("date"))


def text_to_utc_timestamp(c: Column | str) -> Column:
    """A trimmed ``yyyy-MM-dd HH:mm:ss`` wall-clock time read in UTC, else null.

    The time is counted in seconds from its parts, which is much faster than
    parsing it with a format and does not depend on the session time zone.
    """
    t = F.trim(_col(c))
    days = F.unix_date(F.substring(t, 1, 10).try_cast("date")).cast("bigint")
    hour, minute, second = (F.substring(t, at, 2).try_cast("int") for at in (12, 15, 18))
    return F.when(
        t.rlike(DATETIME_PATTERN) & _year_is_valid(t),
        F.timestamp_seconds(days * 86400 + hour * 3600 + minute * 60 + second),
    )


def wide_row_timestamp(c: Column | str) -> Column:
    """The same as ``text_to_utc_timestamp``, in a single cast, for rows with many other casts.

    Its generated code is much shorter.  Spark puts the casts of a row into one method, and Java only interprets methods
    beyond 8000 bytes.  The zone is written into the text, so the session time zone does not matter.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DATETIME_PATTERN) & _year_is_valid(t), F.concat(t, F.lit("Z")).try_cast("timestamp_ltz"))


def text_to_int(c: Column | str) -> Column:
    """A trimmed decimal number truncated toward zero, if it fits an int."""
    t = F.trim(_col(c))
    whole = F.substring_index(t, ".", 1)
    truncated = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(t.rlike(DECIMAL_PATTERN), truncated)


def text_to_float(c: Column | str) -> Column:
    """A trimmed decimal or exponent number as a 32-bit float."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("float"))


def text_to_double(c: Column | str) -> Column:
    """A trimmed decimal or exponent number as a 64-bit float."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def text_to_strict_int(c: Column | str) -> Column:
    """Base-10 integer text (sign and digits only, no blanks) that fits an int."""
    t = _col(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def checked_int(c: Column, what: str) -> Column:
    """Narrow a bigint to int, raising instead of wrapping when out of range."""
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        c.between(-(2**31), 2**31 - 1), c.cast("int")
    ).otherwise(F.raise_error(F.format_string(f"{what} %s does not fit a 32-bit int", c)).cast("int"))
