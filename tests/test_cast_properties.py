"""The lenient casts against plain-Python statements of the same rules, on generated text."""

import datetime as dt
import re
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.functions import casts

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    whole = re.match(r"[+-]?[0-9]*", t).group(0)
    v = 0 if whole in ("", "+", "-") else int(whole)
    return v if -(2**31) <= v < 2**31 else None


def nearest_float32(text):
    """The float32 nearest to the decimal value (ties to even), as Java's parser gives."""
    d = Decimal(text)
    x = np.float32(float(d))
    if not np.isfinite(x):
        return float(x)
    cands = [x, np.nextafter(x, np.float32(np.inf)), np.nextafter(x, np.float32(-np.inf))]
    return float(min(cands, key=lambda c: (abs(Decimal(float(c)) - d), int(np.array(c).view(np.int32)) & 1)))


def expected_float(s):
    if s is None:
        return None
    t = s.strip(" ")
    return nearest_float32(t) if NUMBER.fullmatch(t) else None


def expected_date(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


numberish = st.text(alphabet="0123456789+-.eE x\n\t", max_size=10)
dates = st.builds(
    lambda y, m, d, rest: f"{y:04d}-{m:02d}-{d:02d}{rest}",
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " 10:00:00", "x", "\n", "T1"]),
)
values = st.lists(st.one_of(numberish, dates, st.none(), st.sampled_from([" 42", "264.0", "1,234.50", "$12.30"])),
                  min_size=20, max_size=120)


@settings(max_examples=8, deadline=None)
@given(values)
def test_casts_follow_the_rules(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(
        "v", casts.text_to_int("v").alias("i"), casts.text_to_float("v").alias("f"), casts.text_to_date("v").alias("d")
    ).collect()
    for r in rows:
        assert r["i"] == expected_int(r["v"]), r
        want = expected_float(r["v"])
        assert (r["f"] is None and want is None) or r["f"] == want, r
        assert r["d"] == expected_date(r["v"]), r
