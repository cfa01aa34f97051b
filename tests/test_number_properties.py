"""Bare JSON integer payloads against a plain-Python statement of the rule, on generated bytes."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow import schemas
from tripflow.operators import messages as MSG

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def expected(raw):
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None
    t = text.strip(BLANKS)
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


payloads = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. e\t\n\"x７", max_size=8).map(lambda s: s.encode("utf-8")),
    st.integers(-(2**64), 2**64).map(lambda i: str(i).encode()),
    st.binary(max_size=4),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(payloads, min_size=20, max_size=80))
def test_numbers_follow_the_rule(spark, values):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, v, "numbers", 0, i, ts) for i, v in enumerate(values)]
    got = {r["offset"]: r["number"] for r in MSG.json_numbers(spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected(v), (v, got[i])
