"""The number and login-time rules against plain-Python readings of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerlens.functions import coerce as K

# Decimal literals and times use ASCII digits only (Python's \d would also accept other scripts).
LITERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?")


def python_number(text):
    if text is None:
        return None
    core = text.strip(" \t\n\r\f\v")
    return float(core) if LITERAL.fullmatch(core) else None


def python_login(text):
    if text is None:
        return None
    m = TIME.fullmatch(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ \t]{0,2}\Z"),
    st.from_regex(r"\A[ \t]?[+-]?\d{1,3}[ \t]?\Z"),
    st.sampled_from(["", "NaN", "inf", "-inf", "x", "1,5", "0x1", ".", "-", "1e", "e3", " . ", "1.2.3"]),
)

login_text = st.one_of(
    st.none(),
    st.builds(lambda y, mo, d, tail: f"{y:04d}-{mo:02d}-{d:02d}{tail}",
              st.integers(0, 2999), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 00:00:00", "T12:30:59", " 23:59:60", " 24:00:00", " 07:08:09.5",
                               " 07:08:09.1234567", "Z", " 1:2:3"])),
    st.sampled_from(["", "never", "0000-00-00 00:00:00", "2024/01/02"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=25))
def test_number_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(K.parse_number("s")).collect()]
    assert got == [python_number(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(login_text, min_size=1, max_size=25))
def test_login_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    # Compared as text: a year-0 timestamp has no Python datetime, so it could not be collected as one.
    shown = F.date_format(K.parse_login_time("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    got = [r[0] for r in df.select(shown).collect()]
    want = [None if w is None else w.isoformat(sep=" ", timespec="microseconds") for w in map(python_login, values)]
    # Year 0 has no Python datetime; Spark and the rule both read it as no date at all or a real date.
    for g, w, v in zip(got, want, values):
        if v and v[:4] == "0000":
            continue
        assert g == w, v
