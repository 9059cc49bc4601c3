"""Column helpers against plain-Python statements of the same rules, on
generated values including odd ones (blank text, impossible dates, ties at
half a cent, non-ASCII names)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from payweek.functions import clock, money, text

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def expected_check_time(raw):
    if raw is None:
        return None
    s = raw.strip()
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2} (AM|PM)", s):
        try:
            return dt.datetime.strptime(s, "%m/%d/%Y %I:%M %p")
        except ValueError:
            return None
    return None


digits = st.integers(0, 99).map(lambda i: f"{i:02d}")
iso = st.builds(lambda y, mo, d, h, mi, se: f"{y}-{mo}-{d} {h}:{mi}:{se}",
                st.integers(1990, 2030), digits, digits, digits, digits, digits)
us = st.builds(lambda mo, d, y, h, mi, ap: f"{mo}/{d}/{y} {h}:{mi} {ap}",
               digits, digits, st.integers(1990, 2030), digits, digits,
               st.sampled_from(["AM", "PM", "am"]))
check_texts = st.one_of(iso, us, iso.map(lambda s: f"  {s} "), st.text(max_size=12),
                        st.none())


@SETTINGS
@given(st.lists(check_texts, min_size=1, max_size=40))
def test_parse_check_time(spark, values):
    df = one_column(spark, values, "string").select(
        "v", clock.parse_check_time(F.col("v")).alias("ts"))
    for row in df.collect():
        assert row["ts"] == expected_check_time(row["v"]), row["v"]


names = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("Ab cD\t-'éÑ ")), max_size=10))


@SETTINGS
@given(st.lists(st.tuples(names, names), min_size=1, max_size=40))
def test_name_keys(spark, pairs):
    df = spark.createDataFrame(pairs, "first string, last string").select(
        "first", "last", text.name_key(F.col("first")).alias("k"),
        text.name_key_from_parts(F.col("first"), F.col("last")).alias("pk"))
    for r in df.collect():
        assert r["k"] == (None if r["first"] is None else r["first"].lower().replace(" ", ""))
        both = None if r["first"] is None or r["last"] is None else r["first"] + r["last"]
        assert r["pk"] == (None if both is None else both.lower().replace(" ", ""))


amounts = st.one_of(
    st.floats(min_value=-10_000, max_value=10_000, allow_nan=False),
    st.integers(-1_000_000, 1_000_000).map(lambda c: c / 1000 + 0.005),
    st.sampled_from([27.224999999999998, 0.125, 2.675, 1.005, -0.005, 0.0]))


@SETTINGS
@given(st.lists(amounts, min_size=1, max_size=40))
def test_round_cents_half_up_on_shortest_text(spark, values):
    df = one_column(spark, values, "double").select("v", money.round_cents(F.col("v")).alias("c"))
    for r in df.collect():
        want = Decimal(repr(r["v"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r["c"] == want, r["v"]


pay_texts = st.one_of(
    st.floats(min_value=0, max_value=5000, allow_nan=False).map(lambda x: f"${x:,.2f}"),
    st.sampled_from(["TBD", "$", "", " 17.5 ", "N/A", "1e3", "-4", ".5", "5.", "$1,2,3"]),
    st.none())


@SETTINGS
@given(st.lists(pay_texts, min_size=1, max_size=40))
def test_parse_currency(spark, values):
    df = one_column(spark, values, "string").select(
        "v", money.parse_currency(F.col("v")).alias("x"))
    for r in df.collect():
        raw = r["v"]
        cleaned = None if raw is None else raw.replace("$", "").replace(",", "").strip()
        ok = cleaned is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", cleaned)
        assert r["x"] == (float(cleaned) if ok else None), raw
