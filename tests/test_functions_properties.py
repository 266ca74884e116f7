"""Property checks of the shared column functions against plain Python arithmetic."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import ROUND_DOWN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import money_div, month_boundaries, months_before

amounts = st.decimals(min_value=Decimal("-99999999.9999"), max_value=Decimal("99999999.9999"), places=4)


@settings(max_examples=25, deadline=None)
@given(pairs=st.lists(st.tuples(amounts, amounts), min_size=1, max_size=40))
def test_money_division_equals_decimal_truncation(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(19,4), b decimal(19,4)")
    got = [r[0] for r in df.select(money_div(F.col("a"), F.col("b"))).collect()]
    want = [None if b == 0 else (a / b).quantize(Decimal("0.0001"), rounding=ROUND_DOWN) for a, b in pairs]
    assert got == want


@given(
    moment=st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31)),
    months=st.integers(min_value=0, max_value=600),
)
def test_months_before_keeps_the_time_and_clamps_the_day(moment, months):
    back = months_before(moment, months)
    assert (moment.year * 12 + moment.month) - (back.year * 12 + back.month) == months
    assert back.time() == moment.time()
    assert back.day == min(moment.day, calendar.monthrange(back.year, back.month)[1])


@settings(max_examples=10, deadline=None)
@given(
    pairs=st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
            st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_month_boundaries_count_calendar_months(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(month_boundaries(F.col("a"), F.col("b"))).collect()]
    assert got == [(b.year - a.year) * 12 + (b.month - a.month) for a, b in pairs]
