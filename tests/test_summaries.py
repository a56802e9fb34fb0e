"""Periods answered from stored day summaries against the exact figures."""

from __future__ import annotations

import bisect
import datetime as dt

from starload.plans.cleaning import cleaned_lines
from starload.plans.summaries import active_customers, periods, summarize_days


def test_periods_are_close_to_the_lines(spark, mid_dir):
    lines = cleaned_lines(spark, mid_dir).select("load_date", "customerid", "stockcode", "quantity").collect()
    found = active_customers(spark, mid_dir).collect()
    assert {(r.load_date, r.days) for r in found} == {(x.load_date, d) for x in lines for d in (7, 30, 90)}
    for row in found:
        inside = [x for x in lines if row.load_date - dt.timedelta(row.days) < x.load_date <= row.load_date]
        assert row.n == len(inside)
        for name, column in (("customers", "customerid"), ("stockcodes", "stockcode")):
            exact = len({x[column] for x in inside})
            assert abs(row[name] - exact) <= 0.05 * exact
        quantities = sorted(x.quantity for x in inside)
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            first, last = bisect.bisect_left(quantities, row[name]) + 1, bisect.bisect_right(quantities, row[name])
            slack = 0.02 * len(inside) + 1
            assert first <= last and first - slack <= share * len(inside) <= last + slack


def test_no_lines_have_no_periods(spark):
    empty = spark.createDataFrame([], "load_date date, customerid long, stockcode string, quantity long")
    assert periods(summarize_days(empty)).collect() == []
