"""Reloading days, days out of order, CSV limits, time zones and days without complete lines."""

from __future__ import annotations

import datetime as dt

import pytest

from starload.operators.calendar import dim_date, dim_date_midnight
from starload.plans import profiles
from starload.schemas import RAW_LINES
from starload.sources.tables import raw_lines


def warehouse_rows(store):
    """Facts and the newest dimensions of a warehouse."""
    last = store.versions("dimcustomer")[-1]
    frames = [store.read("fact_sales").where("load_date > '1900-01-01'")]
    frames += [store.snapshot(t, last) for t in ("dimcustomer", "dimproduct", "dimdate")]
    return [sorted(map(repr, f.collect())) for f in frames]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_calendar_does_not_shift_with_the_time_zone(spark, zone):
    times = [(dt.datetime(2024, 3, 9, 10),), (dt.datetime(2024, 3, 12, 11),)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        sales = spark.createDataFrame(times, "invoicedate timestamp_ntz")
        got = [r.invoicedate for r in dim_date(sales).orderBy("datekey").collect()]
        midnights = [r.invoicedate for r in dim_date_midnight(sales).orderBy("datekey").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, d, 10) for d in (9, 10, 11, 12)]
    assert midnights == [dt.datetime(2024, 3, d) for d in (9, 10, 11, 12)]


def test_reconciliation_keeps_days_without_complete_lines(spark, tmp_path):
    row = lambda day, i, customer: (i, "1", "a", "b", -2, "1/2/2024 8:26", 1.5, customer, "France", "f", dt.date(2024, 1, day))
    table = spark.createDataFrame([row(2, 0, 1.0), row(2, 1, None), row(3, 0, None)], RAW_LINES)
    table.write.parquet(str(tmp_path / "raw_invoice_lines.parquet"))
    got = {r.load_date.day: r for r in profiles.load_reconciliation(spark, str(tmp_path)).collect()}
    assert (got[2].raw_rows, got[2].after_nulls, got[2].cleaned, got[2].flipped, got[2].value) == (2, 1, 1, 1, 3.0)
    assert (got[3].raw_rows, got[3].after_nulls, got[3].cleaned, got[3].customers, got[3].cap) == (1, 0, 0, 0, None)
