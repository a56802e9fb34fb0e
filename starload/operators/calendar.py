"""Calendar (date dimension) builds and extensions.

A calendar has one row per day. Days are generated with
``explode(sequence(lo, hi, 1 day))`` from a one-row range, so the work is
proportional to the number of days, never to the number of sales; the ranges
come from aggregates (min and max) over the sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import calendar_parts, day_start
from starload.session import checked_broadcast

NARROW_COLUMNS = ["datekey", "invoicedate", "year", "monthno", "monthname", "day", "quarter"]
WIDE_COLUMNS = ["datekey", "invoicedate", "date", "year", "monthno", "monthname", "day", "quarter"]
MONTH_NAME_WIDTH = 9  # widest English month name, "September"


def _times(spark: SparkSession, first, last, step_days: int = 1) -> DataFrame:
    """One row per ``first + k days`` (k >= 0) not after ``last``; none when first > last."""
    if first is None or last is None or first > last:
        return spark.range(0).select(F.lit(None).cast("timestamp_ntz").alias("t"))
    # From text: a literal made of a datetime would pass through the session's time zone.
    lo = F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz")
    step = F.make_dt_interval(F.lit(step_days))
    return spark.range(1).select(F.explode(F.sequence(lo, hi, step)).alias("t"))


def narrow_rows(times: DataFrame, ts: str = "t") -> DataFrame:
    """Narrow layout: text day key, the time itself and text parts."""
    parts = calendar_parts(F.col(ts))
    return times.select(
        parts["date"].alias("datekey"),
        F.col(ts).alias("invoicedate"),
        parts["year"].alias("year"),
        parts["monthno"].alias("monthno"),
        parts["monthname"].alias("monthname"),
        parts["day"].alias("day"),
        parts["quarter"].alias("quarter"),
    )


def wide_rows(times: DataFrame, ts: str = "t", pad_month: bool = False) -> DataFrame:
    """Wide layout: timestamp key and time, text date and text parts."""
    parts = calendar_parts(F.col(ts), MONTH_NAME_WIDTH if pad_month else None)
    return times.select(
        F.col(ts).alias("datekey"),
        F.col(ts).alias("invoicedate"),
        parts["date"].alias("date"),
        parts["year"].alias("year"),
        parts["monthno"].alias("monthno"),
        parts["monthname"].alias("monthname"),
        parts["day"].alias("day"),
        parts["quarter"].alias("quarter"),
    )


def sale_range(sales: DataFrame, column: str = "invoicedate"):
    """Earliest and latest sale time (one small aggregate)."""
    row = sales.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def dim_date(sales: DataFrame) -> DataFrame:
    """Calendar from the first sale, stepping 24 hours, up to the last sale.

    The rows carry the first sale's time of day, so the last day is missing
    when the last sale is earlier in its day than the first sale.
    """
    first, last = sale_range(sales)
    return narrow_rows(_times(sales.sparkSession, first, last))


def dim_date_midnight(sales: DataFrame) -> DataFrame:
    """Calendar of every day from the first to the last sale day, at midnight (wide layout)."""
    first, last = sale_range(sales)
    spark = sales.sparkSession
    if first is None:
        return wide_rows(_times(spark, None, None))
    lo = dt.datetime.combine(first.date(), dt.time())
    hi = dt.datetime.combine(last.date(), dt.time())
    return wide_rows(_times(spark, lo, hi))


def extend_after(
    calendar: DataFrame,
    sales: DataFrame,
    pad_month: bool = False,
    wide: bool = False,
    first_offset: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """Days appended after the calendar's latest time up to the latest sale.

    With ``old`` the latest calendar time and ``new`` the latest sale, one row
    per ``old + first_offset + k days`` (k >= 0) not after ``new``; nothing if
    ``new`` is not later. Earlier sales never extend the calendar. An offset
    under a day (one notebook starts one minute after ``old``) gives a first
    row on ``old``'s own day, repeating that day.
    """
    old = calendar.agg(F.max("invoicedate")).first()[0]
    new = sales.agg(F.max("invoicedate")).first()[0]
    spark = sales.sparkSession
    if old is None or new is None or new <= old:
        times = _times(spark, None, None)
    else:
        times = _times(spark, old + first_offset, new)
    return wide_rows(times, pad_month=pad_month) if wide else narrow_rows(times)


def stored_days(calendar: DataFrame) -> DataFrame:
    """The days a stored calendar covers, as dates, from its text day key."""
    return calendar.select(F.to_date("datekey").alias("day")).distinct()


def extend_both_ways(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Days to add so the calendar covers every day from the earlier of its first day and
    the first sale day to the later of its last day and the last sale day (wide, midnight)."""
    days = stored_days(calendar)
    c_lo, c_hi = days.agg(F.min("day"), F.max("day")).first()
    s_lo, s_hi = sales.agg(F.min(F.to_date("invoicedate")), F.max(F.to_date("invoicedate"))).first()
    bounds = [d for d in (c_lo, s_lo) if d is not None], [d for d in (c_hi, s_hi) if d is not None]
    spark = sales.sparkSession
    if not bounds[0]:
        return wide_rows(_times(spark, None, None))
    lo = dt.datetime.combine(min(bounds[0]), dt.time())
    hi = dt.datetime.combine(max(bounds[1]), dt.time())
    span = _times(spark, lo, hi)
    n_days = (hi - lo).days + 1
    missing = span.join(
        checked_broadcast(days, n_days), F.to_date(span["t"]) == days["day"], "left_anti"
    )
    return wide_rows(missing)


def calendar_gaps(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Sale days with no calendar row: lines per day and whether the day falls
    before, after or inside the stored calendar's range."""
    days = stored_days(calendar)
    lo, hi = days.agg(F.min("day"), F.max("day")).first()
    per_day = sales.groupBy(F.to_date("invoicedate").alias("sale_date")).agg(F.count("*").alias("lines"))
    gaps = per_day.join(days.withColumnRenamed("day", "sale_date"), "sale_date", "left_anti")
    if lo is None:
        side = F.lit("inside")
    else:
        side = (
            F.when(F.col("sale_date") < F.lit(lo), "before")
            .when(F.col("sale_date") > F.lit(hi), "after")
            .otherwise("inside")
        )
    return gaps.select("sale_date", "lines", side.alias("side"))


def day_keys(calendar: DataFrame) -> DataFrame:
    """Distinct calendar days as dates, taken from the rows' times (as a join on DATE(invoicedate))."""
    return calendar.select(F.to_date("invoicedate").alias("_day")).distinct()


__all__ = [
    "dim_date",
    "dim_date_midnight",
    "extend_after",
    "extend_both_ways",
    "calendar_gaps",
    "narrow_rows",
    "wide_rows",
    "day_start",
]
