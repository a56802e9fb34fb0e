"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schemas import INVOICE_TIME_FORMAT, NULL_TOKENS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, floating: bool = False) -> Column:
    """True where a value is null, or NaN for floating columns."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def null_token_to_null(c: str | Column) -> Column:
    """Text cell with the usual missing-value tokens turned into null."""
    c = col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_invoice_time(c: str | Column) -> Column:
    """Parse month-first invoice text such as ``10/19/2011 12:35``; raises on bad text."""
    return F.to_timestamp_ntz(col(c), F.lit(INVOICE_TIME_FORMAT))


def try_parse_invoice_time(c: str | Column) -> Column:
    """Like :func:`parse_invoice_time` but null for text that is not a valid time."""
    return F.try_to_timestamp(col(c), F.lit(INVOICE_TIME_FORMAT))


def day_start(c: str | Column) -> Column:
    """Midnight of a timestamp's day, as ``timestamp_ntz``."""
    return F.to_date(col(c)).cast("timestamp_ntz")


def member_name(prefix: str, c: str | Column) -> Column:
    """Dimension member name: a prefix followed by the key's text, e.g. ``Customer12345``."""
    return F.concat(F.lit(prefix), col(c).cast("string"))


def calendar_parts(ts: str | Column, month_width: int | None = None) -> dict[str, Column]:
    """Text parts of a calendar day: date, year, month number and name, day, and quarter."""
    ts = col(ts)
    month = F.date_format(ts, "MMMM")
    if month_width:
        month = F.rpad(month, month_width, " ")
    return {
        "date": F.date_format(ts, "yyyy-MM-dd"),
        "year": F.date_format(ts, "yyyy"),
        "monthno": F.date_format(ts, "MM"),
        "monthname": month,
        "day": F.date_format(ts, "dd"),
        "quarter": F.quarter(ts).cast("long"),
    }


def line_key(invoiceno: str | Column = "invoiceno", stockcode: str | Column = "stockcode", sep: str = "") -> Column:
    """Invoice number followed by stock code; not unique, an invoice may repeat a code."""
    return F.concat_ws(sep, col(invoiceno), col(stockcode)) if sep else F.concat(col(invoiceno), col(stockcode))


def customer_day_key(sep: str = "") -> Column:
    """Customer digits, stock code, then two-digit month and day of the sale."""
    parts = [
        F.col("customerid").cast("string"),
        F.col("stockcode"),
        F.date_format("invoicedate", "MM"),
        F.date_format("invoicedate", "dd"),
    ]
    return F.concat_ws(sep, *parts) if sep else F.concat(*parts)
