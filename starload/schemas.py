"""Declared schemas of the staged, cleaned and warehouse tables, and shared column lists."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight data columns of an invoice line, in source order.
DATA_COLUMNS = [
    "invoiceno",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
]

# Identity of a staged line and its order within a load.
LINE_KEY = ["source_file", "load_date", "id"]
LINE_ORDER = ["load_date", "source_file", "id"]

# Header the landing files must carry, and the tokens read as missing values.
SOURCE_HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
NULL_TOKENS = ["", "NA", "NULL", "n/a", "nan", "N/A", "NaN"]

# Format of invoice times in the landing files.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"

RAW_LINES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("invoiceno", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoicedate", T.StringType()),
        T.StructField("unitprice", T.DoubleType()),
        T.StructField("customerid", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)

CLEANED_LINES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("invoiceno", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("unitprice", T.DoubleType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customerid", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("processed_date", T.TimestampNTZType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("productid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("processed_date", T.TimestampNTZType()),
    ]
)

# Calendar as the warehouse declares it: a timestamp key plus a text date.
DIM_DATE_WIDE = T.StructType(
    [
        T.StructField("datekey", T.TimestampNTZType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("date", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("monthno", T.StringType()),
        T.StructField("monthname", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("quarter", T.LongType()),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("saleskey", T.LongType()),
        T.StructField("invoiceno", T.StringType()),
        T.StructField("datekey", T.TimestampNTZType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("customerkey", T.LongType()),
        T.StructField("productkey", T.LongType()),
        T.StructField("unitprice", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)

# Declared warehouse schemas, by the stored table that should follow them.
DECLARED = {
    "dimcustomer": DIM_CUSTOMER,
    "dimproduct": DIM_PRODUCT,
    "dimdate": DIM_DATE_WIDE,
    "fact_sales": FACT_SALES,
}

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]
CLEANED_COLUMNS = [f.name for f in CLEANED_LINES.fields]
