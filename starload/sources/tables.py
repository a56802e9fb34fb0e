"""Reading the staged and warehouse tables of a data folder, and writing warehouse tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads always go through ``spark.read.parquet`` so that Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LINES = "raw_invoice_lines"
LANDING_TEXT = "landing_csv"
STORED_CUSTOMERS = "wh_dim_customer"
STORED_PRODUCTS = "wh_dim_product"
STORED_CALENDAR = "wh_dim_date"
STORED_FACTS = "wh_fact_sales"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_LINES)


def landing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_TEXT)


def stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_CUSTOMERS)


def stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_PRODUCTS)


def stored_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_CALENDAR)


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_FACTS)


def warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four stored warehouse tables, by role."""
    return {
        "customer": stored_customers(spark, data_dir),
        "product": stored_products(spark, data_dir),
        "calendar": stored_calendar(spark, data_dir),
        "fact": stored_facts(spark, data_dir),
    }
