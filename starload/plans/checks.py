"""Schema gates and integrity checks over the stored warehouse tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import quality
from starload.operators.keys import max_or
from starload.schemas import DECLARED
from starload.sources import tables

# Stored table -> declared schema it must follow.
STORED_AGAINST_DECLARED = {
    tables.STORED_CUSTOMERS: "dimcustomer",
    tables.STORED_PRODUCTS: "dimproduct",
    tables.STORED_CALENDAR: "dimdate",
    tables.STORED_FACTS: "fact_sales",
}

# (column, type) pairs each stored dimension is expected to carry.
EXPECTED_PAIRS = {
    tables.STORED_CUSTOMERS: [("customerid", "bigint"), ("country", "string"), ("name", "string")],
    tables.STORED_PRODUCTS: [
        ("productid", "bigint"), ("name", "string"), ("stockcode", "string"), ("description", "string"),
    ],
    tables.STORED_CALENDAR: [
        ("datekey", "timestamp_ntz"), ("invoicedate", "timestamp_ntz"), ("date", "string"), ("year", "string"),
        ("monthno", "string"), ("monthname", "string"), ("day", "string"), ("quarter", "bigint"),
    ],
}

# Key columns checked for nulls and repeats, per stored table.
KEY_COLUMNS = [
    (tables.STORED_CUSTOMERS, "customerid"),
    (tables.STORED_PRODUCTS, "productid"),
    (tables.STORED_PRODUCTS, "stockcode"),
    (tables.STORED_CALENDAR, "datekey"),
    (tables.STORED_FACTS, "saleskey"),
]


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored table's columns against its declared schema: ok, type, missing or extra."""
    pairs = {
        t: (tables.read_table(spark, data_dir, t).schema, DECLARED[d]) for t, d in STORED_AGAINST_DECLARED.items()
    }
    return quality.schema_report(spark, pairs)


def catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many expected (column, type) pairs each stored dimension carries."""
    found = {t: (tables.read_table(spark, data_dir, t).schema, pairs) for t, pairs in EXPECTED_PAIRS.items()}
    return quality.catalog_match(spark, found)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated key values in the stored tables, one row per problem value."""
    parts = [quality.key_problems(tables.read_table(spark, data_dir, t), t, k) for t, k in KEY_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose customer, product or calendar day is missing from the dimensions."""
    wh = tables.warehouse(spark, data_dir)
    return quality.foreign_key_check(wh["fact"], wh["customer"], wh["product"], wh["calendar"])


def replayed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts repeating an earlier fact in every column but the sales key."""
    return quality.replayed_facts(tables.stored_facts(spark, data_dir))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest sales key, product key and calendar time already loaded (one row).

    Each mark is a single-value aggregate; the three values form one row.
    """
    sales = max_or(tables.stored_facts(spark, data_dir), "saleskey", 0)
    products = max_or(tables.stored_products(spark, data_dir), "productid", 0)
    latest = tables.stored_calendar(spark, data_dir).agg(F.max("invoicedate")).first()[0]
    schema = "max_saleskey long, max_productid long, max_calendar_time timestamp_ntz"
    return spark.createDataFrame([(sales, products, latest)], schema)


# Reference SQL (DuckDB): high-water marks of the stored tables.
HIGH_WATER_MARKS_SQL = """
SELECT coalesce((SELECT max(saleskey) FROM wh_fact_sales), 0) AS max_saleskey,
       coalesce((SELECT max(productid) FROM wh_dim_product), 0) AS max_productid,
       (SELECT max(invoicedate) FROM wh_dim_date) AS max_calendar_time
"""

# Reference SQL (DuckDB): null or repeated keys in the stored tables.
PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value,
        CASE WHEN {k} IS NULL THEN 'null' ELSE 'repeated' END AS problem, count(*) AS rows
        FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
    for t, k in KEY_COLUMNS
)

# Reference SQL (DuckDB): facts with a missing customer, product or calendar day.
FOREIGN_KEY_CHECK_SQL = """
SELECT saleskey, 'customer' AS relation, CAST(customerkey AS VARCHAR) AS missing_value FROM wh_fact_sales
WHERE customerkey IS NOT NULL AND customerkey NOT IN (SELECT customerid FROM wh_dim_customer WHERE customerid IS NOT NULL)
UNION ALL
SELECT saleskey, 'product', CAST(productkey AS VARCHAR) FROM wh_fact_sales
WHERE productkey IS NOT NULL AND productkey NOT IN (SELECT productid FROM wh_dim_product WHERE productid IS NOT NULL)
UNION ALL
SELECT saleskey, 'date', strftime(CAST(datekey AS DATE), '%Y-%m-%d') FROM wh_fact_sales
WHERE datekey IS NOT NULL AND CAST(datekey AS DATE) NOT IN
      (SELECT CAST(datekey AS DATE) FROM wh_dim_date WHERE datekey IS NOT NULL)
"""

# Reference SQL (DuckDB): facts repeating an earlier fact on every other column.
REPLAYED_FACTS_SQL = """
SELECT saleskey, first_saleskey FROM (
  SELECT saleskey, min(saleskey) OVER (
      PARTITION BY invoiceno, datekey, invoicedate, customerkey, productkey, unitprice, quantity) AS first_saleskey
  FROM wh_fact_sales) WHERE saleskey <> first_saleskey
"""
