"""Repairs a stored warehouse so that its foreign keys hold.

Repeated facts go, products with the same code become one, every sale day gets its
calendar row, and facts that still point nowhere are set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.calendar import stored_days, wide_rows
from starload.operators.quality import replayed_facts
from starload.session import run_folder, write_and_read
from starload.sources import tables


def merge_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One product row per code, that of the smallest key, and the map ``(productkey, kept_key)`` of all keys."""
    smallest = products.groupBy("stockcode").agg(F.min("productid").alias("kept_key"))
    keyed = products.join(smallest, "stockcode")
    kept = keyed.where(F.col("productid") == F.col("kept_key")).select(*products.columns)
    return kept, keyed.select(F.col("productid").alias("productkey"), "kept_key")


def repair(customers: DataFrame, products: DataFrame, calendar: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """Repaired ``customer``, ``product``, ``calendar`` and ``fact`` tables, and the ``removed`` facts.

    ``removed`` has the facts as stored with a ``reason``: ``repeated``, ``customer`` or
    ``product``. Together with ``fact`` it holds every stored fact once.
    """
    kept_products, key_map = merge_products(products)
    repeated = replayed_facts(fact).select("saleskey", F.lit(True).alias("_repeated"))
    known = customers.select(F.col("customerid").alias("customerkey"), F.lit(True).alias("_known")).distinct()
    told = fact.join(repeated, "saleskey", "left").join(known, "customerkey", "left").join(key_map, "productkey", "left")
    reason = (
        F.when(F.col("_repeated"), "repeated").when(F.col("_known").isNull(), "customer").when(F.col("kept_key").isNull(), "product")
    )
    told = told.withColumn("reason", reason)
    moved = told.where(F.col("reason").isNull()).withColumns(
        {"productkey": F.col("kept_key"), "datekey": F.to_date("datekey").cast("timestamp_ntz")}
    )
    # Days of facts set aside for a missing customer or product count as well.
    sold = told.where("_repeated is null").select(F.to_date("datekey").alias("day")).dropna().distinct()
    added = wide_rows(sold.join(stored_days(calendar), "day", "left_anti").select(F.col("day").cast("timestamp_ntz").alias("t")))
    return {
        "customer": customers,
        "product": kept_products,
        "calendar": calendar.unionByName(added.select(*calendar.columns)),
        "fact": moved.select(*fact.columns),
        "removed": told.where(F.col("reason").isNotNull()).select(*fact.columns, "reason"),
    }


def repaired_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired warehouse to a new folder, dimensions first; returns its facts."""
    stored = tables.warehouse(spark, data_dir)
    repaired = repair(stored["customer"], stored["product"], stored["calendar"], stored["fact"])
    folder = run_folder(spark, "repaired")
    written = {name: write_and_read(table, f"{folder}/{name}") for name, table in repaired.items() if name != "fact"}
    written["fact"] = write_and_read(repaired["fact"], f"{folder}/fact")
    return written["fact"]


# Reference SQL (DuckDB): the facts that remain, moved to the kept products and to whole days.
REPAIRED_FACTS_SQL = """
WITH once AS (
  SELECT * FROM wh_fact_sales QUALIFY saleskey = min(saleskey) OVER (
      PARTITION BY invoiceno, datekey, invoicedate, customerkey, productkey, unitprice, quantity)),
keys AS (SELECT productid, min(productid) OVER (PARTITION BY stockcode) AS kept_key FROM wh_dim_product)
SELECT o.* REPLACE (CAST(CAST(o.datekey AS DATE) AS TIMESTAMP) AS datekey, k.kept_key AS productkey)
FROM once o JOIN keys k ON k.productid = o.productkey
WHERE o.customerkey IN (SELECT customerid FROM wh_dim_customer)
"""
