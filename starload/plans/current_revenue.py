"""The customer revenue report, kept current while load days are added and replaced.

Two small tables stand between the facts and the report:

* ``shares/load_date=.../`` has what each load day adds to a customer's invoices;
* ``report/version=.../`` has, per update, the new report rows of the customers whom it
  concerned. The newest row of a customer counts; one without lines has no facts left.

An update reads the new facts of its day and the shares of the customers in them, never the
facts of other days. Counts of distinct invoices and first and last purchases can't be taken
back by subtraction, so the rows of those customers are made again from their shares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import nan_to_null
from starload.operators.cleaning import clean_lines
from starload.plans.cleaning import CLEANED_LINES_SQL
from starload.plans.loads import batches
from starload.schemas import RAW_LINES
from starload.session import join_small, run_folder
from starload.sources import tables
from starload.sources.warehouse_store import BASE_DAY, partition_values

FIGURES = "lines long, revenue double, first_purchase timestamp_ntz, last_purchase timestamp_ntz"
SHARES = f"customerkey long, invoiceno string, {FIGURES}, load_date date"
REPORT = f"customerkey long, invoices long, {FIGURES}, version int"
COLUMNS = ["customerkey", "lines", "invoices", "revenue", "first_purchase", "last_purchase"]


def day_shares(facts: DataFrame) -> DataFrame:
    """What the facts of each ``load_date`` add to every customer's invoices; facts without a customer don't count."""
    return (
        facts.where(F.col("customerkey").isNotNull())
        .groupBy("load_date", "customerkey", "invoiceno")
        .agg(
            F.count("*").alias("lines"),
            F.coalesce(F.sum(F.col("quantity") * nan_to_null("unitprice")), F.lit(0.0)).alias("revenue"),
            F.min("invoicedate").alias("first_purchase"),
            F.max("invoicedate").alias("last_purchase"),
        )
    )


def shares_of(stored: DataFrame, day: DataFrame) -> DataFrame:
    """The stored shares of the customers in ``day``.

    Few of all customers buy on one day, so the stored shares are filtered where they are, not shuffled.
    """
    return join_small(stored, day.select("customerkey").distinct(), "customerkey", "left_semi")


class CustomerRevenue:
    """The stored report below ``folder``, which starts empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, table: str, partition: str, schema: str) -> DataFrame:
        stored = partition_values(self.spark, f"{self.folder}/{table}", partition)
        reader = self.spark.read.schema(schema)
        return reader.parquet(f"{self.folder}/{table}") if stored else self.spark.createDataFrame([], schema)

    def replace_day(self, day: dt.date, shares: DataFrame) -> None:
        """Take back what ``day`` had in the report and add its rows of ``shares`` (:func:`day_shares`), which may be none.

        The report is written before the day's shares, so an update that was cut short is
        mended by running it again.
        """
        own_day = F.col("load_date") == F.lit(day)
        fresh = shares.where(own_day).drop("load_date")
        stored = self._read("shares", "load_date", SHARES)
        # Customers whose facts of the day all go keep a row, with nothing in it.
        gone = stored.where(own_day).select(
            "customerkey",
            F.lit(None).cast("string").alias("invoiceno"),
            F.lit(0).cast("long").alias("lines"),
            F.lit(0.0).alias("revenue"),
            *[F.lit(None).cast("timestamp_ntz").alias(name) for name in ("first_purchase", "last_purchase")],
        )
        now = fresh.unionByName(gone)
        others = shares_of(stored.where(~own_day).drop("load_date"), now)
        figures = (
            others.unionByName(now)
            .groupBy("customerkey")
            .agg(
                F.sum("lines").alias("lines"),
                F.count_distinct("invoiceno").alias("invoices"),
                F.sum("revenue").alias("revenue"),
                F.min("first_purchase").alias("first_purchase"),
                F.max("last_purchase").alias("last_purchase"),
            )
        )
        versions = partition_values(self.spark, f"{self.folder}/report", "version")
        version = max(map(int, versions), default=0) + 1
        figures.write.mode("overwrite").parquet(f"{self.folder}/report/version={version}")
        fresh.write.mode("overwrite").parquet(f"{self.folder}/shares/load_date={day.isoformat()}")

    def report(self) -> DataFrame:
        """One row per customer that has facts: lines, invoices, revenue, first and last purchase."""
        newest = self._read("report", "version", REPORT).groupBy("customerkey").agg(
            F.max_by(F.struct(*COLUMNS[1:]), "version").alias("now")
        )
        return newest.select("customerkey", "now.*").where(F.col("lines") > 0)


def customer_revenue_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report after every staged load day was added to the stored facts, one after the other,
    and the days that hold files delivered before were replaced by their lines without those files."""
    folder = run_folder(spark, "customer-revenue")
    kept = CustomerRevenue(spark, folder)
    kept.replace_day(BASE_DAY, day_shares(tables.stored_facts(spark, data_dir).withColumn("load_date", F.lit(BASE_DAY))))

    def load(raw: DataFrame, days: list[dt.date], name: str) -> None:
        facts = clean_lines(raw).withColumnRenamed("customerid", "customerkey")
        day_shares(facts).hint("rebalance", "load_date").write.partitionBy("load_date").parquet(f"{folder}/{name}")
        # With the schema given, days without any line read as well.
        shares = spark.read.schema(SHARES).parquet(f"{folder}/{name}")
        for day in days:
            kept.replace_day(day, shares)

    raw = tables.raw_lines(spark, data_dir)
    load(raw, batches(raw), "delivered")
    first = raw.groupBy("source_file").agg(F.min("load_date").alias("_first"))
    marked = join_small(raw, first, "source_file").withColumn("_again", F.col("load_date") > F.col("_first"))
    days = batches(marked.where("_again"))
    load(marked.where(F.col("load_date").isin(days) & ~F.col("_again")).select(*RAW_LINES.names), days, "corrected")
    return kept.report()


# Reference SQL (DuckDB): the report made afresh from the stored facts and every day's cleaned
# lines, where each file counts for the first day it came on.
CUSTOMER_REVENUE_CURRENT_SQL = f"""
WITH first AS (SELECT source_file, min(load_date) AS day FROM raw_invoice_lines GROUP BY source_file),
remaining AS (SELECT r.* FROM raw_invoice_lines r JOIN first f ON r.source_file = f.source_file AND r.load_date = f.day),
facts AS (
  SELECT customerkey, invoiceno, invoicedate, quantity, unitprice FROM wh_fact_sales
  UNION ALL
  SELECT customerid, invoiceno, invoicedate, quantity, unitprice
  FROM ({CLEANED_LINES_SQL.replace("raw_invoice_lines", "remaining")}))
SELECT customerkey, count(*) AS lines, count(DISTINCT invoiceno) AS invoices,
       coalesce(sum(CASE WHEN NOT isnan(unitprice) THEN quantity * unitprice END), 0) AS revenue,
       min(invoicedate) AS first_purchase, max(invoicedate) AS last_purchase
FROM facts GROUP BY customerkey
"""
