"""Reports over the stored star schema: revenue by country and month, top products,
customer revenue and daily revenue over the calendar.

Each is an aggregation over the fact table (partial aggregation on the map
side), joined to a dimension that is broadcast when its checked size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import nan_to_null
from starload.operators.cleaning import PRICE_IQR_FACTOR
from starload.operators.dimensions import customer_versions
from starload.operators.selection import exact_quantiles, value_at_rank
from starload.plans.cleaning import CLEANED_LINES_SQL, cleaned_lines
from starload.plans.warehouse import CUSTOMER_COUNTRY_VERSIONS_SQL
from starload.session import join_small, run_folder, write_and_read
from starload.sources import tables

TOP_PRODUCTS = 10
COMPANIONS = 5
SCORES = 5


def revenue() -> F.Column:
    return F.col("quantity") * F.col("unitprice")


def sales_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and invoices per customer country and sale month (yyyy-MM)."""
    fact = tables.stored_facts(spark, data_dir)
    customers = tables.stored_customers(spark, data_dir).select(
        F.col("customerid").alias("customerkey"), "country"
    )
    joined = join_small(fact, customers, "customerkey")
    return joined.groupBy("country", F.date_format("invoicedate", "yyyy-MM").alias("month")).agg(
        F.sum(revenue()).alias("revenue"),
        F.count("*").alias("lines"),
        F.count_distinct("invoiceno").alias("invoices"),
    )


def sales_by_past_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, invoices and revenue per month and the country that the customer had at the time of the sale.

    Sales are the stored facts and the cleaned lines of all load days. A day's sales are
    loaded the day after, so a sale belongs to the latest version of its customer that
    began by then, or else to the first one. Customers without any version have no country.
    """
    lines = write_and_read(cleaned_lines(spark, data_dir), run_folder(spark, "cleaned"))
    sold = lines.withColumnRenamed("customerid", "customerkey")
    columns = ["customerkey", "invoiceno", "invoicedate", "quantity", "unitprice"]
    sales = tables.stored_facts(spark, data_dir).select(*columns).unionByName(sold.select(*columns))
    # Added up first, so that a customer with very many sales has few rows to join.
    worth = F.col("quantity") * F.nanvl("unitprice", F.lit(None))
    daily = sales.groupBy("customerkey", F.to_date("invoicedate").alias("day"), "invoiceno").agg(
        F.count("*").alias("lines"), F.sum(worth).alias("revenue")
    )
    versions = customer_versions(tables.stored_customers(spark, data_dir), lines)
    histories = versions.groupBy(F.col("customerid").alias("customerkey")).agg(
        F.collect_list(F.struct("version", "country", "valid_from")).alias("versions")
    )
    began = F.filter("versions", lambda v: (v["version"] == 1) | (v["valid_from"] <= F.date_add("day", 1)))
    placed = join_small(daily, histories, "customerkey", "left").withColumn("country", F.array_max(began)["country"])
    return placed.groupBy("country", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose total lies above ``q3 + 1.5 IQR`` of all invoice totals, with that fence."""
    worth = F.col("quantity") * F.nanvl("unitprice", F.lit(None))
    invoices = tables.stored_facts(spark, data_dir).groupBy("invoiceno").agg(
        F.min("invoicedate").alias("invoicedate"),
        F.count("*").alias("lines"),
        F.round(F.coalesce(F.sum(worth), F.lit(0.0)), 2).alias("value"),
    )
    invoices = write_and_read(invoices, run_folder(spark, "invoices"))
    q1, q3 = exact_quantiles(invoices, "value", [0.25, 0.75])
    fence = None if q1 is None else q3 + PRICE_IQR_FACTOR * (q3 - q1)
    return invoices.withColumn("fence", F.lit(fence).cast("double")).where(F.col("value") > F.col("fence"))


def top_products_by_revenue(spark: SparkSession, data_dir: str, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` products with the highest revenue (ties: smaller key first)."""
    fact = tables.stored_facts(spark, data_dir)
    products = tables.stored_products(spark, data_dir).select(
        F.col("productid").alias("productkey"), "stockcode", "description"
    )
    per_key = fact.groupBy("productkey").agg(F.sum(revenue()).alias("revenue"), F.count("*").alias("lines"))
    resolved = join_small(per_key, products, "productkey")
    # A top-n of the per-product totals: Spark plans ORDER BY ... LIMIT as a
    # per-partition top-n followed by a merge of n rows per partition.
    top = resolved.orderBy(F.desc("revenue"), F.asc("productkey")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("productkey"))))
    return ranked.select(
        F.col("rank").cast("int"), "productkey", "stockcode", "description", "revenue", F.col("lines").cast("long")
    )


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key: lines, invoices, revenue, first and last purchase time."""
    fact = tables.stored_facts(spark, data_dir)
    return fact.groupBy("customerkey").agg(
        F.count("*").alias("lines"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.sum(revenue()).alias("revenue"),
        F.min("invoicedate").alias("first_purchase"),
        F.max("invoicedate").alias("last_purchase"),
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: days since the last purchase, invoices and revenue, each with a score from 1 to 5.

    A score is 1 plus the number of whole fifths of all customers that are strictly worse, so
    equal values have equal scores. It takes only the values at four ranks of each measure,
    which are selected without ranking the customers in one task. A null or NaN price adds nothing.
    """
    fact = tables.stored_facts(spark, data_dir)
    latest = fact.agg(F.max(F.to_date("invoicedate"))).first()[0]
    customers = fact.groupBy("customerkey").agg(
        F.date_diff(F.lit(latest), F.to_date(F.max("invoicedate"))).alias("recency"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.round(F.coalesce(F.sum(F.col("quantity") * nan_to_null("unitprice")), F.lit(0.0)), 2).alias("revenue"),
    )
    customers = write_and_read(customers, run_folder(spark, "segments"))
    count = customers.count()

    def score(better: F.Column) -> F.Column:
        values = customers.select(better.cast("double").alias("value"))
        marks = [value_at_rank(values, -(-k * count // SCORES) - 1) for k in range(1, SCORES)] if count else []
        return sum([(better > F.lit(mark)).cast("int") for mark in marks], F.lit(1))

    measures = {"recency": -F.col("recency"), "invoices": F.col("invoices"), "revenue": F.col("revenue")}
    return customers.select("*", *[score(better).alias(f"{name}_score") for name, better in measures.items()])


def sales_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines for every calendar day, days without sales included."""
    fact = tables.stored_facts(spark, data_dir)
    calendar = tables.stored_calendar(spark, data_dir)
    per_day = fact.groupBy(F.to_date("invoicedate").alias("_day")).agg(
        F.count("*").alias("lines"), F.sum(revenue()).alias("revenue")
    )
    days = calendar.select("datekey", "year", "monthname", "quarter", F.to_date("datekey").alias("_day"))
    joined = days.join(per_day, "_day", "left")
    return joined.select(
        "datekey",
        "year",
        "monthname",
        "quarter",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def bought_together(spark: SparkSession, data_dir: str, n: int = COMPANIONS) -> DataFrame:
    """For each product, the ``n`` products most often sold on the same invoice.

    ``share`` is the part of the product's invoices that have the companion too;
    ``lift`` divides it by the companion's part of all invoices.
    """
    codes = tables.stored_products(spark, data_dir).select(F.col("productid").alias("productkey"), "stockcode")
    sold = join_small(tables.stored_facts(spark, data_dir).select("invoiceno", "productkey"), codes, "productkey")
    # Read three times below.
    items = write_and_read(sold.select("invoiceno", "stockcode").dropna().distinct(), run_folder(spark, "invoice-products"))
    total = items.agg(F.count_distinct("invoiceno")).first()[0]
    per_code = items.groupBy("stockcode").agg(F.count("*").alias("_n"))
    # Each pair is counted from its smaller code, then seen from both sides.
    other = items.select("invoiceno", F.col("stockcode").alias("companion"))
    pairs = (
        items.join(other, "invoiceno")
        .where(F.col("stockcode") < F.col("companion"))
        .groupBy("stockcode", "companion")
        .agg(F.count("*").alias("invoices"))
    )
    sides = F.array(F.struct("stockcode", "companion"), F.struct(F.col("companion").alias("stockcode"), F.col("stockcode").alias("companion")))
    both = pairs.select(F.inline(sides), "invoices")
    order = Window.partitionBy("stockcode").orderBy(F.desc("invoices"), "companion")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    companions = per_code.select(F.col("stockcode").alias("companion"), F.col("_n").alias("_m"))
    share = F.col("invoices") / F.col("_n")
    return (
        best.join(per_code, "stockcode")
        .join(companions, "companion")
        .select("stockcode", "rank", "companion", "invoices", share.alias("share"), (share / (F.col("_m") / F.lit(total))).alias("lift"))
    )


# Reference SQL (DuckDB): revenue per customer country and month.
SALES_BY_COUNTRY_MONTH_SQL = """
SELECT c.country, strftime(f.invoicedate, '%Y-%m') AS month, sum(f.quantity * f.unitprice) AS revenue,
       count(*) AS lines, count(DISTINCT f.invoiceno) AS invoices
FROM wh_fact_sales f JOIN wh_dim_customer c ON f.customerkey = c.customerid
GROUP BY 1, 2
"""

# Reference SQL (DuckDB): ten products with the highest revenue.
TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH per AS (
  SELECT f.productkey, sum(f.quantity * f.unitprice) AS revenue, count(*) AS lines
  FROM wh_fact_sales f WHERE f.productkey IN (SELECT productid FROM wh_dim_product) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, productkey) AS INTEGER) AS rank, per.productkey,
       p.stockcode, p.description, revenue, lines
FROM per JOIN wh_dim_product p ON p.productid = per.productkey
ORDER BY revenue DESC, productkey LIMIT 10
"""

# Reference SQL (DuckDB): per-customer revenue over the stored facts.
CUSTOMER_REVENUE_SQL = """
SELECT customerkey, count(*) AS lines, count(DISTINCT invoiceno) AS invoices,
       sum(quantity * unitprice) AS revenue, min(invoicedate) AS first_purchase, max(invoicedate) AS last_purchase
FROM wh_fact_sales GROUP BY customerkey
"""

# Reference SQL (DuckDB): revenue for every calendar day.
SALES_BY_CALENDAR_DAY_SQL = """
WITH per AS (
  SELECT CAST(invoicedate AS DATE) AS d, count(*) AS lines, sum(quantity * unitprice) AS revenue
  FROM wh_fact_sales GROUP BY 1)
SELECT c.datekey, c.year, c.monthname, c.quarter, coalesce(per.lines, 0) AS lines,
       coalesce(per.revenue, 0.0) AS revenue
FROM wh_dim_date c LEFT JOIN per ON per.d = CAST(c.datekey AS DATE)
"""

# Reference SQL (DuckDB): five most common companions of every product.
BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT f.invoiceno, p.stockcode FROM wh_fact_sales f JOIN wh_dim_product p ON p.productid = f.productkey
  WHERE f.invoiceno IS NOT NULL AND p.stockcode IS NOT NULL),
per AS (SELECT stockcode, count(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.stockcode, b.stockcode AS companion, count(*) AS invoices
  FROM items a JOIN items b ON a.invoiceno = b.invoiceno AND a.stockcode <> b.stockcode GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY a.stockcode ORDER BY count(*) DESC, b.stockcode) <= 5)
SELECT stockcode, CAST(row_number() OVER (PARTITION BY stockcode ORDER BY invoices DESC, companion) AS INTEGER) AS rank,
       companion, invoices, invoices / a.n AS share,
       invoices / a.n / (b.n / (SELECT count(DISTINCT invoiceno) FROM items)) AS lift
FROM pairs JOIN per a USING (stockcode) JOIN per b ON b.stockcode = companion
"""

# Each sale under the latest customer version that began by the day after it, or the first one.
SALES_BY_PAST_COUNTRY_SQL = f"""
WITH versions AS ({CUSTOMER_COUNTRY_VERSIONS_SQL}),
sales AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT customerkey, invoiceno, invoicedate, quantity, unitprice FROM wh_fact_sales
    UNION ALL
    SELECT customerid, invoiceno, invoicedate, quantity, unitprice FROM ({CLEANED_LINES_SQL}))),
placed AS (
  SELECT s.*, v.country FROM sales s LEFT JOIN versions v
    ON v.customerid = s.customerkey AND (v.version = 1 OR v.valid_from <= CAST(s.invoicedate AS DATE) + 1)
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY v.version DESC) = 1)
SELECT country, strftime(invoicedate, '%Y-%m') AS month, count(*) AS lines, count(DISTINCT invoiceno) AS invoices,
       coalesce(sum(CASE WHEN NOT isnan(unitprice) THEN quantity * unitprice END), 0) AS revenue
FROM placed GROUP BY ALL
"""

# Invoices above the upper fence of all invoice totals.
UNUSUAL_INVOICES_SQL = """
WITH invoices AS (
  SELECT invoiceno, min(invoicedate) AS invoicedate, count(*) AS lines,
         round(coalesce(sum(CASE WHEN NOT isnan(unitprice) THEN quantity * unitprice END), 0), 2) AS value
  FROM wh_fact_sales GROUP BY invoiceno),
fence AS (SELECT quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS fence FROM invoices)
SELECT invoices.*, fence FROM invoices, fence WHERE value > fence
"""

# Recency, invoices and revenue of every customer, scored by the share of customers that are worse.
CUSTOMER_SEGMENTS_SQL = """
WITH customers AS (
  SELECT customerkey, CAST((SELECT max(invoicedate) FROM wh_fact_sales) AS DATE) - CAST(max(invoicedate) AS DATE) AS recency,
         count(DISTINCT invoiceno) AS invoices,
         round(coalesce(sum(CASE WHEN NOT isnan(unitprice) THEN quantity * unitprice END), 0), 2) AS revenue
  FROM wh_fact_sales GROUP BY customerkey),
worse AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency DESC) - 1 AS r, rank() OVER (ORDER BY invoices) - 1 AS i,
         rank() OVER (ORDER BY revenue) - 1 AS v FROM customers)
SELECT customerkey, recency, invoices, revenue, 1 + 5 * r // n AS recency_score, 1 + 5 * i // n AS invoices_score,
       1 + 5 * v // n AS revenue_score
FROM worse
"""
