"""Warehouse jobs: dimension builds and merges, calendar growth, fact appends and lookups.

Each job takes ``(spark, data_dir)``. Merges run with ``run_date`` equal to the
latest load day of the staged lines unless given. Jobs that change a stored
table write the result to a new folder below the shared checkpoint folder,
never over their own input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import line_key
from starload.operators import calendar as cal
from starload.operators import dimensions as dims
from starload.operators import facts
from starload.operators import quality
from starload.operators.keys import max_or
from starload.session import join_small, run_folder, write_and_read
from starload.sources import tables
from starload.sources.sql import run_sql
from starload.plans.cleaning import (
    CLEANED_AS_ONE_BATCH_SQL,
    CLEANED_LINES_SQL,
    cleaned_as_one_batch,
    cleaned_lines,
)


def latest_load_day(spark: SparkSession, data_dir: str) -> dt.date:
    """The latest load day of the staged lines, the default run date of a merge."""
    return tables.raw_lines(spark, data_dir).agg(F.max("load_date")).first()[0]


# ------------------------------------------------------------ initial build


def customer_dimension(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Customer dimension from all staged lines cleaned as one batch."""
    run_date = run_date or latest_load_day(spark, data_dir)
    return dims.dim_customer(cleaned_as_one_batch(spark, data_dir), run_date)


def product_dimension(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Product dimension (code, description pairs in first-seen order) from all lines as one batch."""
    run_date = run_date or latest_load_day(spark, data_dir)
    return dims.dim_product(cleaned_as_one_batch(spark, data_dir), run_date)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar from the first to the last sale of all lines as one batch (narrow layout)."""
    return cal.dim_date(cleaned_as_one_batch(spark, data_dir))


def initial_facts(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Initial sales facts: product keys by (code, description), keys in line order."""
    run_date = run_date or latest_load_day(spark, data_dir)
    cleaned = cleaned_as_one_batch(spark, data_dir)
    products = dims.dim_product(cleaned, run_date)
    return facts.fact_initial(cleaned, products)


# ----------------------------------------------------------------- merges


def merged_customers(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Stored customers merged Type 1 with all cleaned lines."""
    run_date = run_date or latest_load_day(spark, data_dir)
    return dims.scd1_customer(tables.stored_customers(spark, data_dir), cleaned_lines(spark, data_dir), run_date)


# The Type 1 customer merge as a stored Spark SQL statement: each customer's last
# line (greatest load_date, source_file, id) is found by an aggregation, so a
# customer with a very large share of lines is combined on the map side rather
# than sorted in one task, then a full outer join keeps untouched customers.
CUSTOMER_MERGE_STATEMENT = """
WITH last_line AS (
  SELECT customerid, max_by(country, struct(load_date, source_file, id)) AS country
  FROM {lines}
  GROUP BY customerid)
SELECT coalesce(s.customerid, l.customerid) AS customerid,
       CASE WHEN l.customerid IS NOT NULL THEN l.country ELSE s.country END AS country,
       concat('Customer', CAST(coalesce(s.customerid, l.customerid) AS STRING)) AS name,
       CASE WHEN l.customerid IS NOT NULL THEN CAST(:run_date AS TIMESTAMP_NTZ)
            ELSE s.processed_date END AS processed_date
FROM {stored} s FULL OUTER JOIN last_line l ON s.customerid = l.customerid
"""


def customer_country_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension with history: one row per country a customer had in a row of days."""
    return dims.customer_versions(tables.stored_customers(spark, data_dir), cleaned_lines(spark, data_dir))


def merged_customers_by_sql(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The Type 1 customer merge run as a stored Spark SQL statement; equal to ``merged_customers``."""
    run_date = run_date or latest_load_day(spark, data_dir)
    stored = tables.stored_customers(spark, data_dir).select("customerid", "country", "processed_date")
    lines = cleaned_lines(spark, data_dir).select("customerid", "country", "load_date", "source_file", "id")
    return run_sql(spark, CUSTOMER_MERGE_STATEMENT, {"stored": stored, "lines": lines}, {"run_date": run_date})


def merged_products_renumbered(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Stored products merged by stamp order, one row per code, all keys renumbered."""
    run_date = run_date or latest_load_day(spark, data_dir)
    return dims.scd1_product_literal(tables.stored_products(spark, data_dir), cleaned_lines(spark, data_dir), run_date)


def merged_products_keeping_keys(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Stored products merged by code, stored keys kept, new codes keyed after the maximum."""
    run_date = run_date or latest_load_day(spark, data_dir)
    return dims.scd1_product_safe(tables.stored_products(spark, data_dir), cleaned_lines(spark, data_dir), run_date)


def calendar_days_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days appended after the stored calendar's latest time (narrow layout)."""
    return cal.extend_after(tables.stored_calendar(spark, data_dir), cleaned_lines(spark, data_dir))


def calendar_days_after_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days appended after the stored calendar's latest time, wide layout, padded month names."""
    return cal.extend_after(
        tables.stored_calendar(spark, data_dir), cleaned_lines(spark, data_dir), pad_month=True, wide=True
    )


def calendar_days_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midnight days added so the calendar spans every sale day in both directions."""
    return cal.extend_both_ways(tables.stored_calendar(spark, data_dir), cleaned_lines(spark, data_dir))


def calendar_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale days missing from the stored calendar, with line counts and side."""
    return cal.calendar_gaps(tables.stored_calendar(spark, data_dir), cleaned_lines(spark, data_dir))


# ------------------------------------------------------------------ facts


def _refreshed(spark: SparkSession, data_dir: str, run_date=None):
    """Cleaned lines and the dimensions refreshed from them by the stamp-order rules."""
    run_date = run_date or latest_load_day(spark, data_dir)
    cleaned = cleaned_lines(spark, data_dir)
    stored_calendar = tables.stored_calendar(spark, data_dir)
    products = dims.scd1_product_literal(tables.stored_products(spark, data_dir), cleaned, run_date)
    customers = dims.scd1_customer(tables.stored_customers(spark, data_dir), cleaned, run_date)
    calendar = stored_calendar.unionByName(cal.extend_after(stored_calendar, cleaned))
    return cleaned, products, customers, calendar


def appended_facts(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Facts appended by the description-matching rules, keys after the stored maximum.

    The new rows are checked against the stored fact table's schema first; a
    type difference raises before anything is appended.
    """
    stored = tables.stored_facts(spark, data_dir)
    cleaned, products, customers, calendar = _refreshed(spark, data_dir, run_date)
    new = facts.fact_append(cleaned, products, customers, calendar, max_or(stored, "saleskey", 0))
    quality.check_schema(new, stored.schema, "fact_sales", types_only=True)
    return new


def dropped_lines(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Cleaned lines the description-matching append drops, with the reason."""
    cleaned, products, customers, calendar = _refreshed(spark, data_dir, run_date)
    return facts.fact_rejects(cleaned, products, customers, calendar)


def appended_facts_safe(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Every cleaned line appended: product by code, day at midnight, keys after the maximum.

    The new rows are checked against the stored fact table's schema before anything is
    written. Lines that cannot be resolved (no code) are written apart as rejects.
    """
    run_date = run_date or latest_load_day(spark, data_dir)
    stored = tables.stored_facts(spark, data_dir)
    cleaned = cleaned_lines(spark, data_dir)
    products = dims.scd1_product_safe(tables.stored_products(spark, data_dir), cleaned, run_date)
    new, rejects = facts.fact_append_safe(cleaned, products, max_or(stored, "saleskey", 0))
    new = new.drop("load_date")
    quality.check_schema(new, stored.schema, "fact_sales")
    rejects.write.mode("overwrite").parquet(run_folder(spark, "fact_rejects"))
    return new


def star_joined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines resolved against the stored dimensions by three inner joins."""
    return facts.star_join(
        cleaned_lines(spark, data_dir),
        tables.stored_products(spark, data_dir),
        tables.stored_customers(spark, data_dir),
        tables.stored_calendar(spark, data_dir),
    )


def natural_key_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows keyed by natural keys: invoice+code as sales key, the code as product key."""
    cleaned = cleaned_lines(spark, data_dir)
    products = tables.stored_products(spark, data_dir).select("stockcode", "description")
    customers = tables.stored_customers(spark, data_dir).select("customerid").distinct()
    matched = join_small(cleaned, products, ["stockcode", "description"])
    matched = join_small(matched, customers, "customerid", "left_semi")
    return matched.select(
        line_key().alias("saleskey"),
        "invoiceno",
        F.col("invoicedate").alias("datekey"),
        F.col("customerid").alias("customerkey"),
        F.col("stockcode").alias("productkey"),
        "unitprice",
        "quantity",
    )


def facts_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts stacked with the appended ones: row counts and repeated rows."""
    return quality.overlap_count(tables.stored_facts(spark, data_dir), appended_facts(spark, data_dir))


# ------------------------------------------------------------- change reports


def customer_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers whose last line's country differs from the stored one (null is a value)."""
    cleaned = cleaned_lines(spark, data_dir)
    last = dims.last_values(cleaned, ["customerid"], ["country"]).select(
        "customerid", F.col("country").alias("new_country")
    )
    counts = cleaned.groupBy("customerid").agg(F.count_distinct("country").alias("countries"))
    stored = tables.stored_customers(spark, data_dir).select("customerid", F.col("country").alias("stored_country"))
    joined = stored.join(last, "customerid").join(counts, "customerid")
    return joined.where(~F.col("stored_country").eqNullSafe(F.col("new_country"))).select(
        "customerid", "stored_country", "new_country", F.col("countries").cast("long")
    )


def product_description_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored codes whose last line's description matches none of the code's stored ones."""
    cleaned = cleaned_lines(spark, data_dir)
    stored = tables.stored_products(spark, data_dir)
    last = dims.last_values(cleaned, ["stockcode"], ["description"]).select(
        "stockcode", F.col("description").alias("new_description")
    )
    counts = cleaned.groupBy("stockcode").agg(F.count_distinct("description").alias("descriptions"))
    first_stored = stored.groupBy("stockcode").agg(F.min_by("description", "productid").alias("stored_description"))
    changed = last.join(
        stored.select("stockcode", F.col("description").alias("new_description")),
        ["stockcode", "new_description"],
        "left_anti",
    )
    return changed.join(first_stored, "stockcode").join(counts, "stockcode").select(
        "stockcode", "stored_description", "new_description", F.col("descriptions").cast("long")
    )


# ---------------------------------------------------------------- upserts


def updated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products with descriptions of known codes overwritten from the lines."""
    return dims.product_update(tables.stored_products(spark, data_dir), cleaned_lines(spark, data_dir))


def inserted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """New (code, description) pairs of unseen codes, keyed after the stored maximum."""
    return dims.product_insert(tables.stored_products(spark, data_dir), cleaned_lines(spark, data_dir))


def updated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers with countries overwritten by their last line's country."""
    return dims.customer_update(tables.stored_customers(spark, data_dir), cleaned_lines(spark, data_dir))


def inserted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers not stored, with their first line's country and no load date."""
    return dims.customer_insert(tables.stored_customers(spark, data_dir), cleaned_lines(spark, data_dir))


def upserted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension refreshed by update then insert, written to a new folder."""
    stored = tables.stored_products(spark, data_dir)
    cleaned = cleaned_lines(spark, data_dir)
    refreshed = dims.product_update(stored, cleaned).unionByName(dims.product_insert(stored, cleaned))
    return write_and_read(refreshed, run_folder(spark, "dim_product"))


def upserted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension refreshed by update then insert, written to a new folder."""
    stored = tables.stored_customers(spark, data_dir)
    cleaned = cleaned_lines(spark, data_dir)
    refreshed = dims.customer_update(stored, cleaned).unionByName(dims.customer_insert(stored, cleaned))
    return write_and_read(refreshed, run_folder(spark, "dim_customer"))


# ---------------------------------------------------------------- lookups


def lines_with_known_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines whose stockcode is stored."""
    return dims.known_code_lines(cleaned_lines(spark, data_dir), tables.stored_products(spark, data_dir))


def lines_with_new_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines whose stockcode is not stored."""
    return dims.new_code_lines(cleaned_lines(spark, data_dir), tables.stored_products(spark, data_dir))


def lines_not_in_stored_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines whose code is NOT IN the stored codes (SQL null semantics)."""
    return dims.not_in_code_lines(cleaned_lines(spark, data_dir), tables.stored_products(spark, data_dir))


def latest_plus_unseen(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The merged row per product code stacked with every line of an unseen code."""
    run_date = run_date or latest_load_day(spark, data_dir)
    cleaned = cleaned_lines(spark, data_dir)
    stored = tables.stored_products(spark, data_dir)
    latest = dims.scd1_product_literal(stored, cleaned, run_date).select("stockcode", "description")
    unseen = dims.not_in_code_lines(cleaned, stored).select("stockcode", "description")
    return latest.unionByName(unseen)


# --------------------------------------------------------- cascades, deletes

REMOVED_LOAD_DAY = "2023-06-01"


def customers_without_load_day(spark: SparkSession, data_dir: str, day: str = REMOVED_LOAD_DAY) -> DataFrame:
    """Customer dimension without the rows of one load day, written to a new folder."""
    stored = tables.stored_customers(spark, data_dir)
    kept = stored.where(~F.col("processed_date").eqNullSafe(F.lit(day).cast("timestamp_ntz")))
    return write_and_read(kept, run_folder(spark, "dim_customer"))


def facts_without_deleted_customers(spark: SparkSession, data_dir: str, day: str = REMOVED_LOAD_DAY) -> DataFrame:
    """Facts without those of customers removed with one load day (on-delete cascade)."""
    stored = tables.stored_customers(spark, data_dir)
    deleted = stored.where(F.col("processed_date") == F.lit(day).cast("timestamp_ntz"))
    return quality.cascade_delete(tables.stored_facts(spark, data_dir), deleted)


def rekeyed_facts(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Stored facts with product keys carried through the renumbering of a merge."""
    run_date = run_date or latest_load_day(spark, data_dir)
    stored = tables.stored_products(spark, data_dir)
    merged = dims.scd1_product_literal(stored, cleaned_lines(spark, data_dir), run_date)
    key_map = stored.select(F.col("productid").alias("old_key"), "stockcode").join(
        merged.select("stockcode", F.col("productid").alias("new_key")), "stockcode"
    )
    return quality.cascade_rekey(tables.stored_facts(spark, data_dir), key_map)



# ----------------------------------------------------------- reference SQL
# DuckDB statements over the data folder's tables (registered under their
# names) stating what the jobs above return; the tests compare against them.


_RUN = "(SELECT CAST(max(load_date) AS TIMESTAMP) FROM raw_invoice_lines)"
_CLEANED = f"c AS ({CLEANED_LINES_SQL})"
_ONE = f"c1 AS ({CLEANED_AS_ONE_BATCH_SQL})"
_LAST_BY = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {k} "
    "ORDER BY load_date DESC, source_file DESC, id DESC) AS rn FROM {t}) WHERE rn = 1"
)
_FIRST_BY = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {k} "
    "ORDER BY load_date, source_file, id) AS rn FROM {t}) WHERE rn = 1"
)


def _narrow(t: str) -> str:
    return (
        f"strftime({t}, '%Y-%m-%d') AS datekey, {t} AS invoicedate, strftime({t}, '%Y') AS year, "
        f"strftime({t}, '%m') AS monthno, strftime({t}, '%B') AS monthname, strftime({t}, '%d') AS day, "
        f"quarter({t}) AS quarter"
    )


def _wide(t: str, pad: bool = False) -> str:
    month = f"rpad(strftime({t}, '%B'), 9, ' ')" if pad else f"strftime({t}, '%B')"
    return (
        f"{t} AS datekey, {t} AS invoicedate, strftime({t}, '%Y-%m-%d') AS date, strftime({t}, '%Y') AS year, "
        f"strftime({t}, '%m') AS monthno, {month} AS monthname, strftime({t}, '%d') AS day, quarter({t}) AS quarter"
    )


_PRODUCT_PAIRS = f"""
  pairs AS ({_FIRST_BY.format(k='stockcode, description', t='c1')}),
  p AS (SELECT row_number() OVER (ORDER BY load_date, source_file, id) AS productid,
               'Product-' || stockcode AS name, stockcode, description, {_RUN} AS processed_date FROM pairs)
"""

CUSTOMER_DIMENSION_SQL = f"""
WITH {_ONE}
SELECT customerid, country, 'Customer' || CAST(customerid AS VARCHAR) AS name, {_RUN} AS processed_date
FROM ({_FIRST_BY.format(k='customerid', t='c1')})
"""

PRODUCT_DIMENSION_SQL = f"WITH {_ONE}, {_PRODUCT_PAIRS} SELECT * FROM p"

DATE_DIMENSION_SQL = f"""
WITH {_ONE}, r AS (SELECT min(invoicedate) AS lo, max(invoicedate) AS hi FROM c1),
t AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t FROM r)
SELECT {_narrow('t')} FROM t
"""

INITIAL_FACTS_SQL = f"""
WITH {_ONE}, {_PRODUCT_PAIRS}
SELECT row_number() OVER (ORDER BY c1.load_date, c1.source_file, c1.id) AS saleskey, c1.invoiceno,
       date_trunc('day', c1.invoicedate) AS datekey, c1.invoicedate, c1.customerid AS customerkey,
       p.productid AS productkey, c1.unitprice, c1.quantity
FROM c1 JOIN p ON p.stockcode = c1.stockcode AND p.description = c1.description
"""

_MERGED_CUSTOMERS = f"""
  last_c AS ({_LAST_BY.format(k='customerid', t='c')}),
  mc AS (
    SELECT coalesce(s.customerid, l.customerid) AS customerid,
           CASE WHEN l.customerid IS NOT NULL THEN l.country ELSE s.country END AS country,
           'Customer' || CAST(coalesce(s.customerid, l.customerid) AS VARCHAR) AS name,
           CASE WHEN l.customerid IS NOT NULL THEN {_RUN} ELSE s.processed_date END AS processed_date
    FROM wh_dim_customer s FULL JOIN last_c l ON s.customerid = l.customerid)
"""

MERGED_CUSTOMERS_SQL = f"WITH {_CLEANED}, {_MERGED_CUSTOMERS} SELECT * FROM mc"

_RENUMBERED_PRODUCTS = f"""
  cand AS (
    SELECT stockcode, description, processed_date AS stamp, 0 AS prio,
           CAST(NULL AS DATE) AS d, CAST(NULL AS VARCHAR) AS f, productid AS o FROM wh_dim_product
    UNION ALL
    SELECT stockcode, description, {_RUN} + INTERVAL 1 DAY, 1, load_date, source_file, id FROM c),
  best AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY stockcode ORDER BY stamp DESC NULLS FIRST, prio DESC, d DESC, f DESC, o DESC) AS rn
      FROM cand) WHERE rn = 1),
  rp AS (SELECT row_number() OVER (ORDER BY stockcode) AS productid, 'Product-' || stockcode AS name,
                stockcode, description, stamp AS processed_date FROM best)
"""

MERGED_PRODUCTS_RENUMBERED_SQL = f"WITH {_CLEANED}, {_RENUMBERED_PRODUCTS} SELECT * FROM rp"

_KEPT_PRODUCTS = f"""
  kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY productid) AS rn
                          FROM wh_dim_product) WHERE rn = 1),
  last_p AS ({_LAST_BY.format(k='stockcode', t='c')}),
  merged AS (
    SELECT k.productid, coalesce(k.stockcode, l.stockcode) AS stockcode,
           CASE WHEN l.stockcode IS NOT NULL THEN l.description ELSE k.description END AS description,
           CASE WHEN l.stockcode IS NOT NULL THEN {_RUN} ELSE k.processed_date END AS processed_date
    FROM kept k FULL JOIN last_p l ON k.stockcode = l.stockcode),
  sp AS (
    SELECT CASE WHEN productid IS NULL
                THEN (SELECT coalesce(max(productid), 0) FROM wh_dim_product)
                     + row_number() OVER (PARTITION BY productid IS NULL ORDER BY stockcode)
                ELSE productid END AS productid,
           'Product-' || stockcode AS name, stockcode, description, processed_date
    FROM merged)
"""

MERGED_PRODUCTS_KEEPING_KEYS_SQL = f"WITH {_CLEANED}, {_KEPT_PRODUCTS} SELECT * FROM sp"

_EXTENSION = """
  r AS (SELECT (SELECT max(invoicedate) FROM wh_dim_date) AS old, (SELECT max(invoicedate) FROM c) AS new),
  ext AS (SELECT unnest(generate_series(old + INTERVAL 1 DAY, new, INTERVAL 1 DAY)) AS t FROM r WHERE new > old)
"""

CALENDAR_DAYS_AFTER_SQL = f"WITH {_CLEANED}, {_EXTENSION} SELECT {_narrow('t')} FROM ext"

CALENDAR_DAYS_AFTER_WIDE_SQL = f"WITH {_CLEANED}, {_EXTENSION} SELECT {_wide('t', pad=True)} FROM ext"

CALENDAR_DAYS_BOTH_WAYS_SQL = f"""
WITH {_CLEANED}, s AS (SELECT DISTINCT CAST(datekey AS DATE) AS d FROM wh_dim_date),
b AS (SELECT least((SELECT min(d) FROM s), (SELECT min(CAST(invoicedate AS DATE)) FROM c)) AS lo,
             greatest((SELECT max(d) FROM s), (SELECT max(CAST(invoicedate AS DATE)) FROM c)) AS hi),
t AS (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t FROM b)
SELECT {_wide('t')} FROM t WHERE CAST(t AS DATE) NOT IN (SELECT d FROM s)
"""

CALENDAR_GAP_DAYS_SQL = f"""
WITH {_CLEANED}, s AS (SELECT DISTINCT CAST(datekey AS DATE) AS d FROM wh_dim_date),
mm AS (SELECT min(d) AS lo, max(d) AS hi FROM s)
SELECT CAST(invoicedate AS DATE) AS sale_date, count(*) AS lines,
       CASE WHEN CAST(invoicedate AS DATE) < any_value(lo) THEN 'before'
            WHEN CAST(invoicedate AS DATE) > any_value(hi) THEN 'after' ELSE 'inside' END AS side
FROM c, mm WHERE CAST(invoicedate AS DATE) NOT IN (SELECT d FROM s)
GROUP BY CAST(invoicedate AS DATE)
"""

STAR_JOINED_LINES_SQL = f"""
WITH {_CLEANED}
SELECT c.source_file, c.load_date, c.id, c.invoiceno, c.invoicedate AS datekey, c.invoicedate,
       c.customerid AS customerkey, p.productid AS productkey, c.unitprice, c.quantity
FROM c JOIN wh_dim_product p ON p.stockcode = c.stockcode AND p.description = c.description
WHERE c.customerid IN (SELECT customerid FROM wh_dim_customer)
  AND CAST(c.invoicedate AS DATE) IN (SELECT CAST(invoicedate AS DATE) FROM wh_dim_date)
"""

NATURAL_KEY_FACTS_SQL = f"""
WITH {_CLEANED}
SELECT c.invoiceno || c.stockcode AS saleskey, c.invoiceno, c.invoicedate AS datekey, c.customerid AS customerkey,
       c.stockcode AS productkey, c.unitprice, c.quantity
FROM c JOIN wh_dim_product p ON p.stockcode = c.stockcode AND p.description = c.description
WHERE c.customerid IN (SELECT customerid FROM wh_dim_customer)
"""

CUSTOMER_COUNTRY_CHANGES_SQL = f"""
WITH {_CLEANED}, last_c AS ({_LAST_BY.format(k='customerid', t='c')}),
cnt AS (SELECT customerid, count(DISTINCT country) AS countries FROM c GROUP BY customerid)
SELECT s.customerid, s.country AS stored_country, l.country AS new_country, cnt.countries
FROM wh_dim_customer s JOIN last_c l ON l.customerid = s.customerid JOIN cnt ON cnt.customerid = s.customerid
WHERE s.country IS DISTINCT FROM l.country
"""

PRODUCT_DESCRIPTION_CHANGES_SQL = f"""
WITH {_CLEANED}, last_p AS ({_LAST_BY.format(k='stockcode', t='c')}),
cnt AS (SELECT stockcode, count(DISTINCT description) AS descriptions FROM c GROUP BY stockcode),
fs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY productid) AS rn
                      FROM wh_dim_product) WHERE rn = 1)
SELECT l.stockcode, fs.description AS stored_description, l.description AS new_description, cnt.descriptions
FROM last_p l JOIN fs ON fs.stockcode = l.stockcode JOIN cnt ON cnt.stockcode = l.stockcode
WHERE NOT EXISTS (SELECT 1 FROM wh_dim_product p WHERE p.stockcode = l.stockcode AND p.description = l.description)
"""

_PAIR_WINNER = f"""
  firsts AS ({_FIRST_BY.format(k='stockcode, description', t='c')}),
  w AS ({_LAST_BY.format(k='stockcode', t='firsts')})
"""

UPDATED_PRODUCTS_SQL = f"""
WITH {_CLEANED}, {_PAIR_WINNER}
SELECT p.productid, p.name, p.stockcode, coalesce(w.description, p.description) AS description, p.processed_date
FROM wh_dim_product p LEFT JOIN w ON w.stockcode = p.stockcode
"""

INSERTED_PRODUCTS_SQL = f"""
WITH {_CLEANED},
unseen AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM wh_dim_product p WHERE p.stockcode = c.stockcode)),
firsts AS ({_FIRST_BY.format(k='stockcode, description', t='unseen')})
SELECT (SELECT coalesce(max(productid), 0) FROM wh_dim_product)
         + row_number() OVER (ORDER BY load_date, source_file, id) AS productid,
       'Product-' || stockcode AS name, stockcode, description, CAST(NULL AS TIMESTAMP) AS processed_date
FROM firsts
"""

UPDATED_CUSTOMERS_SQL = f"""
WITH {_CLEANED}, last_c AS ({_LAST_BY.format(k='customerid', t='c')})
SELECT s.customerid, CASE WHEN l.customerid IS NOT NULL THEN l.country ELSE s.country END AS country,
       s.name, s.processed_date
FROM wh_dim_customer s LEFT JOIN last_c l ON l.customerid = s.customerid
"""

INSERTED_CUSTOMERS_SQL = f"""
WITH {_CLEANED},
unseen AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM wh_dim_customer s WHERE s.customerid = c.customerid))
SELECT customerid, country, 'Customer' || CAST(customerid AS VARCHAR) AS name, CAST(NULL AS TIMESTAMP) AS processed_date
FROM ({_FIRST_BY.format(k='customerid', t='unseen')})
"""

UPSERTED_PRODUCTS_SQL = f"SELECT * FROM ({UPDATED_PRODUCTS_SQL}) UNION ALL SELECT * FROM ({INSERTED_PRODUCTS_SQL})"
UPSERTED_CUSTOMERS_SQL = f"SELECT * FROM ({UPDATED_CUSTOMERS_SQL}) UNION ALL SELECT * FROM ({INSERTED_CUSTOMERS_SQL})"

LINES_WITH_KNOWN_CODES_SQL = f"WITH {_CLEANED} SELECT * FROM c WHERE stockcode IN (SELECT stockcode FROM wh_dim_product)"

LINES_WITH_NEW_CODES_SQL = (
    f"WITH {_CLEANED} SELECT * FROM c "
    "WHERE NOT EXISTS (SELECT 1 FROM wh_dim_product p WHERE p.stockcode = c.stockcode)"
)

LINES_NOT_IN_STORED_CODES_SQL = (
    f"WITH {_CLEANED} SELECT * FROM c WHERE stockcode NOT IN (SELECT stockcode FROM wh_dim_product)"
)

LATEST_PLUS_UNSEEN_SQL = f"""
WITH {_CLEANED}, {_RENUMBERED_PRODUCTS}
SELECT stockcode, description FROM best
UNION ALL
SELECT stockcode, description FROM c WHERE stockcode NOT IN (SELECT stockcode FROM wh_dim_product)
"""

CUSTOMERS_WITHOUT_LOAD_DAY_SQL = (
    f"SELECT * FROM wh_dim_customer WHERE processed_date IS DISTINCT FROM TIMESTAMP '{REMOVED_LOAD_DAY}'"
)

FACTS_WITHOUT_DELETED_CUSTOMERS_SQL = f"""
SELECT * FROM wh_fact_sales f WHERE NOT EXISTS (
  SELECT 1 FROM wh_dim_customer s
  WHERE s.processed_date = TIMESTAMP '{REMOVED_LOAD_DAY}' AND s.customerid = f.customerkey)
"""

REKEYED_FACTS_SQL = f"""
WITH {_CLEANED}, {_RENUMBERED_PRODUCTS},
m AS (SELECT s.productid AS old_key, rp.productid AS new_key
      FROM wh_dim_product s JOIN rp ON rp.stockcode = s.stockcode)
SELECT f.saleskey, f.productkey AS old_productkey, coalesce(m.new_key, f.productkey) AS productkey
FROM wh_fact_sales f LEFT JOIN m ON m.old_key = f.productkey
"""

_REFRESHED = f"""
  {_CLEANED}, {_RENUMBERED_PRODUCTS}, {_MERGED_CUSTOMERS}, {_EXTENSION},
  days AS (SELECT CAST(invoicedate AS DATE) AS d FROM wh_dim_date UNION SELECT CAST(t AS DATE) FROM ext),
  flagged AS (
    SELECT c.*, rp.productid,
           CASE WHEN NOT EXISTS (SELECT 1 FROM rp x WHERE x.stockcode = c.stockcode AND x.description = c.description)
                THEN 'description'
                WHEN c.customerid NOT IN (SELECT customerid FROM mc) THEN 'customer'
                WHEN CAST(c.invoicedate AS DATE) NOT IN (SELECT d FROM days) THEN 'date' END AS reason
    FROM c LEFT JOIN rp ON rp.stockcode = c.stockcode AND rp.description = c.description)
"""

APPENDED_FACTS_SQL = f"""
WITH {_REFRESHED}
SELECT (SELECT coalesce(max(saleskey), 0) FROM wh_fact_sales)
         + row_number() OVER (ORDER BY load_date, source_file, id) AS saleskey,
       invoiceno, invoicedate AS datekey, invoicedate, customerid AS customerkey, productid AS productkey,
       unitprice, quantity
FROM flagged WHERE reason IS NULL
"""

DROPPED_LINES_SQL = f"""
WITH {_REFRESHED}
SELECT source_file, load_date, id, invoiceno, stockcode, description, invoicedate, customerid, reason
FROM flagged WHERE reason IS NOT NULL
"""

APPENDED_FACTS_SAFE_SQL = f"""
WITH {_CLEANED}, {_KEPT_PRODUCTS}
SELECT (SELECT coalesce(max(saleskey), 0) FROM wh_fact_sales)
         + row_number() OVER (ORDER BY c.load_date, c.source_file, c.id) AS saleskey,
       c.invoiceno, date_trunc('day', c.invoicedate) AS datekey, c.invoicedate, c.customerid AS customerkey,
       sp.productid AS productkey, c.unitprice, c.quantity
FROM c JOIN sp ON sp.stockcode = c.stockcode
"""

FACTS_OVERLAP_SQL = f"""
WITH new AS ({APPENDED_FACTS_SQL}),
allrows AS (
  SELECT invoiceno, datekey, invoicedate, customerkey, productkey, unitprice, quantity FROM wh_fact_sales
  UNION ALL
  SELECT invoiceno, datekey, invoicedate, customerkey, productkey, unitprice, quantity FROM new)
SELECT (SELECT count(*) FROM wh_fact_sales) AS stored_rows, (SELECT count(*) FROM new) AS new_rows,
       (SELECT count(*) FROM allrows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM allrows)) AS repeated
"""

# Reference SQL (DuckDB): versions of each customer's country over the load days.
CUSTOMER_COUNTRY_VERSIONS_SQL = f"""
WITH {_CLEANED}, states AS (
  SELECT customerid, country, CAST(processed_date AS DATE) AS valid_from, 0 AS sold FROM wh_dim_customer
  UNION ALL
  SELECT customerid, country, load_date, 1 FROM c
  QUALIFY row_number() OVER (PARTITION BY customerid, load_date ORDER BY source_file DESC, id DESC) = 1
), told AS (
  SELECT *, row_number() OVER w = 1 OR country IS DISTINCT FROM lag(country) OVER w AS opens
  FROM states WINDOW w AS (PARTITION BY customerid ORDER BY sold, valid_from))
SELECT customerid, row_number() OVER w AS version, country, valid_from, lead(valid_from) OVER w AS valid_to
FROM told WHERE opens WINDOW w AS (PARTITION BY customerid ORDER BY sold, valid_from)
"""
