"""Cleaning jobs over a data folder's staged invoice lines.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs whose result
is a table of the warehouse write it below the session's shared checkpoint
folder and return a scan of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import customer_day_key, line_key
from starload.operators import cleaning
from starload.operators.keys import dense_keys
from starload.schemas import LINE_ORDER
from starload.session import run_folder, write_and_read
from starload.sources.tables import raw_lines


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily batch of staged lines, each cleaned on its own (not written)."""
    return cleaning.clean_lines(raw_lines(spark, data_dir))


def cleaned_as_one_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staged lines cleaned as one batch (quartiles over the whole input)."""
    return cleaning.clean_as_one_batch(raw_lines(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each daily batch and write the cleaned-lines table, partitioned by load day."""
    out = run_folder(spark, "cleaned_lines")
    return write_and_read(cleaned_lines(spark, data_dir), out, ["load_date"]).select(
        "id", "source_file", "load_date", "invoiceno", "stockcode", "description",
        "quantity", "invoicedate", "unitprice", "customerid", "country",
    )


def complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines that have both a description and a customer."""
    return cleaning.drop_incomplete(raw_lines(spark, data_dir)).select(
        "source_file", "load_date", "id", "description", "customerid"
    )


def first_of_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the staged lines kept when equal lines of a batch are collapsed to the first."""
    return cleaning.drop_repeats(raw_lines(spark, data_dir)).select("source_file", "load_date", "id")


def capped_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, each line's positive quantity and its value after the IQR cap."""
    kept = cleaning.staged_kept_lines(raw_lines(spark, data_dir))
    capped = cleaning.with_batch_fences(kept)
    return capped.select(
        "source_file", "load_date", "id", "quantity",
        cleaning.cap_quantity(F.col("quantity"), F.col("cap")).alias("capped_quantity"),
    )


def line_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free keys 1..N over all cleaned lines in (load_date, source_file, id) order."""
    keyed = dense_keys(cleaned_lines(spark, data_dir).select("source_file", "load_date", "id"), LINE_ORDER)
    return keyed.select("source_file", "load_date", "id", "key")


def composite_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice+code and customer+code+month+day keys of each cleaned line (not unique)."""
    return cleaned_lines(spark, data_dir).select(
        "source_file", "load_date", "id",
        line_key().alias("line_key"),
        customer_day_key().alias("customer_day_key"),
    )


# Reference SQL (DuckDB) for the cleaned lines: per load_date, drop incomplete
# lines and repeats, make quantities positive, cap at q3 + 10 IQR, cap prices.
CLEANED_LINES_SQL = """
WITH complete AS (
  SELECT *, row_number() OVER (
      PARTITION BY load_date, invoiceno, stockcode, description, quantity, invoicedate,
                   unitprice, customerid, country
      ORDER BY source_file, id) AS rn
  FROM raw_invoice_lines
  WHERE description IS NOT NULL AND customerid IS NOT NULL AND NOT isnan(customerid)
), kept AS (
  SELECT * REPLACE (abs(quantity) AS quantity) FROM complete WHERE rn = 1
), fences AS (
  SELECT load_date,
         quantile_cont(quantity, 0.75) + 10 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS cap
  FROM kept GROUP BY load_date
)
SELECT k.id, k.source_file, k.load_date, k.invoiceno, k.stockcode, k.description,
       CASE WHEN k.quantity > f.cap THEN CAST(trunc(f.cap) AS BIGINT) ELSE k.quantity END AS quantity,
       strptime(k.invoicedate, '%m/%d/%Y %H:%M') AS invoicedate,
       CASE WHEN isnan(k.unitprice) THEN NULL WHEN k.unitprice > 750 THEN 750.0 ELSE k.unitprice END AS unitprice,
       CAST(trunc(k.customerid) AS BIGINT) AS customerid,
       k.country
FROM kept k JOIN fences f USING (load_date)
"""

# Reference SQL (DuckDB): staged lines with both a description and a customer.
COMPLETE_LINES_SQL = """
SELECT source_file, load_date, id, description, customerid
FROM raw_invoice_lines
WHERE description IS NOT NULL AND customerid IS NOT NULL AND NOT isnan(customerid)
"""

# Reference SQL (DuckDB): first line of each set of equal lines per load_date.
FIRST_OF_REPEATS_SQL = """
SELECT source_file, load_date, id FROM (
  SELECT *, row_number() OVER (
      PARTITION BY load_date, invoiceno, stockcode, description, quantity, invoicedate,
                   unitprice, customerid, country
      ORDER BY source_file, id) AS rn
  FROM raw_invoice_lines) WHERE rn = 1
"""

# Reference SQL (DuckDB): positive quantity and its capped value per cleaned line.
CAPPED_QUANTITIES_SQL = """
WITH complete AS (
  SELECT *, row_number() OVER (
      PARTITION BY load_date, invoiceno, stockcode, description, quantity, invoicedate,
                   unitprice, customerid, country
      ORDER BY source_file, id) AS rn
  FROM raw_invoice_lines
  WHERE description IS NOT NULL AND customerid IS NOT NULL AND NOT isnan(customerid)
), kept AS (
  SELECT source_file, load_date, id, abs(quantity) AS quantity FROM complete WHERE rn = 1
), fences AS (
  SELECT load_date,
         quantile_cont(quantity, 0.75) + 10 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS cap
  FROM kept GROUP BY load_date
)
SELECT k.source_file, k.load_date, k.id, k.quantity,
       CASE WHEN k.quantity > f.cap THEN CAST(trunc(f.cap) AS BIGINT) ELSE k.quantity END AS capped_quantity
FROM kept k JOIN fences f USING (load_date)
"""

# Reference SQL (DuckDB): gap-free position of each cleaned line.
LINE_POSITIONS_SQL = (
    "SELECT source_file, load_date, id, "
    "row_number() OVER (ORDER BY load_date, source_file, id) AS key FROM ("
    + CLEANED_LINES_SQL
    + ")"
)

# Reference SQL (DuckDB): the two composite keys of each cleaned line.
COMPOSITE_LINE_KEYS_SQL = (
    "SELECT source_file, load_date, id, invoiceno || stockcode AS line_key, "
    "CAST(customerid AS VARCHAR) || stockcode || strftime(invoicedate, '%m') || strftime(invoicedate, '%d') "
    "AS customer_day_key FROM ("
    + CLEANED_LINES_SQL
    + ")"
)

# Reference SQL (DuckDB): all staged lines cleaned as one batch; of equal lines
# the first in (load_date, source_file, id) order is kept.
CLEANED_AS_ONE_BATCH_SQL = """
WITH complete AS (
  SELECT *, row_number() OVER (
      PARTITION BY invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
      ORDER BY load_date, source_file, id) AS rn
  FROM raw_invoice_lines
  WHERE description IS NOT NULL AND customerid IS NOT NULL AND NOT isnan(customerid)
), kept AS (
  SELECT * REPLACE (abs(quantity) AS quantity) FROM complete WHERE rn = 1
), fence AS (
  SELECT quantile_cont(quantity, 0.75) + 10 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS cap
  FROM kept
)
SELECT k.id, k.source_file, k.load_date, k.invoiceno, k.stockcode, k.description,
       CASE WHEN k.quantity > f.cap THEN CAST(trunc(f.cap) AS BIGINT) ELSE k.quantity END AS quantity,
       strptime(k.invoicedate, '%m/%d/%Y %H:%M') AS invoicedate,
       CASE WHEN isnan(k.unitprice) THEN NULL WHEN k.unitprice > 750 THEN 750.0 ELSE k.unitprice END AS unitprice,
       CAST(trunc(k.customerid) AS BIGINT) AS customerid,
       k.country
FROM kept k, fence f
"""
