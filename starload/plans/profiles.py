"""Profiling jobs over the staged invoice lines of a data folder.

These answer the questions a data team asks before and after cleaning: what
is missing, what repeats, how quantities and prices are distributed per daily
batch, where the caps fall, and what each landing file delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import nan_to_null, try_parse_invoice_time
from starload.operators import cleaning, profiling
from starload.operators.keys import dense_keys
from starload.schemas import DATA_COLUMNS
from starload.session import join_small
from starload.sources.tables import raw_lines
from starload.plans.cleaning import CLEANED_LINES_SQL, cleaned_lines

RAW_COLUMNS = [
    "id", "invoiceno", "stockcode", "description", "quantity", "invoicedate",
    "unitprice", "customerid", "country", "source_file", "load_date",
]
PRICE_THRESHOLDS = (190.0, 750.0)
PREVIEW_ROWS = 5
APPROX_ACCURACY = 1000  # relative rank error 1/1000
APPROX_DISTINCT_RSD = 0.01


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the staged lines (NaN counts for doubles)."""
    return profiling.null_counts(raw_lines(spark, data_dir), RAW_COLUMNS)


def null_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column among lines lacking a customer, with that line count."""
    raw = raw_lines(spark, data_dir)
    no_customer = raw.where(profiling.missing_flag(raw, "customerid"))
    wide = no_customer.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(profiling.missing_flag(raw, c)).alias(f"m_{c}") for c in RAW_COLUMNS],
    )
    return profiling.unpivot_columns(wide, ["_rows"], RAW_COLUMNS, "m_", "missing").select(
        "column_name", "missing", F.col("_rows").alias("rows")
    )


def incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines missing a description or a customer, with which is missing."""
    return cleaning.incomplete_lines(raw_lines(spark, data_dir)).select(
        "source_file", "load_date", "id", "invoiceno", "stockcode", "description", "customerid", "missing"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows and present values per data column."""
    return profiling.present_counts(raw_lines(spark, data_dir), "load_date", DATA_COLUMNS)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: lines, surplus repeated lines and surplus repeated (invoice, code) pairs."""
    raw = raw_lines(spark, data_dir)
    whole = profiling.surplus_counts(raw, "load_date", DATA_COLUMNS, "repeated_lines")
    keys = profiling.surplus_counts(raw, "load_date", ["invoiceno", "stockcode"], "repeated_keys").drop("_lines")
    return whole.join(keys, "load_date").select(
        "load_date", F.col("_lines").cast("long").alias("lines"), "repeated_lines", "repeated_keys"
    )


def quantity_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw quantity value, commonest first."""
    return profiling.value_frequencies(raw_lines(spark, data_dir), "quantity")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating an earlier line of their batch, with the first occurrence."""
    return cleaning.repeated_lines(raw_lines(spark, data_dir))


def invoice_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose (invoice, code) occurs more than once in their batch, with the group size."""
    raw = raw_lines(spark, data_dir).select(
        "source_file", "load_date", "id", "invoiceno", "stockcode", "description", "quantity"
    )
    return profiling.group_members(raw, ["load_date", "invoiceno", "stockcode"])


def sorted_invoice_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated (invoice, code) groups in review order, with their position."""
    groups = invoice_code_groups(spark, data_dir).select(
        "source_file", "load_date", "id", "invoiceno", "stockcode",
        F.col("invoiceno").isNull().alias("_ni"), F.col("stockcode").isNull().alias("_ns"),
    )
    order = ["_ni", "invoiceno", "_ns", "stockcode", "load_date", "source_file", "id"]
    return dense_keys(groups, order, "pos", 1).select("pos", "source_file", "load_date", "id", "invoiceno", "stockcode")


def first_lines(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` staged lines in load order, numbered from 1 (a preview)."""
    order = ["load_date", "source_file", "id"]
    head = raw_lines(spark, data_dir).orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.select(pos.alias("pos"), *RAW_COLUMNS)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, de-duplicated lines with positive quantity, staged once."""
    return cleaning.staged_kept_lines(raw_lines(spark, data_dir))


def batch_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantity and price quartiles per load day, as the cleaning step sees them."""
    return cleaning.batch_quartiles(_prepared(spark, data_dir))


def batch_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: quantity IQR and cap fence (factor 10), price IQR and fence (factor 1.5)."""
    q = cleaning.batch_quartiles(_prepared(spark, data_dir))
    qi = F.col("quantity_q3") - F.col("quantity_q1")
    pi = F.col("price_q3") - F.col("price_q1")
    return q.select(
        "load_date",
        qi.alias("quantity_iqr"),
        (F.col("quantity_q3") + cleaning.QUANTITY_IQR_FACTOR * qi).alias("quantity_fence"),
        pi.alias("price_iqr"),
        (F.col("price_q3") + cleaning.PRICE_IQR_FACTOR * pi).alias("price_fence"),
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of cleaned quantity and price per load day."""
    cleaned = cleaned_lines(spark, data_dir)
    values = cleaned.selectExpr(
        "load_date", "stack(2, 'quantity', CAST(quantity AS DOUBLE), 'unitprice', unitprice) AS (measure, value)"
    )
    return profiling.box_stats(values, ["load_date", "measure"])


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day, before capping: lines over the quantity fence and over the price thresholds."""
    kept = cleaning.with_batch_fences(_prepared(spark, data_dir))
    price = nan_to_null("unitprice")
    return kept.groupBy("load_date").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("quantity") > F.col("cap")).alias("over_quantity_fence"),
        F.count_if(price > PRICE_THRESHOLDS[0]).alias("over_190"),
        F.count_if(price > PRICE_THRESHOLDS[1]).alias("over_750"),
    )


def max_below_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: the quantity fence and the largest quantity strictly under it."""
    kept = cleaning.with_batch_fences(_prepared(spark, data_dir))
    return kept.groupBy("load_date", F.col("cap").alias("fence")).agg(
        F.max(F.when(F.col("quantity") < F.col("cap"), F.col("quantity"))).alias("max_below")
    )


def negative_quantity_lines(spark: SparkSession, data_dir: str, threshold: int = 0) -> DataFrame:
    """Staged lines with quantity below the threshold: returns and write-offs."""
    return raw_lines(spark, data_dir).where(F.col("quantity") < threshold).select(
        "source_file", "load_date", "id", "invoiceno", "stockcode", "description", "quantity", "customerid"
    )


def masked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line, its eight data values blanked unless the quantity is positive."""
    keep = F.col("quantity") > 0
    return raw_lines(spark, data_dir).select(
        "source_file", "load_date", "id", *[F.when(keep, F.col(c)).alias(c) for c in DATA_COLUMNS]
    )


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day and column: rows, missing and distinct present values, in one aggregation.

    Lines of a file are brought together first: they repeat most values, so a task keeps
    few distinct ones, and its share of the lines does not grow with the table.
    """
    columns = [c for c in RAW_COLUMNS if c != "load_date"]
    lines = raw_lines(spark, data_dir).hint("rebalance", "load_date", "source_file")
    return profiling.batch_profile(lines, "load_date", columns)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines loaded more than one day after their sale."""
    raw = raw_lines(spark, data_dir)
    sale = F.to_date(try_parse_invoice_time("invoicedate"))
    lag = F.datediff("load_date", sale)
    return raw.select("source_file", "load_date", "id", "invoiceno", sale.alias("sale_date"), lag.alias("lag_days")).where(
        F.col("lag_days") > 1
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged file and load day: lines, invoice values, distinct invoices, id range."""
    return raw_lines(spark, data_dir).groupBy("source_file", "load_date").agg(
        F.count("*").alias("lines"),
        F.count("invoiceno").alias("invoice_values"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantity quartiles per load day (rank error about n / 1000)."""
    kept = _prepared(spark, data_dir)
    q = F.percentile_approx("quantity", [0.25, 0.75], APPROX_ACCURACY)
    return kept.groupBy("load_date").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "load_date", "n", F.col("_q")[0].alias("approx_q1"), F.col("_q")[1].alias("approx_q3")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers and stock codes per load day of cleaned lines."""
    return cleaned_lines(spark, data_dir).groupBy("load_date").agg(
        F.approx_count_distinct("customerid", APPROX_DISTINCT_RSD).cast("double").alias("customers"),
        F.approx_count_distinct("stockcode", APPROX_DISTINCT_RSD).cast("double").alias("stockcodes"),
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: lines arrived, dropped, repeated, flipped and capped, fences and value."""
    raw = raw_lines(spark, data_dir)
    arrived = raw.groupBy("load_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("description").isNotNull() & ~profiling.missing_flag(raw, "customerid")).alias("after_nulls"),
    )
    kept = cleaning.staged_kept_lines(raw, flip_negatives=False)
    fences = cleaning.quantity_fences(kept.withColumn("quantity", F.abs("quantity")))
    with_fence = join_small(kept, fences, "load_date")
    qty = F.abs("quantity")
    capped_qty = cleaning.cap_quantity(qty, F.col("cap"))
    price = cleaning.cap_price(F.col("unitprice"))
    per_batch = with_fence.groupBy("load_date", "q1", "q3", "cap").agg(
        F.count("*").alias("cleaned"),
        F.count_if(F.col("quantity") < 0).alias("flipped"),
        F.count_if(qty > F.col("cap")).alias("qty_capped"),
        F.count_if(nan_to_null("unitprice") > cleaning.PRICE_CAP).alias("price_capped"),
        F.count_distinct("customerid").alias("customers"),
        F.count_distinct("stockcode").alias("stockcodes"),
        F.sum(capped_qty * price).alias("value"),
    )
    # A day without any complete line still arrived: its counts are 0 and it has no fences.
    counts = ["cleaned", "flipped", "qty_capped", "price_capped", "customers", "stockcodes"]
    return arrived.join(per_batch, "load_date", "left").fillna(0, counts).select(
        "load_date", "raw_rows", "after_nulls", "cleaned", "flipped", "q1", "q3", "cap",
        "qty_capped", "price_capped", "customers", "stockcodes", "value",
    )


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the staged table ``raw_invoice_lines`` that state what
# each profile returns; the tests compare the jobs with them.

_DOUBLES = ("unitprice", "customerid")
_DATA = ", ".join(DATA_COLUMNS)


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"{c} IS NULL"


def _present_sql(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if c in _DOUBLES else c


_KEPT_SQL = f"""
  SELECT * REPLACE (abs(quantity) AS quantity) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date, {_DATA} ORDER BY source_file, id) AS rn
    FROM raw_invoice_lines
    WHERE description IS NOT NULL AND customerid IS NOT NULL AND NOT isnan(customerid)) WHERE rn = 1
"""

_QUARTILES_SQL = f"""
  SELECT load_date,
         quantile_cont(quantity, 0.25) AS quantity_q1, quantile_cont(quantity, 0.75) AS quantity_q3,
         quantile_cont(unitprice, 0.25) FILTER (WHERE unitprice IS NOT NULL AND NOT isnan(unitprice)) AS price_q1,
         quantile_cont(unitprice, 0.75) FILTER (WHERE unitprice IS NOT NULL AND NOT isnan(unitprice)) AS price_q3
  FROM ({_KEPT_SQL}) GROUP BY load_date
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing FROM raw_invoice_lines"
    for c in RAW_COLUMNS
)

NULL_COOCCURRENCE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing, count(*) AS rows "
    f"FROM raw_invoice_lines WHERE {_missing_sql('customerid')}"
    for c in RAW_COLUMNS
)

INCOMPLETE_LINES_SQL = f"""
SELECT source_file, load_date, id, invoiceno, stockcode, description, customerid,
       CASE WHEN description IS NULL AND {_missing_sql('customerid')} THEN 'both'
            WHEN description IS NULL THEN 'description' ELSE 'customerid' END AS missing
FROM raw_invoice_lines WHERE description IS NULL OR {_missing_sql('customerid')}
"""

ROW_COUNTS_SQL = (
    "SELECT load_date, count(*) AS rows, "
    + ", ".join(f"count({_present_sql(c)}) AS {c}" for c in DATA_COLUMNS)
    + " FROM raw_invoice_lines GROUP BY load_date"
)

DUPLICATE_COUNT_SQL = f"""
WITH w AS (SELECT load_date, count(*) AS n FROM raw_invoice_lines GROUP BY load_date, {_DATA}),
     k AS (SELECT load_date, count(*) AS n FROM raw_invoice_lines GROUP BY load_date, invoiceno, stockcode),
     a AS (SELECT load_date, sum(n) AS lines, count(*) AS groups FROM w GROUP BY load_date),
     b AS (SELECT load_date, sum(n) AS lines, count(*) AS groups FROM k GROUP BY load_date)
SELECT a.load_date, a.lines, a.lines - a.groups AS repeated_lines, b.lines - b.groups AS repeated_keys
FROM a JOIN b USING (load_date)
"""

QUANTITY_FREQUENCIES_SQL = """
SELECT quantity, count(*) AS lines,
       CAST(row_number() OVER (ORDER BY count(*) DESC, quantity) AS INTEGER) AS rank
FROM raw_invoice_lines WHERE quantity IS NOT NULL GROUP BY quantity
"""

REPEATED_LINES_SQL = f"""
SELECT source_file, load_date, id, first_source_file, first_id FROM (
  SELECT source_file, load_date, id,
         row_number() OVER w AS rn,
         first_value(source_file) OVER w AS first_source_file,
         first_value(id) OVER w AS first_id
  FROM raw_invoice_lines
  WINDOW w AS (PARTITION BY load_date, {_DATA} ORDER BY source_file, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE rn > 1
"""

INVOICE_CODE_GROUPS_SQL = """
SELECT * FROM (
  SELECT source_file, load_date, id, invoiceno, stockcode, description, quantity,
         count(*) OVER (PARTITION BY load_date, invoiceno, stockcode) AS group_size
  FROM raw_invoice_lines) WHERE group_size >= 2
"""

SORTED_INVOICE_CODE_GROUPS_SQL = f"""
SELECT row_number() OVER (ORDER BY invoiceno NULLS LAST, stockcode NULLS LAST, load_date, source_file, id) AS pos,
       source_file, load_date, id, invoiceno, stockcode
FROM ({INVOICE_CODE_GROUPS_SQL})
"""

FIRST_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY load_date, source_file, id) AS INTEGER) AS pos,
       id, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, source_file, load_date
FROM raw_invoice_lines ORDER BY load_date, source_file, id LIMIT 5
"""

BATCH_QUARTILES_SQL = _QUARTILES_SQL

BATCH_FENCES_SQL = f"""
SELECT load_date, quantity_q3 - quantity_q1 AS quantity_iqr,
       quantity_q3 + 10 * (quantity_q3 - quantity_q1) AS quantity_fence,
       price_q3 - price_q1 AS price_iqr, price_q3 + 1.5 * (price_q3 - price_q1) AS price_fence
FROM ({_QUARTILES_SQL})
"""

OUTLIER_COUNTS_SQL = f"""
WITH k AS ({_KEPT_SQL}),
     f AS (SELECT load_date, quantile_cont(quantity, 0.75) + 10 * (quantile_cont(quantity, 0.75)
                 - quantile_cont(quantity, 0.25)) AS fence FROM k GROUP BY load_date)
SELECT k.load_date, count(*) AS lines,
       count(*) FILTER (WHERE quantity > fence) AS over_quantity_fence,
       count(*) FILTER (WHERE unitprice > 190 AND NOT isnan(unitprice)) AS over_190,
       count(*) FILTER (WHERE unitprice > 750 AND NOT isnan(unitprice)) AS over_750
FROM k JOIN f USING (load_date) GROUP BY k.load_date
"""

MAX_BELOW_FENCE_SQL = f"""
WITH k AS ({_KEPT_SQL}),
     f AS (SELECT load_date, quantile_cont(quantity, 0.75) + 10 * (quantile_cont(quantity, 0.75)
                 - quantile_cont(quantity, 0.25)) AS fence FROM k GROUP BY load_date)
SELECT k.load_date, any_value(fence) AS fence, max(quantity) FILTER (WHERE quantity < fence) AS max_below
FROM k JOIN f USING (load_date) GROUP BY k.load_date
"""

NEGATIVE_QUANTITY_LINES_SQL = """
SELECT source_file, load_date, id, invoiceno, stockcode, description, quantity, customerid
FROM raw_invoice_lines WHERE quantity < 0
"""

MASKED_LINES_SQL = "SELECT source_file, load_date, id, " + ", ".join(
    f"CASE WHEN quantity > 0 THEN {c} END AS {c}" for c in DATA_COLUMNS
) + " FROM raw_invoice_lines"

BATCH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT load_date, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing, "
    f"count(DISTINCT {_present_sql(c)}) AS distinct_values FROM raw_invoice_lines GROUP BY load_date"
    for c in RAW_COLUMNS
    if c != "load_date"
)

LATE_LINES_SQL = """
SELECT * FROM (
  SELECT source_file, load_date, id, invoiceno,
         CAST(try_strptime(invoicedate, '%m/%d/%Y %H:%M') AS DATE) AS sale_date,
         CAST(date_diff('day', CAST(try_strptime(invoicedate, '%m/%d/%Y %H:%M') AS DATE), load_date) AS INTEGER)
           AS lag_days
  FROM raw_invoice_lines) WHERE lag_days > 1
"""

INGEST_AUDIT_SQL = """
SELECT source_file, load_date, count(*) AS lines, count(invoiceno) AS invoice_values,
       count(DISTINCT invoiceno) AS invoices, min(id) AS first_id, max(id) AS last_id
FROM raw_invoice_lines GROUP BY source_file, load_date
"""

LOAD_RECONCILIATION_SQL = f"""
WITH arrived AS (
  SELECT load_date, count(*) AS raw_rows,
         count(*) FILTER (WHERE description IS NOT NULL AND customerid IS NOT NULL AND NOT isnan(customerid))
           AS after_nulls
  FROM raw_invoice_lines GROUP BY load_date),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date, {_DATA} ORDER BY source_file, id) AS rn
    FROM raw_invoice_lines
    WHERE description IS NOT NULL AND customerid IS NOT NULL AND NOT isnan(customerid)) WHERE rn = 1),
f AS (SELECT load_date, quantile_cont(abs(quantity), 0.25) AS q1, quantile_cont(abs(quantity), 0.75) AS q3
      FROM kept GROUP BY load_date),
per AS (
  SELECT k.load_date, any_value(q1) AS q1, any_value(q3) AS q3, any_value(q3 + 10 * (q3 - q1)) AS cap,
         count(*) AS cleaned,
         count(*) FILTER (WHERE quantity < 0) AS flipped,
         count(*) FILTER (WHERE abs(quantity) > q3 + 10 * (q3 - q1)) AS qty_capped,
         count(*) FILTER (WHERE unitprice > 750 AND NOT isnan(unitprice)) AS price_capped,
         count(DISTINCT customerid) AS customers, count(DISTINCT stockcode) AS stockcodes,
         sum(CASE WHEN abs(quantity) > q3 + 10 * (q3 - q1) THEN trunc(q3 + 10 * (q3 - q1)) ELSE abs(quantity) END
             * CASE WHEN isnan(unitprice) THEN NULL WHEN unitprice > 750 THEN 750.0 ELSE unitprice END) AS value
  FROM kept k JOIN f USING (load_date) GROUP BY k.load_date)
SELECT a.load_date, raw_rows, after_nulls, coalesce(cleaned, 0) AS cleaned, coalesce(flipped, 0) AS flipped,
       q1, q3, cap, coalesce(qty_capped, 0) AS qty_capped, coalesce(price_capped, 0) AS price_capped,
       coalesce(customers, 0) AS customers, coalesce(stockcodes, 0) AS stockcodes, value
FROM arrived a LEFT JOIN per USING (load_date)
"""

# Reference SQL (DuckDB): box-plot numbers of cleaned quantity and price per load day.
BOX_STATS_SQL = f"""
WITH cleaned AS ({CLEANED_LINES_SQL}),
present AS (
  SELECT load_date, 'quantity' AS measure, CAST(quantity AS DOUBLE) AS value FROM cleaned WHERE quantity IS NOT NULL
  UNION ALL
  SELECT load_date, 'unitprice', unitprice FROM cleaned WHERE unitprice IS NOT NULL AND NOT isnan(unitprice)),
boxes AS (
  SELECT load_date, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM present GROUP BY ALL),
fenced AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM present JOIN boxes USING (load_date, measure))
SELECT load_date, measure, count(*) AS n, q1, median, q3,
       min(value) FILTER (value >= low) AS whisker_low, max(value) FILTER (value <= high) AS whisker_high,
       count(*) FILTER (value < low OR value > high) AS outliers
FROM fenced GROUP BY load_date, measure, q1, median, q3
"""
