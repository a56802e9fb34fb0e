"""Loads that never renumber: load days in any order, again, or with fewer lines than before.

Beside the facts, the warehouse keeps a register of its own loads:

* ``product_keys`` is only ever added to: a code keeps the key it was given first;
* ``loaded_days`` has the range of sales keys of each load day. A day that is loaded
  again gets the same keys, other days keep theirs;
* ``day_values`` has what each load day says of its customers and products. A dimension
  value is that of the latest load day that has one, so an older day never overwrites a
  newer value, and a value goes when the last lines that said it are withdrawn;
* ``fact_lines`` has the staged line behind each fact.

Surrogate keys thus follow the order of loading, values the order of load days. A load
reads the lines of its own days only; what it needs of other days is in the register.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import day_start, member_name
from starload.operators import calendar as cal
from starload.operators import dimensions as dims
from starload.operators.cleaning import clean_lines
from starload.operators.facts import fact_columns
from starload.operators.keys import dense_keys, max_or
from starload.operators.quality import check_schema
from starload.plans.cleaning import CLEANED_LINES_SQL
from starload.plans.loads import batches, calendar_rows, check_stored_tables, seeded_store
from starload.schemas import FACT_COLUMNS, LINE_ORDER, RAW_LINES
from starload.session import join_small, run_folder, write_and_read
from starload.sources import tables
from starload.sources.warehouse_store import BASE_DAY, PARTITIONED, WarehouseStore

CUSTOMER, PRODUCT = "customer", "product"


def replace_days(store: WarehouseStore, table: str, rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Check and write the rows of ``days``, replacing what the table held of them; returns them read back."""
    rows = rows.select(*PARTITIONED[table].names)
    check_schema(rows, PARTITIONED[table], table)
    store.write_partitions(table, rows, days=days)
    return store.read_days(table, days)


# ------------------------------------------------------------------- register


def _base(store: WarehouseStore, table: str) -> DataFrame:
    """A dimension as it was before any registered load."""
    return store.snapshot(table, store.versions(table)[0])


def _stored_codes(store: WarehouseStore) -> DataFrame:
    """``(stockcode, productid)`` of the products before any registered load; the smallest key of a code counts."""
    stored = _base(store, "dimproduct").where(F.col("stockcode").isNotNull())
    return stored.groupBy("stockcode").agg(F.min("productid").alias("productid"))


def product_keys(store: WarehouseStore) -> DataFrame:
    """``(stockcode, productid)`` of every code that ever got a key."""
    return _stored_codes(store).unionByName(store.read("product_keys").drop("load_date"))


def _register_codes(store: WarehouseStore, lines: DataFrame) -> None:
    """Give keys after the largest one to codes that have none, by first load day and code."""
    first = lines.where(F.col("stockcode").isNotNull()).groupBy("stockcode").agg(F.min("load_date").alias("load_date"))
    known = product_keys(store)
    unseen = first.join(known, "stockcode", "left_anti")
    highest = max(max_or(known, "productid", 0), max_or(_base(store, "dimproduct"), "productid", 0))
    keyed = dense_keys(unseen, ["load_date", "stockcode"], "productid", highest + 1)
    check_schema(keyed, PARTITIONED["product_keys"], "product_keys")
    keyed.hint("rebalance", "load_date").write.mode("append").partitionBy("load_date").parquet(store.path("product_keys"))


def _register_days(store: WarehouseStore, numbered: DataFrame, days: list[dt.date]) -> dict[dt.date, int]:
    """Reserve the sales keys of ``days`` and return how far each day's keys lie from its lines' places.

    A day loaded before starts at the same key again, unless it has more lines than its
    range holds: then it moves behind the largest key, as a new day does.
    """
    counted = numbered.groupBy("load_date").agg(
        F.min("_place"), F.count("*"), F.min(F.to_date("invoicedate")), F.max(F.to_date("invoicedate"))
    )
    found = {day: rest for day, *rest in counted.collect()}
    register = {r.load_date: r for r in store.read("loaded_days").collect()}
    if BASE_DAY not in register:
        base_key = max_or(store.read_days("fact_sales", [BASE_DAY]), "saleskey", 0)
        register[BASE_DAY] = None
        days_with_base, rows = [BASE_DAY, *days], [(None, base_key, None, None, BASE_DAY)]
    else:
        base_key = 0
        days_with_base, rows = days, []
    following = max([base_key, *(r.last_key for r in register.values() if r and r.last_key is not None)]) + 1
    shifts = {}
    for day in days:
        place, lines, first_sale, last_sale = found.get(day, (0, 0, None, None))
        old = register.get(day)
        if old and old.first_key is not None and lines <= old.last_key - old.first_key + 1:
            first, last = old.first_key, old.last_key
        elif lines:
            first, last = following, following + lines - 1
            following += lines
        else:
            first, last = None, None
        if lines:
            shifts[day] = first - place
        rows.append((first, last, first_sale, last_sale, day))
    replace_days(store, "loaded_days", store.spark.createDataFrame(rows, PARTITIONED["loaded_days"]), days_with_base)
    return shifts


def _register_values(store: WarehouseStore, cleaned: DataFrame, days: list[dt.date]) -> None:
    """Keep the last country of each customer and the last description of each code, per load day."""

    def last(dimension: str, member: str, value: str) -> DataFrame:
        lines = cleaned.where(F.col(member).isNotNull())
        return dims.last_values(lines, ["load_date", member], [value]).select(
            F.lit(dimension).alias("dimension"), F.col(member).cast("string").alias("member"), F.col(value).alias("value"), "load_date"
        )

    values = last(CUSTOMER, "customerid", "country").unionByName(last(PRODUCT, "stockcode", "description"))
    replace_days(store, "day_values", values, days)


# ----------------------------------------------------------------- dimensions


def _newest(store: WarehouseStore, dimension: str) -> DataFrame:
    """``(member, _value, _day)``: each member's value on the latest load day that has the member."""
    rows = store.read("day_values").where(F.col("dimension") == dimension)
    newest = rows.groupBy("member").agg(F.max_by(F.struct("value", "load_date"), "load_date").alias("v"))
    return newest.select("member", F.col("v.value").alias("_value"), F.col("v.load_date").alias("_day"))


def _refresh_dimensions(store: WarehouseStore) -> None:
    """Write the dimensions as the state before all loads and the register make them."""
    loaded = store.read("loaded_days").where(F.col("load_date") > F.lit(BASE_DAY))
    as_of = loaded.agg(F.max("load_date")).first()[0]
    if as_of is None or as_of <= store.versions("dimcustomer")[0]:
        raise ValueError("only days after the warehouse's first state can be loaded")
    newer = F.col("_day").isNotNull()
    stamp = F.when(newer, F.col("_day").cast("timestamp_ntz")).otherwise(F.col("processed_date")).alias("processed_date")

    base = _base(store, "dimcustomer")
    new = _newest(store, CUSTOMER).withColumn("customerid", F.col("member").cast("long"))
    customers = base.select("customerid", "country", "processed_date").join(new, "customerid", "full").select(
        "customerid",
        F.when(newer, F.col("_value")).otherwise(F.col("country")).alias("country"),
        member_name(dims.CUSTOMER_PREFIX, "customerid").alias("name"),
        stamp,
    )
    check_schema(customers, base.schema, "dimcustomer")

    base = _base(store, "dimproduct")
    kept = base.groupBy("stockcode").agg(F.min_by(F.struct("description", "processed_date"), "productid").alias("_k"))
    products = (
        kept.select("stockcode", "_k.*")
        .join(_newest(store, PRODUCT).withColumnRenamed("member", "stockcode"), "stockcode", "full")
        .join(product_keys(store), "stockcode")
        .select(
            "productid",
            member_name(dims.PRODUCT_PREFIX, "stockcode").alias("name"),
            "stockcode",
            F.when(newer, F.col("_value")).otherwise(F.col("description")).alias("description"),
            stamp,
        )
    )
    check_schema(products, base.schema, "dimproduct")

    base = _base(store, "dimdate")
    sales = loaded.select(F.explode(F.array("first_sale", "last_sale")).alias("invoicedate"))
    added = cal.extend_both_ways(base, sales).select(F.col("datekey").alias("t"))
    calendar = base.unionByName(calendar_rows(added, base))
    check_schema(calendar, base.schema, "dimdate")

    store.write_snapshot("dimcustomer", customers, as_of)
    store.write_snapshot("dimproduct", products, as_of)
    store.write_snapshot("dimdate", calendar, as_of)


# ---------------------------------------------------------------------- loads


def load(store: WarehouseStore, raw: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """Load the staged lines ``raw`` as the whole content of ``days`` (by default the days it has lines of).

    Each day is cleaned on its own. New days get keys after all given ones, in the order
    of days; a day loaded before is replaced under the keys it had, even by nothing. Loading
    the same lines again changes nothing. ``raw`` must not read the days' own staged
    folders, which are replaced first. Returns the facts of the days.
    """
    days = sorted(set(days or batches(raw)))
    if not days:
        return store.read_days("fact_sales", [])
    check_stored_tables(store)
    staged = replace_days(store, "raw_data", raw, days)
    cleaned = replace_days(store, "retail_cleaned", clean_lines(staged), days)
    sold = cleaned.where(F.col("stockcode").isNotNull())
    _register_codes(store, sold)
    numbered = dense_keys(sold, LINE_ORDER, "_place", 0)
    shifts = _register_days(store, numbered, days)
    _register_values(store, cleaned, days)
    _refresh_dimensions(store)

    # One shift per load day, so the table of shifts is small however many lines there are.
    moved = store.spark.createDataFrame(list(shifts.items()), "load_date date, _shift long")
    keyed = join_small(numbered, moved, "load_date").withColumn("saleskey", F.col("_place") + F.col("_shift"))
    replace_days(store, "fact_lines", keyed, days)
    replace_days(store, "rejects", cleaned.where(F.col("stockcode").isNull()).withColumn("reason", F.lit("no code")), days)
    resolved = join_small(keyed, product_keys(store), "stockcode")
    facts = resolved.select(*fact_columns(F.col("productid"), day_start("invoicedate")), "load_date")
    return replace_days(store, "fact_sales", facts, days).select(*FACT_COLUMNS)


def withdraw_redeliveries(store: WarehouseStore) -> list[dt.date]:
    """Load the days again that hold files delivered before, without those files; returns the days.

    A file counts for the first load day it came on. Withdrawn lines leave the staged
    table as well, so a second call finds nothing to do.
    """
    staged = store.read("raw_data")
    first = staged.groupBy("source_file").agg(F.min("load_date").alias("_first"))
    marked = join_small(staged, first, "source_file").withColumn("_again", F.col("load_date") > F.col("_first"))
    days = batches(marked.where("_again"))
    if days:
        # Written apart, because the staged days are replaced while this is read.
        rest = marked.where(F.col("load_date").isin(days) & ~F.col("_again")).select(*RAW_LINES.names)
        load(store, write_and_read(rest, run_folder(store.spark, "remaining")), days)
    return days


# ----------------------------------------------------------------------- jobs

# The week that a scheduler missed: first and last load day.
MISSED_WEEK = (dt.date(2024, 2, 27), dt.date(2024, 3, 4))


def backfill_days(spark: SparkSession, data_dir: str, missed: tuple[dt.date, dt.date] = MISSED_WEEK) -> DataFrame:
    """Load all staged days but the missed ones, then those; returns the facts of the missed
    days with the country of the customer and the description of the product as they are now."""
    store = seeded_store(spark, data_dir)
    raw = tables.raw_lines(spark, data_dir)
    late = F.col("load_date").between(*map(F.lit, missed))
    load(store, raw.where(~late))
    facts = load(store, raw.where(late))
    latest = store.versions("dimcustomer")[-1]
    customers = store.snapshot("dimcustomer", latest).select(F.col("customerid").alias("customerkey"), "country")
    products = store.snapshot("dimproduct", latest).select(F.col("productid").alias("productkey"), "description")
    return join_small(join_small(facts, customers, "customerkey"), products, "productkey").select(
        *FACT_COLUMNS, "country", "description"
    )


def redelivery_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged days, then take back files that were delivered again; returns the new facts of the days concerned."""
    store = seeded_store(spark, data_dir)
    load(store, tables.raw_lines(spark, data_dir))
    return store.read_days("fact_sales", withdraw_redeliveries(store)).select(*FACT_COLUMNS)


# ----------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return, over the data folder's tables.

_FACTS = "c.invoiceno, date_trunc('day', c.invoicedate) AS datekey, c.invoicedate, c.customerid AS customerkey"

# Sales keys and new product keys of the missed days come after all others; country and
# description are those of the last cleaned line of all days.
BACKFILL_DAYS_SQL = f"""
WITH c AS (SELECT *, load_date BETWEEN DATE '{MISSED_WEEK[0]}' AND DATE '{MISSED_WEEK[1]}' AS late FROM ({CLEANED_LINES_SQL})),
stored AS (SELECT stockcode, min(productid) AS productid FROM wh_dim_product GROUP BY stockcode),
fresh AS (SELECT stockcode, bool_and(late) AS only_late, min(load_date) FILTER (NOT late) AS early_day, min(load_date) AS day
          FROM c WHERE stockcode NOT IN (SELECT stockcode FROM stored) GROUP BY stockcode),
keys AS (
  SELECT * FROM stored
  UNION ALL
  SELECT stockcode, (SELECT max(productid) FROM wh_dim_product)
                    + row_number() OVER (ORDER BY only_late, coalesce(early_day, day), stockcode) FROM fresh),
countries AS (SELECT DISTINCT ON (customerid) customerid, country FROM c ORDER BY customerid, load_date DESC, source_file DESC, id DESC),
texts AS (SELECT DISTINCT ON (stockcode) stockcode, description FROM c ORDER BY stockcode, load_date DESC, source_file DESC, id DESC)
SELECT (SELECT max(saleskey) FROM wh_fact_sales) + (SELECT count(*) FROM c WHERE NOT late)
         + row_number() OVER (ORDER BY c.load_date, c.source_file, c.id) AS saleskey,
       {_FACTS}, keys.productid AS productkey, c.unitprice, c.quantity, countries.country, texts.description
FROM c JOIN keys USING (stockcode) JOIN countries USING (customerid) JOIN texts USING (stockcode)
WHERE late
"""

# Days with files delivered before are cleaned again without them, under the keys they had.
REDELIVERY_CORRECTION_SQL = f"""
WITH first AS (SELECT source_file, min(load_date) AS day FROM raw_invoice_lines GROUP BY source_file),
changed AS (SELECT DISTINCT load_date FROM raw_invoice_lines JOIN first USING (source_file) WHERE load_date > day),
remaining AS (SELECT r.* FROM raw_invoice_lines r JOIN first f USING (source_file)
              WHERE r.load_date = f.day AND r.load_date IN (SELECT load_date FROM changed)),
before AS ({CLEANED_LINES_SQL}),
c AS ({CLEANED_LINES_SQL.replace("raw_invoice_lines", "remaining")}),
stored AS (SELECT stockcode, min(productid) AS productid FROM wh_dim_product GROUP BY stockcode),
fresh AS (SELECT stockcode, min(load_date) AS day FROM before
          WHERE stockcode NOT IN (SELECT stockcode FROM stored) GROUP BY stockcode),
keys AS (
  SELECT * FROM stored
  UNION ALL
  SELECT stockcode, (SELECT max(productid) FROM wh_dim_product) + row_number() OVER (ORDER BY day, stockcode) FROM fresh),
starts AS (SELECT load_date, (SELECT max(saleskey) FROM wh_fact_sales) + sum(count(*)) OVER (ORDER BY load_date) - count(*) AS start
           FROM before GROUP BY load_date)
SELECT start + row_number() OVER (PARTITION BY c.load_date ORDER BY c.source_file, c.id) AS saleskey,
       {_FACTS}, keys.productid AS productkey, c.unitprice, c.quantity
FROM c JOIN keys USING (stockcode) JOIN starts USING (load_date)
"""
