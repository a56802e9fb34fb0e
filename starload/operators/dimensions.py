"""Customer and product dimensions: initial builds, Type 1 merges and upserts.

"First" and "last" always follow the line order (load_date, source_file, id).
Picking the first or last value per key is an aggregation with ``min_by`` /
``max_by`` over that order, so a customer holding a large share of the lines
is combined map-side instead of being sorted in one task. Merges then join
one row per key from each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import member_name
from starload.operators.keys import dense_keys, max_or
from starload.schemas import LINE_ORDER

CUSTOMER_PREFIX = "Customer"
PRODUCT_PREFIX = "Product-"


def midnight(day: dt.date | str) -> Column:
    """A load day as midnight ``timestamp_ntz``."""
    return F.lit(str(day)).cast("date").cast("timestamp_ntz")


def line_order() -> Column:
    return F.struct(*LINE_ORDER)


def first_values(lines: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Per key: the values of its first line, plus that line's order as ``_first``."""
    pick = F.min_by(F.struct(*values), line_order()).alias("_v")
    return lines.groupBy(*key).agg(pick, F.min(line_order()).alias("_first")).select(
        *key, *[F.col(f"_v.{v}").alias(v) for v in values], "_first"
    )


def last_values(lines: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Per key: the values of its last line, plus that line's order as ``_last``."""
    pick = F.max_by(F.struct(*values), line_order()).alias("_v")
    return lines.groupBy(*key).agg(pick, F.max(line_order()).alias("_last")).select(
        *key, *[F.col(f"_v.{v}").alias(v) for v in values], "_last"
    )


# ---------------------------------------------------------------- initial build


def dim_customer(cleaned: DataFrame, run_date) -> DataFrame:
    """One row per customer with the country of its first line, stamped ``run_date``."""
    first = first_values(cleaned, ["customerid"], ["country"])
    return first.select(
        "customerid",
        "country",
        member_name(CUSTOMER_PREFIX, "customerid").alias("name"),
        midnight(run_date).alias("processed_date"),
    )


def product_pairs(cleaned: DataFrame) -> DataFrame:
    """Distinct (stockcode, description) pairs with the order of their first line."""
    return cleaned.groupBy("stockcode", "description").agg(F.min(line_order()).alias("_first"))


def dim_product(cleaned: DataFrame, run_date, start: int = 1) -> DataFrame:
    """One row per distinct (stockcode, description), keyed ``start..`` in first-seen order."""
    pairs = product_pairs(cleaned).select(
        "stockcode", "description", *[F.col(f"_first.{c}").alias(f"_o_{c}") for c in LINE_ORDER]
    )
    keyed = dense_keys(pairs, [f"_o_{c}" for c in LINE_ORDER], "productid", start)
    return keyed.select(
        "productid",
        member_name(PRODUCT_PREFIX, "stockcode").alias("name"),
        "stockcode",
        "description",
        midnight(run_date).alias("processed_date"),
    )


def dim_product_by_code(cleaned: DataFrame, run_date, start: int = 1) -> DataFrame:
    """One row per stockcode with its last line's description, keyed in stockcode order."""
    last = last_values(cleaned, ["stockcode"], ["description"]).drop("_last")
    keyed = dense_keys(last, ["stockcode"], "productid", start)
    return keyed.select(
        "productid",
        member_name(PRODUCT_PREFIX, "stockcode").alias("name"),
        "stockcode",
        "description",
        midnight(run_date).alias("processed_date"),
    )


# ------------------------------------------------------------- Type 1 merges


def scd1_customer(stored: DataFrame, cleaned: DataFrame, run_date) -> DataFrame:
    """Merge lines into the customer dimension: a customer with lines takes its last
    line's country (null included) and ``run_date``; others keep their stored row."""
    incoming = last_values(cleaned, ["customerid"], ["country"]).select(
        "customerid", F.col("country").alias("_new_country"), F.lit(True).alias("_seen")
    )
    merged = stored.select("customerid", "country", "processed_date").join(incoming, "customerid", "full")
    seen = F.col("_seen").isNotNull()
    return merged.select(
        "customerid",
        F.when(seen, F.col("_new_country")).otherwise(F.col("country")).alias("country"),
        member_name(CUSTOMER_PREFIX, "customerid").alias("name"),
        F.when(seen, midnight(run_date)).otherwise(F.col("processed_date")).alias("processed_date"),
    )


def customer_versions(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Every country a customer had, with the days from and to which it held (Type 2).

    A customer's states are its stored row and then, per load day, the country of its
    last line. A state opens a version when its country differs from the state before;
    null is a country like any other. ``valid_to`` is null for the open version.
    """
    daily = last_values(cleaned, ["customerid", "load_date"], ["country"])
    states = stored.select(
        "customerid", "country", F.to_date("processed_date").alias("valid_from"), F.lit(0).alias("_sold")
    ).unionByName(daily.select("customerid", "country", F.col("load_date").alias("valid_from"), F.lit(1).alias("_sold")))
    # At most one row per customer and load day.
    in_time = Window.partitionBy("customerid").orderBy("_sold", "valid_from")
    states = states.withColumns(
        {"_first": F.row_number().over(in_time) == 1, "_before": F.lag("country").over(in_time)}
    ).where(F.col("_first") | ~F.col("country").eqNullSafe(F.col("_before")))
    return states.select(
        "customerid",
        F.row_number().over(in_time).cast("long").alias("version"),
        "country",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def _best_stored_product(stored: DataFrame) -> DataFrame:
    """Per stockcode, the stored row that wins under newest-stamp-first ordering:
    a null stamp ranks newest, then the later stamp, then the higher productid."""
    rank = F.struct(
        F.col("processed_date").isNull(), F.col("processed_date"), F.col("productid")
    )
    best = F.max_by(F.struct("description", "processed_date", "productid"), rank).alias("_b")
    return stored.groupBy("stockcode").agg(best).select(
        "stockcode",
        F.col("_b.description").alias("_s_description"),
        F.col("_b.processed_date").alias("_s_stamp"),
        F.lit(True).alias("_stored"),
    )


def scd1_product_literal(stored: DataFrame, cleaned: DataFrame, run_date) -> DataFrame:
    """Merge lines into the product dimension by the stamp-ordering rules.

    Candidates are the stored rows with their stamp and the lines stamped
    ``run_date`` plus one day. Per stockcode the newest stamp wins (a null stamp
    counts as newest), then a line over a stored row, then the last line or
    the highest stored productid. All products are then renumbered 1..N in
    stockcode order.
    """
    line_stamp = F.date_add(F.lit(str(run_date)).cast("date"), 1).cast("timestamp_ntz")
    incoming = last_values(cleaned, ["stockcode"], ["description"]).select(
        "stockcode", F.col("description").alias("_l_description"), F.lit(True).alias("_line")
    )
    both = _best_stored_product(stored).join(incoming, "stockcode", "full")
    stored_wins = F.col("_stored").isNotNull() & (
        F.col("_line").isNull() | F.col("_s_stamp").isNull() | (F.col("_s_stamp") > line_stamp)
    )
    chosen = both.select(
        "stockcode",
        F.when(stored_wins, F.col("_s_description")).otherwise(F.col("_l_description")).alias("description"),
        F.when(stored_wins, F.col("_s_stamp")).otherwise(line_stamp).alias("processed_date"),
    )
    keyed = dense_keys(chosen, ["stockcode"], "productid", 1)
    return keyed.select(
        "productid",
        member_name(PRODUCT_PREFIX, "stockcode").alias("name"),
        "stockcode",
        "description",
        "processed_date",
    )


def scd1_product_safe(stored: DataFrame, cleaned: DataFrame, run_date, max_key: int | None = None) -> DataFrame:
    """Merge lines into the product dimension keeping every stored key.

    One row per stockcode: a stored code keeps its smallest productid; a code
    with lines takes its last line's description and ``run_date``; codes not
    stored get keys after the stored maximum, in stockcode order.
    """
    if max_key is None:
        max_key = max_or(stored, "productid", 0)
    kept = stored.groupBy("stockcode").agg(
        F.min_by(F.struct("productid", "description", "processed_date"), F.col("productid")).alias("_k")
    ).select(
        "stockcode",
        F.col("_k.productid").alias("productid"),
        F.col("_k.description").alias("_s_description"),
        F.col("_k.processed_date").alias("_s_stamp"),
    )
    incoming = last_values(cleaned, ["stockcode"], ["description"]).select(
        "stockcode", F.col("description").alias("_l_description"), F.lit(True).alias("_line")
    )
    both = kept.join(incoming, "stockcode", "full")
    has_line = F.col("_line").isNotNull()
    merged = both.select(
        "productid",
        "stockcode",
        F.when(has_line, F.col("_l_description")).otherwise(F.col("_s_description")).alias("description"),
        F.when(has_line, midnight(run_date)).otherwise(F.col("_s_stamp")).alias("processed_date"),
    )
    old = merged.where(F.col("productid").isNotNull())
    new = dense_keys(merged.where(F.col("productid").isNull()).drop("productid"), ["stockcode"], "productid", max_key + 1)
    out = old.unionByName(new)
    return out.select(
        "productid",
        member_name(PRODUCT_PREFIX, "stockcode").alias("name"),
        "stockcode",
        "description",
        "processed_date",
    )


# ----------------------------------------------------- notebook-style upserts


def product_update(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Overwrite descriptions of stored codes with the batch's last distinct description.

    Distinct (code, description) pairs are ordered by their first line; the
    last such pair wins, so descriptions A, B, A give B. Keys, names and load
    dates stay as stored.
    """
    pairs = product_pairs(cleaned)
    latest = pairs.groupBy("stockcode").agg(F.max_by("description", "_first").alias("_new"))
    joined = stored.join(latest, "stockcode", "left")
    return joined.select(
        "productid",
        "name",
        "stockcode",
        F.coalesce("_new", "description").alias("description"),
        "processed_date",
    )


def product_insert(stored: DataFrame, cleaned: DataFrame, max_key: int | None = None) -> DataFrame:
    """Distinct (code, description) pairs of codes not stored, keyed after the stored
    maximum in first-seen order, with no load date."""
    if max_key is None:
        max_key = max_or(stored, "productid", 0)
    unseen = cleaned.join(stored.select("stockcode"), "stockcode", "left_anti")
    pairs = product_pairs(unseen).select(
        "stockcode", "description", *[F.col(f"_first.{c}").alias(f"_o_{c}") for c in LINE_ORDER]
    )
    keyed = dense_keys(pairs, [f"_o_{c}" for c in LINE_ORDER], "productid", max_key + 1)
    return keyed.select(
        "productid",
        member_name(PRODUCT_PREFIX, "stockcode").alias("name"),
        "stockcode",
        "description",
        F.lit(None).cast("timestamp_ntz").alias("processed_date"),
    )


def customer_update(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Overwrite countries of stored customers with their last line's country, nulls included."""
    last = last_values(cleaned, ["customerid"], ["country"]).select(
        "customerid", F.col("country").alias("_new"), F.lit(True).alias("_seen")
    )
    joined = stored.join(last, "customerid", "left")
    return joined.select(
        "customerid",
        F.when(F.col("_seen").isNotNull(), F.col("_new")).otherwise(F.col("country")).alias("country"),
        "name",
        "processed_date",
    )


def customer_insert(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Customers not stored, each with its first line's country and no load date."""
    unseen = cleaned.join(stored.select("customerid"), "customerid", "left_anti")
    first = first_values(unseen, ["customerid"], ["country"])
    return first.select(
        "customerid",
        "country",
        member_name(CUSTOMER_PREFIX, "customerid").alias("name"),
        F.lit(None).cast("timestamp_ntz").alias("processed_date"),
    )


# ------------------------------------------------------------ key lookups


def known_code_lines(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose stockcode is stored (semi join: a code stored twice adds nothing)."""
    return cleaned.join(products.select("stockcode"), "stockcode", "left_semi").select(*cleaned.columns)


def new_code_lines(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose stockcode is not stored (anti join: a null code counts as new)."""
    return cleaned.join(products.select("stockcode"), "stockcode", "left_anti").select(*cleaned.columns)


def not_in_code_lines(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose code is ``NOT IN`` the stored codes, with SQL's null semantics:
    one null stored code empties the result, and null line codes never qualify.

    Spark plans ``NOT IN`` as a null-aware anti join that must broadcast the
    subquery side. Here the null rule is decided first from one existence
    probe, and the rest is an ordinary anti join that may shuffle.
    """
    codes = products.select("stockcode")
    if codes.where(F.col("stockcode").isNull()).limit(1).count() > 0:
        return cleaned.limit(0)
    return cleaned.where(F.col("stockcode").isNotNull()).join(codes, "stockcode", "left_anti").select(
        *cleaned.columns
    )
