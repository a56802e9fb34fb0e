"""Sales facts: resolving cleaned lines against dimensions and numbering them.

Lines are the large side of every join here. Dimensions join through
``join_small``: they are counted and broadcast when within the broadcast
limit, so a hot product or customer never concentrates lines in one shuffle
partition; past the limit the join shuffles and adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import day_start
from starload.operators.calendar import day_keys
from starload.operators.keys import dense_keys
from starload.schemas import LINE_ORDER
from starload.session import join_small


def fact_initial(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Facts of an initial load: product key by (code, description), keys 1..N in line
    order, day key at midnight; no customer or calendar join."""
    pairs = products.select("stockcode", "description", "productid")
    resolved = join_small(cleaned, pairs, ["stockcode", "description"])
    keyed = dense_keys(resolved, LINE_ORDER, "saleskey", 1)
    return keyed.select(
        "saleskey",
        "invoiceno",
        day_start("invoicedate").alias("datekey"),
        "invoicedate",
        F.col("customerid").alias("customerkey"),
        F.col("productid").alias("productkey"),
        "unitprice",
        "quantity",
    )


def resolve_lines(cleaned: DataFrame, products: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines with their productid, kept when some product row has their code and
    description, their customer exists, and some calendar row falls on their day."""
    pairs = products.select("stockcode", "description", "productid")
    with_product = join_small(cleaned, pairs, ["stockcode", "description"])
    with_customer = join_small(with_product, customers.select("customerid").distinct(), "customerid", "left_semi")
    days = day_keys(calendar)
    dated = with_customer.withColumn("_day", F.to_date("invoicedate"))
    return join_small(dated, days, "_day", "left_semi").drop("_day")


def star_join(cleaned: DataFrame, products: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines resolved by three inner joins: product on (code, description), customer on id,
    calendar on the sale's day."""
    return resolve_lines(cleaned, products, customers, calendar).select(
        "source_file",
        "load_date",
        "id",
        "invoiceno",
        F.col("invoicedate").alias("datekey"),
        "invoicedate",
        F.col("customerid").alias("customerkey"),
        F.col("productid").alias("productkey"),
        "unitprice",
        "quantity",
    )


def fact_append(
    cleaned: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
    after_key: int,
    keep_load_date: bool = False,
) -> DataFrame:
    """Facts appended by the description-matching rules: resolved lines only, keys
    continuing after ``after_key`` in line order, day key = full sale time."""
    resolved = resolve_lines(cleaned, products, customers, calendar)
    keyed = dense_keys(resolved, LINE_ORDER, "saleskey", after_key + 1)
    extra = ["load_date"] if keep_load_date else []
    return keyed.select(*fact_columns(F.col("productid"), F.col("invoicedate")), *extra)


def fact_rejects(cleaned: DataFrame, products: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines the description-matching append drops, with the first reason that applies:
    ``description`` (no product row with code and description), then ``customer``,
    then ``date`` (no calendar row on the sale's day)."""
    pairs = products.select("stockcode", "description").distinct().withColumn("_p", F.lit(True))
    custs = customers.select("customerid").distinct().withColumn("_c", F.lit(True))
    days = day_keys(calendar).withColumn("_d", F.lit(True))
    flagged = join_small(cleaned, pairs, ["stockcode", "description"], "left")
    flagged = join_small(flagged, custs, "customerid", "left")
    flagged = join_small(flagged.withColumn("_day", F.to_date("invoicedate")), days, "_day", "left")
    reason = (
        F.when(F.col("_p").isNull(), "description")
        .when(F.col("_c").isNull(), "customer")
        .when(F.col("_d").isNull(), "date")
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "source_file",
        "load_date",
        "id",
        "invoiceno",
        "stockcode",
        "description",
        "invoicedate",
        "customerid",
        "reason",
    )


def fact_append_safe(cleaned: DataFrame, products: DataFrame, after_key: int) -> tuple[DataFrame, DataFrame]:
    """Facts for every line with a code: product by code alone, day key at midnight,
    keys continuing after ``after_key``. Returns (facts, rejects); rejects are lines
    with no code or a code missing from ``products``."""
    codes = products.select("stockcode", "productid").where(F.col("stockcode").isNotNull())
    flagged = join_small(cleaned, codes, "stockcode", "left")
    reason = F.when(F.col("stockcode").isNull(), "no code").otherwise("unknown code")
    keyed, rejects = keyed_and_rejected(flagged.withColumn("reason", F.when(F.col("productid").isNull(), reason)), after_key)
    facts = keyed.select(*fact_columns(F.col("productid"), day_start("invoicedate")), "load_date")
    return facts, rejects.drop("productid")


def keyed_and_rejected(flagged: DataFrame, after_key: int) -> tuple[DataFrame, DataFrame]:
    """Split resolved lines into those without a ``reason``, with ``saleskey`` in line order
    after ``after_key``, and the rejected ones.

    Both are read from one written table, so the lines are resolved once. Facts hold no
    texts of products and countries: only rejected lines carry them through the sort.
    """
    rejected = F.col("reason").isNotNull()
    texts = {name: F.when(rejected, F.col(name)) for name in ("stockcode", "description", "country") if name in flagged.columns}
    keyed = dense_keys(flagged.withColumns(texts), LINE_ORDER, "saleskey", after_key + 1, only=~rejected)
    return keyed.where(~rejected), keyed.where(rejected).drop("saleskey")


def fact_columns(productkey, datekey) -> list:
    """Fact columns in their declared order from a resolved line."""
    return [
        F.col("saleskey"),
        F.col("invoiceno"),
        datekey.alias("datekey"),
        F.col("invoicedate"),
        F.col("customerid").alias("customerkey"),
        productkey.alias("productkey"),
        F.col("unitprice"),
        F.col("quantity"),
    ]

