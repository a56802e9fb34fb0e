"""Cleaning of staged invoice lines, batch by batch.

A batch is every line with one value of the batch column (``load_date`` by
default); statistics such as quartiles are taken per batch. The order of the
steps matters and follows the warehouse's load rules:

1. drop lines without a description or a customer,
2. drop lines repeating an earlier line of the batch on all eight data columns,
3. make quantities positive,
4. cap quantities at ``q3 + factor * (q3 - q1)``, truncated to an integer,
5. cap prices at a constant (zero and negative prices pass),
6. cast the customer to a long and parse the invoice time.

Every step is a built-in Spark expression. Repeats are found with an
aggregation (partial aggregation absorbs hot groups on the map side), and the
per-batch fences are a small table broadcast back after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import is_missing, nan_to_null, parse_invoice_time
from starload.schemas import DATA_COLUMNS
from starload.session import join_small, run_folder, write_and_read

BATCH = "load_date"
QUANTITY_IQR_FACTOR = 10.0
PRICE_IQR_FACTOR = 1.5
PRICE_CAP = 750.0


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Keep lines that have a description and a customer (null or NaN customer is missing)."""
    return lines.where(F.col("description").isNotNull() & ~is_missing("customerid", floating=True))


def incomplete_lines(lines: DataFrame) -> DataFrame:
    """Lines the cleaning drops first, with which of the two values is missing."""
    no_desc = F.col("description").isNull()
    no_cust = is_missing("customerid", floating=True)
    return lines.where(no_desc | no_cust).withColumn(
        "missing",
        F.when(no_desc & no_cust, "both").when(no_desc, "description").otherwise("customerid"),
    )


def drop_repeats(
    lines: DataFrame,
    batch: str = BATCH,
    columns: list[str] = DATA_COLUMNS,
    order: tuple[str, ...] = ("source_file", "id"),
) -> DataFrame:
    """Keep, per batch, the first line (in ``order``) of each set of equal lines.

    Grouping compares nulls as equal and NaN as equal, and text byte for byte.
    The kept line is the group's minimum of ``order``, so no line is joined
    back: every other column of the kept line is in the grouping key.
    """
    first = F.min(F.struct(*order)).alias("_first")
    # The batch comes last: lines are sorted by these columns, and its few values tell hardly any apart.
    return lines.groupBy(*columns, batch).agg(first).select(
        *[F.col(f"_first.{c}").alias(c) for c in order], batch, *columns
    )


def repeated_lines(lines: DataFrame, batch: str = BATCH, columns: list[str] = DATA_COLUMNS) -> DataFrame:
    """Every line equal to an earlier line of its batch, with the first occurrence it repeats.

    The first occurrence of each group comes from an aggregation, then lines
    are joined back to it on null-safe equality; a hot group is split by the
    adaptive skew join rather than sorted in one task.
    """
    keys = [batch, *columns]
    firsts = lines.groupBy(*keys).agg(
        F.min(F.struct("source_file", "id")).alias("_first"), F.count("*").alias("_n")
    ).where("_n > 1").select(*[F.col(c).alias(f"_g_{c}") for c in keys], "_first")
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in keys]
    joined = lines.join(firsts, cond, "inner")
    return joined.where(F.struct("source_file", "id") != F.col("_first")).select(
        "source_file",
        batch,
        "id",
        F.col("_first.source_file").alias("first_source_file"),
        F.col("_first.id").alias("first_id"),
    )


def exact_quartiles(c: str | Column) -> Column:
    """Exact first and third quartiles with linear interpolation, as an array of two doubles."""
    return F.percentile(c, F.array(F.lit(0.25), F.lit(0.75)))


def batch_quartiles(kept: DataFrame, batch: str = BATCH) -> DataFrame:
    """Per batch: exact quantity and price quartiles (price over non-missing values)."""
    return kept.groupBy(batch).agg(
        exact_quartiles("quantity").alias("_qq"),
        exact_quartiles(nan_to_null("unitprice")).alias("_pq"),
    ).select(
        batch,
        F.col("_qq")[0].alias("quantity_q1"),
        F.col("_qq")[1].alias("quantity_q3"),
        F.col("_pq")[0].alias("price_q1"),
        F.col("_pq")[1].alias("price_q3"),
    )


def fence(q1: Column, q3: Column, factor: float) -> Column:
    return q3 + F.lit(factor) * (q3 - q1)


def quantity_fences(kept: DataFrame, batch: str = BATCH, factor: float = QUANTITY_IQR_FACTOR) -> DataFrame:
    """Per batch: quantity quartiles and the cap ``q3 + factor * (q3 - q1)``."""
    q = kept.groupBy(batch).agg(exact_quartiles("quantity").alias("_qq"))
    return q.select(
        batch,
        F.col("_qq")[0].alias("q1"),
        F.col("_qq")[1].alias("q3"),
        fence(F.col("_qq")[0], F.col("_qq")[1], factor).alias("cap"),
    )


def cap_quantity(quantity: Column, cap: Column) -> Column:
    """A quantity above the cap becomes the cap truncated to an integer; no lower cap."""
    return F.when(quantity > cap, cap.cast("long")).otherwise(quantity)


def cap_price(price: Column, limit: float = PRICE_CAP) -> Column:
    """NaN becomes null; a price above the limit becomes the limit; others pass."""
    p = nan_to_null(price)
    return F.when(p > F.lit(limit), F.lit(limit)).otherwise(p)


def prepared_lines(
    raw: DataFrame,
    batch: str = BATCH,
    flip_negatives: bool = True,
    order: tuple[str, ...] = ("source_file", "id"),
) -> DataFrame:
    """Lines as the quartiles see them: complete, not repeated, quantity made positive."""
    kept = drop_repeats(drop_incomplete(raw), batch, order=order)
    if flip_negatives:
        kept = kept.withColumn("quantity", F.abs("quantity"))
    return kept


def with_batch_fences(
    kept: DataFrame,
    batch: str = BATCH,
    factor: float = QUANTITY_IQR_FACTOR,
) -> DataFrame:
    """Attach each batch's quantity fence (q1, q3, cap) to its lines.

    The fence table has one row per batch. It is computed once, counted, and
    broadcast when small (it always is: one row per load day); otherwise the
    join shuffles and adaptive execution splits a hot batch.
    """
    return join_small(kept, quantity_fences(kept, batch, factor), batch)


def staged_kept_lines(
    raw: DataFrame,
    batch: str = BATCH,
    flip_negatives: bool = True,
    order: tuple[str, ...] = ("source_file", "id"),
    folder: str | None = None,
) -> DataFrame:
    """The complete, de-duplicated lines, written once to the shared work folder.

    Capping needs two passes over these lines (quartiles, then the cap). Writing
    them cuts the lineage, so the repeat-removal shuffle runs once and the
    quartile pass reads only two columns of the written table.
    """
    folder = folder or run_folder(raw.sparkSession, "kept_lines")
    return write_and_read(prepared_lines(raw, batch, flip_negatives, order), folder)


def clean_lines(
    raw: DataFrame,
    batch: str = BATCH,
    iqr_factor: float = QUANTITY_IQR_FACTOR,
    price_limit: float = PRICE_CAP,
    flip_negatives: bool = True,
    order: tuple[str, ...] = ("source_file", "id"),
    folder: str | None = None,
) -> DataFrame:
    """Clean staged lines batch by batch; returns the cleaned-lines schema.

    ``order`` decides which of several equal lines is kept: the first in that
    order. The de-duplicated lines are staged below ``folder`` (by default a
    fresh folder in the shared checkpoint folder).
    """
    kept = staged_kept_lines(raw, batch, flip_negatives, order, folder)
    capped = with_batch_fences(kept, batch, iqr_factor)
    return capped.select(
        "id",
        "source_file",
        "load_date",
        "invoiceno",
        "stockcode",
        "description",
        cap_quantity(F.col("quantity"), F.col("cap")).alias("quantity"),
        parse_invoice_time("invoicedate").alias("invoicedate"),
        cap_price(F.col("unitprice"), price_limit).alias("unitprice"),
        F.col("customerid").cast("long").alias("customerid"),
        "country",
    )


def clean_as_one_batch(raw: DataFrame, **kwargs) -> DataFrame:
    """Clean the whole input as a single batch: quartiles span all of it, and of equal
    lines the first in (load_date, source_file, id) order is kept."""
    one = raw.withColumn("_batch", F.lit(0))
    return clean_lines(one, batch="_batch", order=("load_date", "source_file", "id"), **kwargs)
