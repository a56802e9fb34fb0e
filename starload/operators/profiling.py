"""Profiles of staged and cleaned lines: missing values, repeats, distributions, fences.

Every profile is one or two aggregations whose output is small (one row per
batch, column or value). Wide profiles aggregate all columns in a single
pass and unpivot the one-row result with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import is_missing, nan_to_null
from starload.operators.keys import dense_keys
from starload.session import join_small


def _floating(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}


def missing_flag(df: DataFrame, column: str) -> Column:
    """True where the column is missing: null, or NaN for floating columns."""
    return is_missing(column, floating=column in _floating(df))


def present_value(df: DataFrame, column: str) -> Column:
    """The column with NaN turned into null for floating columns."""
    return nan_to_null(column) if column in _floating(df) else F.col(column)


def unpivot_columns(wide: DataFrame, keep: list[str], columns: list[str], prefix: str, value: str) -> DataFrame:
    """Turn ``<prefix><column>`` fields of a small aggregate into (column_name, value) rows."""
    pairs = ", ".join(f"'{c}', `{prefix}{c}`" for c in columns)
    return wide.selectExpr(*keep, f"stack({len(columns)}, {pairs}) AS (column_name, {value})")


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column (NaN counts as missing for doubles)."""
    columns = columns or df.columns
    wide = df.agg(*[F.count_if(missing_flag(df, c)).alias(f"m_{c}") for c in columns])
    return unpivot_columns(wide, [], columns, "m_", "missing")


def present_counts(df: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Per group: row count and the count of present (not null, not NaN) values per column."""
    aggs = [F.count("*").alias("rows")] + [F.count(present_value(df, c)).alias(c) for c in columns]
    return df.groupBy(by).agg(*aggs)


def batch_profile(df: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Per group and column: rows, missing values and distinct present values, in one aggregation."""
    aggs = [F.count("*").alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(missing_flag(df, c)).alias(f"m_{c}"))
        aggs.append(F.count_distinct(present_value(df, c)).alias(f"d_{c}"))
    wide = df.groupBy(by).agg(*aggs)
    pairs = ", ".join(f"'{c}', `m_{c}`, `d_{c}`" for c in columns)
    return wide.selectExpr(
        by, f"stack({len(columns)}, {pairs}) AS (column_name, missing, distinct_values)", "_rows AS rows"
    ).select(by, "column_name", "rows", "missing", "distinct_values")


def surplus_counts(df: DataFrame, by: str, columns: list[str], name: str) -> DataFrame:
    """Per group: rows minus distinct combinations of ``columns`` (nulls equal, NaN equal)."""
    groups = df.groupBy(by, *columns).agg(F.count("*").alias("_n"))
    return groups.groupBy(by).agg(F.sum(F.col("_n") - 1).cast("long").alias(name), F.sum("_n").alias("_lines"))


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, ranked 1..N by frequency (desc) then value (asc).

    The ranking is a gap-free key over the distinct values, range-partitioned
    rather than sorted in a single task.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("lines"))
    ranked = dense_keys(counts.withColumn("_neg", -F.col("lines")), ["_neg", column], "rank", 1)
    return ranked.select(column, "lines", F.col("rank").cast("int"))


def group_members(df: DataFrame, keys: list[str], min_size: int = 2) -> DataFrame:
    """Rows of groups (equal on ``keys``) of at least ``min_size`` rows, with ``group_size``.

    Group sizes come from an aggregation joined back to the rows; a large
    group is split across tasks by the adaptive skew join instead of being
    gathered into one window partition.
    """
    sizes = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("group_size"))
        .where(F.col("group_size") >= min_size)
        .select(*[F.col(k).alias(f"_g_{k}") for k in keys], "group_size")
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    return df.join(sizes, cond, "inner").select(*df.columns, "group_size")


def box_stats(values: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Quartiles, median, whiskers (furthest values within 1.5 IQR) and outlier count per group."""
    present = values.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    quart = present.groupBy(*by).agg(
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_p")
    ).select(*by, F.col("_p")[0].alias("q1"), F.col("_p")[1].alias("median"), F.col("_p")[2].alias("q3"))
    bounds = quart.select(
        *by, "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    joined = join_small(present, bounds, by)
    v = F.col(value)
    inside_lo = v >= F.col("_lo")
    inside_hi = v <= F.col("_hi")
    return joined.groupBy(*by, "q1", "median", "q3").agg(
        F.count("*").alias("n"),
        F.min(F.when(inside_lo, v)).alias("whisker_low"),
        F.max(F.when(inside_hi, v)).alias("whisker_high"),
        F.count_if(~inside_lo | ~inside_hi).alias("outliers"),
    ).select(*by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
