"""Answers over any period from one small stored summary per load day.

A summary holds mergeable sketches of a day's customers, codes and quantities. A period is
answered by merging the summaries of its days, so the lines are read once, when their day
is loaded, and a customer seen on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.cleaning import cleaned_lines
from starload.session import run_folder, write_and_read

PERIODS = (7, 30, 90)
# 2^14 registers count within 0.8 %; k = 1000 places quantiles within about 0.4 % of the rows (standard errors).
DISTINCT_REGISTERS_LOG2 = 14
QUANTILE_K = 1000


def summarize_days(cleaned: DataFrame) -> DataFrame:
    """One row per load day: its number of lines and sketches of customers, codes and quantities."""
    return cleaned.groupBy("load_date").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("customerid", DISTINCT_REGISTERS_LOG2).alias("customers"),
        F.hll_sketch_agg("stockcode", DISTINCT_REGISTERS_LOG2).alias("stockcodes"),
        F.kll_sketch_agg_bigint("quantity", QUANTILE_K).alias("quantities"),
    )


def periods(summaries: DataFrame, lengths: tuple[int, ...] = PERIODS) -> DataFrame:
    """For every summarized day and each length: the figures of that many days ending with it."""
    day = F.col("load_date")
    covered = summaries.withColumn("days", F.explode(F.array(*map(F.lit, lengths)))).withColumn(
        "last", F.explode(F.sequence(day, F.date_add(day, F.col("days") - 1)))
    )
    present = summaries.select(day.alias("last"))
    merged = covered.join(present, "last", "left_semi").groupBy("last", "days").agg(
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"),
        F.hll_sketch_estimate(F.hll_union_agg("stockcodes")).cast("double").alias("stockcodes"),
        F.kll_merge_agg_bigint("quantities").alias("quantities"),
    )
    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return merged.select(
        F.col("last").alias("load_date"), "days", "n", "customers", "stockcodes",
        *[F.kll_sketch_get_quantile_bigint("quantities", F.lit(share)).alias(name) for name, share in quantiles.items()],
    )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, codes and typical quantities of the 7, 30 and 90 days up to every load day."""
    return periods(write_and_read(summarize_days(cleaned_lines(spark, data_dir)), run_folder(spark, "day-summaries")))
