"""The kept customer revenue report against one made afresh."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from starload.plans import current_revenue
from starload.plans.current_revenue import CustomerRevenue, day_shares, shares_of
from starload.session import run_folder
from tests.conftest import assert_same_rows

DAYS = [dt.date(2024, 1, n) for n in (1, 2, 3)]


def facts(spark, rows):
    table = spark.createDataFrame(rows, "customerkey long, invoiceno string, day string, quantity long, unitprice double")
    return table.selectExpr("*", "cast(day as timestamp_ntz) invoicedate")


def update(kept, day, rows):
    kept.replace_day(day, day_shares(rows.withColumn("load_date", F.lit(day))))


def rows(kept):
    return sorted((r[0], r[1], r[2], r[3], str(r[4])[:10], str(r[5])[:10]) for r in kept.report().collect())


def test_days_are_added_replaced_and_taken_back(spark):
    kept = CustomerRevenue(spark, run_folder(spark, "test-revenue"))
    first = facts(spark, [(1, "a", "2024-01-01", 2, 1.5), (2, "b", "2024-01-01", 1, None), (2, "b", "2024-01-01", 1, float("nan"))])
    # Invoice a goes on the next day; customer 3 buys on that day only.
    second = facts(spark, [(1, "a", "2024-01-02", 1, 4.0), (1, "c", "2024-01-02", 1, 1.0), (3, "d", "2024-01-02", 1, 5.0)])
    update(kept, DAYS[0], first)
    update(kept, DAYS[1], second)
    both = [
        (1, 3, 2, 8.0, "2024-01-01", "2024-01-02"),
        (2, 2, 1, 0.0, "2024-01-01", "2024-01-01"),
        (3, 1, 1, 5.0, "2024-01-02", "2024-01-02"),
    ]
    assert rows(kept) == both
    update(kept, DAYS[1], second)
    assert rows(kept) == both
    update(kept, DAYS[1], second.limit(0))
    assert rows(kept) == [(1, 1, 1, 3.0, "2024-01-01", "2024-01-01"), both[1]]
    update(kept, DAYS[2], second)
    assert rows(kept) == both


def test_stored_shares_are_not_shuffled_to_update_a_day(spark):
    stored = spark.range(1000).selectExpr("id % 100 AS customerkey", "string(id) AS invoiceno")
    day = spark.createDataFrame([(1,), (1,), (5,)], "customerkey long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Stands for tables too large for Spark to broadcast by its own estimate.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = shares_of(stored, day)
        assert found.count() == 20
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_report_matches_one_made_afresh(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/raw_invoice_lines.parquet")
    days = [r[0] for r in lines.select("load_date").distinct().orderBy("load_date").limit(6).collect()]
    # Made up for the test: the file of the second day comes again on the fifth, and alone on a day of its own.
    second = lines.where(F.col("load_date") == days[1])
    again = [second.withColumn("load_date", F.lit(day)) for day in (days[4], dt.date(2030, 1, 1))]
    table = lines.where(F.col("load_date").isin(days)).unionByName(again[0]).unionByName(again[1])
    table.write.parquet(f"{tmp_path}/raw_invoice_lines.parquet")
    os.symlink(f"{small_dir}/wh_fact_sales.parquet", tmp_path / "wh_fact_sales.parquet")
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW raw_invoice_lines AS SELECT * FROM '{tmp_path}/raw_invoice_lines.parquet/*.parquet'")
        con.execute(f"CREATE VIEW wh_fact_sales AS SELECT * FROM '{tmp_path}/wh_fact_sales.parquet'")
        found = con.execute(current_revenue.CUSTOMER_REVENUE_CURRENT_SQL)
        cols, expected = [d[0] for d in found.description], found.fetchall()
    assert_same_rows(current_revenue.customer_revenue_current(spark, str(tmp_path)), cols, expected)
