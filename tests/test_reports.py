"""Reports, integrity checks and repairs against DuckDB statements of what they return."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starload.operators.calendar import wide_rows
from starload.operators.dimensions import customer_versions
from starload.operators.quality import foreign_key_check
from starload.plans import checks, repair, reports, warehouse
from starload.session import join_small
from tests.conftest import assert_same_rows, duck

CASES = [
    (checks.high_water_marks, checks.HIGH_WATER_MARKS_SQL),
    (checks.primary_key_check, checks.PRIMARY_KEY_CHECK_SQL),
    (checks.foreign_key_check, checks.FOREIGN_KEY_CHECK_SQL),
    (checks.replayed_facts, checks.REPLAYED_FACTS_SQL),
    (reports.sales_by_country_month, reports.SALES_BY_COUNTRY_MONTH_SQL),
    (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    (reports.customer_revenue, reports.CUSTOMER_REVENUE_SQL),
    (reports.customer_segments, reports.CUSTOMER_SEGMENTS_SQL),
    (reports.sales_by_calendar_day, reports.SALES_BY_CALENDAR_DAY_SQL),
    (reports.bought_together, reports.BOUGHT_TOGETHER_SQL),
    (reports.sales_by_past_country, reports.SALES_BY_PAST_COUNTRY_SQL),
    (reports.unusual_invoices, reports.UNUSUAL_INVOICES_SQL),
    (repair.repaired_facts, repair.REPAIRED_FACTS_SQL),
    (warehouse.customer_country_versions, warehouse.CUSTOMER_COUNTRY_VERSIONS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(job(spark, data_dir), cols, rows)


def test_repair_keeps_every_fact_once_and_all_keys_hold(spark):
    stamp = "timestamp_ntz '2024-01-0{} 10:30:00'"
    customers = spark.sql(f"select 1L customerid, 'France' country, 'Customer-1' name, {stamp.format(1)} processed_date")
    products = spark.createDataFrame(
        [(3, "A", "a"), (5, "A", "a again"), (7, "B", "b")], "productid long, stockcode string, description string"
    )
    facts = spark.createDataFrame(
        # A replay of 10, a fact of the second A row, an unknown customer and an unknown product.
        [(10, 1, 3, 2), (11, 1, 3, 2), (12, 1, 5, 2), (13, 9, 7, 2), (14, 1, 8, 2), (15, 1, 7, 4)],
        "saleskey long, customerkey long, productkey long, quantity long",
    ).selectExpr("saleskey", "'i' invoiceno", f"{stamp.format(3)} datekey", f"{stamp.format(3)} invoicedate", "customerkey", "productkey", "1.0D unitprice", "quantity")
    calendar = wide_rows(spark.sql("select timestamp_ntz '2024-01-01 00:00:00' t"))
    out = repair.repair(customers, products, calendar, facts)
    assert {(r.saleskey, r.productkey) for r in out["fact"].collect()} == {(10, 3), (12, 3), (15, 7)}
    assert {(r.saleskey, r.reason) for r in out["removed"].collect()} == {(11, "repeated"), (13, "customer"), (14, "product")}
    assert sorted(str(r.datekey)[:10] for r in out["calendar"].collect()) == ["2024-01-01", "2024-01-03"]
    assert foreign_key_check(out["fact"], out["customer"], out["product"], out["calendar"]).isEmpty()


def test_a_country_that_returns_is_a_new_version(spark):
    stored = spark.sql("select 1L customerid, 'France' country, timestamp_ntz '2024-01-01 00:00:00' processed_date")
    lines = spark.createDataFrame(
        [(1, "2024-01-02", 1, "Spain"), (1, "2024-01-02", 2, "France"), (1, "2024-01-03", 1, None), (1, "2024-01-04", 1, None),
         (1, "2024-01-05", 1, "France"), (2, "2024-01-05", 2, None)],
        "customerid long, load_date string, id long, country string",
    ).selectExpr("customerid", "date(load_date) load_date", "'f' source_file", "id", "country")
    rows = [(r.customerid, r.version, r.country, str(r.valid_from), str(r.valid_to)) for r in customer_versions(stored, lines).collect()]
    assert sorted(rows) == [
        (1, 1, "France", "2024-01-01", "2024-01-03"),
        (1, 2, None, "2024-01-03", "2024-01-05"),
        (1, 3, "France", "2024-01-05", "None"),
        (2, 1, None, "2024-01-05", "None"),
    ]


@pytest.mark.parametrize("width, way", [(10, "BroadcastHashJoin"), (2_000_000, "SortMergeJoin")])
def test_small_sides_are_broadcast_by_their_bytes(spark, width, way):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        side = spark.range(200).withColumn("text", F.repeat(F.lit("x"), width))
        plan = join_small(spark.range(10), side, "id")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert way in plan
