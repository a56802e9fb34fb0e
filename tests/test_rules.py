"""Merge, calendar and check rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starload.operators import calendar as cal
from starload.operators import dimensions as dims
from starload.operators import quality
from starload.operators.keys import dense_keys
from starload.plans import checks, profiles
from starload.schemas import CLEANED_LINES, DIM_PRODUCT, FACT_SALES
from starload.sources.tables import raw_lines

RUN = dt.date(2024, 3, 1)


def lines(spark, rows):
    # Made-up cleaned lines; unspecified columns take defaults.
    full = []
    for i, r in enumerate(rows):
        base = dict(
            id=i, source_file="f.csv", load_date=dt.date(2024, 3, 1), invoiceno="1", stockcode="A",
            description="d", quantity=1, invoicedate=dt.datetime(2024, 2, 29, 10, 0), unitprice=1.0,
            customerid=7, country="X",
        )
        base.update(r)
        full.append(tuple(base[f.name] for f in CLEANED_LINES.fields))
    return spark.createDataFrame(full, CLEANED_LINES)


def products(spark, rows):
    return spark.createDataFrame(rows, DIM_PRODUCT)


def test_first_and_last_values(spark):
    df = lines(spark, [dict(country=c) for c in ["A", "B", "C"]])
    assert dims.dim_customer(df, RUN).first().country == "A"
    stored = spark.createDataFrame([(7, "Z", "Customer7", dt.datetime(2023, 1, 1))], dims_schema())
    assert dims.scd1_customer(stored, df, RUN).first().country == "C"
    assert dims.customer_update(stored, df).first().country == "C"
    assert dims.customer_insert(stored.limit(0), df).first().country == "A"


def dims_schema():
    return "customerid long, country string, name string, processed_date timestamp_ntz"


def test_null_country_overwrites(spark):
    df = lines(spark, [dict(country="B"), dict(country=None)])
    stored = spark.createDataFrame([(7, "Z", "Customer7", dt.datetime(2023, 1, 1))], dims_schema())
    assert dims.customer_update(stored, df).first().country is None


def test_returning_description(spark):
    df = lines(spark, [dict(description=d) for d in ["A", "B", "A"]])
    stored = products(spark, [(1, "Product-A", "A", "old", dt.datetime(2023, 1, 1))])
    assert dims.scd1_product_literal(stored, df, RUN).first().description == "A"
    assert dims.product_update(stored, df).first().description == "B"


def test_key_stability(spark):
    df = lines(spark, [dict(stockcode="A")])
    stored = products(spark, [(1, "Product-M", "M", "m", dt.datetime(2023, 1, 1))])
    literal = {r.stockcode: r.productid for r in dims.scd1_product_literal(stored, df, RUN).collect()}
    safe = {r.stockcode: r.productid for r in dims.scd1_product_safe(stored, df, RUN).collect()}
    assert literal == {"A": 1, "M": 2}
    assert safe == {"M": 1, "A": 2}


def test_null_stamp_counts_as_newest(spark):
    df = lines(spark, [dict(description="new")])
    stored = products(spark, [(5, "Product-A", "A", "kept", None)])
    row = dims.scd1_product_literal(stored, df, RUN).first()
    assert row.description == "kept" and row.processed_date is None


def test_short_last_day_and_midnight_calendar(spark):
    df = lines(
        spark,
        [dict(invoicedate=dt.datetime(2024, 1, 1, 10, 0)), dict(invoicedate=dt.datetime(2024, 1, 3, 9, 0))],
    )
    assert cal.dim_date(df).count() == 2
    assert cal.dim_date_midnight(df).count() == 3


def test_early_sale_extends_both_ways_only_in_safe(spark):
    stored = cal.narrow_rows(
        spark.createDataFrame([(dt.datetime(2024, 1, 10, 8, 26),)], "t timestamp_ntz")
    )
    df = lines(spark, [dict(invoicedate=dt.datetime(2024, 1, 8, 12, 0))])
    assert cal.extend_after(stored, df).count() == 0
    added = sorted(r.date for r in cal.extend_both_ways(stored, df).collect())
    assert added == ["2024-01-08", "2024-01-09"]
    gaps = {r.sale_date: r.side for r in cal.calendar_gaps(stored, df).collect()}
    assert gaps == {dt.date(2024, 1, 8): "before"}


def test_schema_drift_reports_three_faults(spark):
    df = spark.createDataFrame([], "saleskey string, invoiceno string, datekey timestamp_ntz, "
                               "invoicedate timestamp_ntz, customerkey long, productkey long, unitprice double, "
                               "channel string")
    rows = quality.schema_rows("fact_sales", df.schema, FACT_SALES)
    faults = {(r[1], r[4]) for r in rows if r[4] != "ok"}
    assert faults == {("saleskey", "type"), ("quantity", "missing"), ("channel", "extra")}
    with pytest.raises(quality.SchemaMismatch):
        quality.check_schema(df, FACT_SALES, "fact_sales")
    with pytest.raises(quality.SchemaMismatch):
        quality.check_schema(df, FACT_SALES, "fact_sales", types_only=True)


def test_dense_keys_are_gap_free_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v"))
    keyed = dense_keys(df, ["v"], "k", 1, parts=7)
    rows = keyed.orderBy("v").collect()
    assert [r.k for r in rows] == list(range(1, 5001))


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "v long")
    assert dense_keys(df, ["v"], "k", 1).count() == 0


def test_stored_checks_on_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    gate = checks.schema_gate(spark, data_dir).collect()
    assert {r.status for r in gate} <= {"ok", "type", "missing", "extra"}
    date_rows = {r.column_name: r.status for r in gate if r.table_name == "wh_dim_date"}
    assert date_rows["datekey"] == "type" and date_rows["date"] == "missing"
    match = {r.table_name: (r.matched, r.expected, r.passed) for r in checks.catalog_match(spark, data_dir).collect()}
    assert match["wh_dim_customer"] == (3, 3, True)
    assert match["wh_dim_date"][1] == 8 and match["wh_dim_date"][2] is False


def test_approximate_answers_within_bounds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = raw_lines(spark, data_dir)
    from starload.operators import cleaning

    kept = cleaning.prepared_lines(raw).select("load_date", "quantity").toPandas()
    approx = {r.load_date: r for r in profiles.approx_quartiles(spark, data_dir).collect()}
    for day, group in kept.groupby("load_date"):
        values = sorted(group["quantity"])
        n = len(values)
        row = approx[day]
        assert row.n == n
        for q, frac in ((row.approx_q1, 0.25), (row.approx_q3, 0.75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - frac * n) for r in ranks) <= 0.01 * n + 1
    cleaned = cleaning.clean_lines(raw).groupBy("load_date").agg(
        F.count_distinct("customerid").alias("c"), F.count_distinct("stockcode").alias("s")
    )
    exact = {r.load_date: (r.c, r.s) for r in cleaned.collect()}
    for r in profiles.approx_distinct_counts(spark, data_dir).collect():
        c, s = exact[r.load_date]
        assert abs(r.customers - c) <= 0.05 * c and abs(r.stockcodes - s) <= 0.05 * s


def test_dense_keys_with_adaptive_ranges_match_row_number(spark):
    # Small advisory partitions make adaptive execution merge some ranges and keep others apart.
    confs = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    old = {k: spark.conf.get(k) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    try:
        df = spark.range(0, 20000).select((F.col("id") * 7919 % 20000).alias("v"), (F.col("id") % 3).alias("g"))
        keyed = dense_keys(df, ["g", "v"], "k", 10)
        assert 1 < keyed.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
        got = [(r.g, r.v, r.k) for r in keyed.orderBy("g", "v").collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    brute = sorted((r.g, r.v) for r in df.collect())
    assert got == [(g, v, i + 10) for i, (g, v) in enumerate(brute)]


def test_extension_one_minute_after_latest_repeats_its_day(spark):
    stored = cal.narrow_rows(spark.createDataFrame([(dt.datetime(2024, 1, 10, 8, 26),)], "t timestamp_ntz"))
    df = lines(spark, [dict(invoicedate=dt.datetime(2024, 1, 12, 9, 0))])
    by_day = [r.invoicedate for r in cal.extend_after(stored, df).orderBy("invoicedate").collect()]
    assert by_day == [dt.datetime(2024, 1, 11, 8, 26), dt.datetime(2024, 1, 12, 8, 26)]
    minute = cal.extend_after(stored, df, wide=True, first_offset=dt.timedelta(minutes=1))
    rows = [(r.date, r.invoicedate) for r in minute.orderBy("invoicedate").collect()]
    assert rows == [
        ("2024-01-10", dt.datetime(2024, 1, 10, 8, 27)),
        ("2024-01-11", dt.datetime(2024, 1, 11, 8, 27)),
        ("2024-01-12", dt.datetime(2024, 1, 12, 8, 27)),
    ]
