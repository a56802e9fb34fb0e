"""Cleaning jobs against their DuckDB reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.operators import cleaning
from starload.plans import cleaning as jobs
from starload.schemas import RAW_LINES
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.cleaned_lines, jobs.CLEANED_LINES_SQL),
        (jobs.complete_lines, jobs.COMPLETE_LINES_SQL),
        (jobs.first_of_repeats, jobs.FIRST_OF_REPEATS_SQL),
        (jobs.capped_quantities, jobs.CAPPED_QUANTITIES_SQL),
        (jobs.line_positions, jobs.LINE_POSITIONS_SQL),
        (jobs.composite_line_keys, jobs.COMPOSITE_LINE_KEYS_SQL),
    ],
)
def test_cleaning_jobs_match_sql(spark, mid_dir, job, sql):
    cols, rows = duck(mid_dir, sql)
    assert_same_rows(job(spark, mid_dir), cols, rows)


def test_clean_sales_writes_table(spark, small_dir):
    out = jobs.clean_sales(spark, small_dir)
    cols, rows = duck(small_dir, jobs.CLEANED_LINES_SQL)
    assert_same_rows(out, cols, rows)


def _raw(spark, rows):
    # Made-up invoice lines for the edge cases below.
    full = []
    for i, r in enumerate(rows):
        base = dict(
            id=i, invoiceno="1", stockcode="A", description="d", quantity=1,
            invoicedate="1/2/2024 9:05", unitprice=1.0, customerid=7.0, country="X",
            source_file="f.csv", load_date=dt.date(2024, 1, 3),
        )
        base.update(r)
        full.append(tuple(base[f.name] for f in RAW_LINES.fields))
    return spark.createDataFrame(full, RAW_LINES)


def test_sale_and_return_both_survive_as_positive(spark):
    raw = _raw(spark, [dict(quantity=6), dict(quantity=-6)])
    got = sorted(r.quantity for r in cleaning.clean_lines(raw).collect())
    assert got == [6, 6]


def test_fractional_cap_is_truncated(spark):
    raw = _raw(spark, [dict(quantity=q, invoiceno=str(q)) for q in [1, 2, 3, 4, 5, 1000]])
    got = sorted(r.quantity for r in cleaning.clean_lines(raw).collect())
    # q1 = 2.25, q3 = 4.75, cap = 29.75 -> 29
    assert got == [1, 2, 3, 4, 5, 29]


def test_zero_iqr_caps_at_q3(spark):
    raw = _raw(spark, [dict(quantity=q, invoiceno=str(i)) for i, q in enumerate([5, 5, 5, 5, 9])])
    got = sorted(r.quantity for r in cleaning.clean_lines(raw).collect())
    assert got == [5, 5, 5, 5, 5]


def test_price_edges_and_nan(spark):
    prices = [-1.0, 0.0, 750.0, 750.01, float("nan"), None]
    raw = _raw(spark, [dict(unitprice=p, invoiceno=str(i)) for i, p in enumerate(prices)])
    got = {r.invoiceno: r.unitprice for r in cleaning.clean_lines(raw).collect()}
    assert [got[str(i)] for i in range(6)] == [-1.0, 0.0, 750.0, 750.0, None, None]


def test_nulls_and_nan_repeats(spark):
    raw = _raw(
        spark,
        [
            dict(description=None),
            dict(customerid=None, invoiceno="2"),
            dict(customerid=float("nan"), invoiceno="3"),
            dict(unitprice=None, invoiceno="4"),
            dict(unitprice=float("nan"), invoiceno="5", id=10),
            dict(unitprice=float("nan"), invoiceno="5", id=11),
            dict(country=None, invoiceno="6", id=12),
            dict(country=None, invoiceno="6", id=13),
        ],
    )
    got = sorted((r.invoiceno, r.id) for r in cleaning.clean_lines(raw).collect())
    assert got == [("4", 3), ("5", 10), ("6", 12)]


def test_repeats_across_batches_are_kept(spark):
    raw = _raw(spark, [dict(), dict(load_date=dt.date(2024, 1, 4))])
    assert cleaning.clean_lines(raw).count() == 2


def test_repeat_keeps_smallest_file_then_id(spark):
    raw = _raw(spark, [dict(source_file="b.csv", id=0), dict(source_file="a.csv", id=5)])
    got = cleaning.clean_lines(raw).select("source_file", "id").collect()
    assert [tuple(r) for r in got] == [("a.csv", 5)]


def test_text_compared_exactly(spark):
    raw = _raw(spark, [dict(description="Mug"), dict(description="Mug "), dict(description="mug")])
    assert cleaning.clean_lines(raw).count() == 3


def test_plan_has_no_python_and_reuses_the_repeat_exchange(spark, small_dir):
    plan = jobs.cleaned_lines(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_as_one_batch_keeps_earliest_load(spark):
    raw = _raw(spark, [dict(load_date=dt.date(2024, 1, 5), id=0), dict(load_date=dt.date(2024, 1, 4), id=3)])
    got = cleaning.clean_as_one_batch(raw).select("load_date", "id").collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 4), 3)]
    assert cleaning.clean_as_one_batch(raw).where(F.col("quantity") == 1).count() == 1
