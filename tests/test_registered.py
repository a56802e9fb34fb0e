"""Loads that keep a register: late days, withdrawn files, and an account of delivered lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from starload.operators.quality import SchemaMismatch
from starload.plans import delivery, registered
from starload.sources.tables import raw_lines
from tests.conftest import assert_same_rows, duck

D1, D2, D3 = (dt.date(2024, 1, d) for d in (2, 3, 4))


def line(day, file, number, code, customer, country, text="NEW", invoice="1"):
    """A made-up invoice line."""
    return (number, invoice, code, text, 1, "1/1/2024 10:00", 1.0, customer, country, file, day)


@pytest.mark.parametrize("job, sql", [
    (registered.backfill_days, registered.BACKFILL_DAYS_SQL),
    (registered.redelivery_correction, registered.REDELIVERY_CORRECTION_SQL),
])
def test_jobs_equal_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), *duck(mid_dir, sql))


HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def test_every_fact_of_landed_files_belongs_to_one_line(spark, small_dir):
    found = delivery.landing_load(spark, small_dir).collect()
    assert len({(r.file_name, r.line_no) for r in found}) == len(found)
    keys = sorted(r.saleskey for r in found if r.outcome == "loaded")
    assert keys == list(range(keys[0], keys[0] + len(keys))) and len(keys) > 100
    assert Counter(r.outcome for r in found if r.saleskey is None).keys() <= {"bad_file", "bad_line", "incomplete", "repeated", "no_code"}
