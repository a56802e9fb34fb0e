"""Profiling jobs against DuckDB statements of what they return."""

from __future__ import annotations

from datetime import date

import pytest

from starload.plans import profiles as p
from starload.schemas import RAW_LINES
from tests.conftest import assert_same_rows, duck

CASES = [
    (p.null_counts, p.NULL_COUNTS_SQL),
    (p.null_cooccurrence, p.NULL_COOCCURRENCE_SQL),
    (p.incomplete_lines, p.INCOMPLETE_LINES_SQL),
    (p.row_counts, p.ROW_COUNTS_SQL),
    (p.duplicate_count, p.DUPLICATE_COUNT_SQL),
    (p.quantity_frequencies, p.QUANTITY_FREQUENCIES_SQL),
    (p.repeated_lines, p.REPEATED_LINES_SQL),
    (p.invoice_code_groups, p.INVOICE_CODE_GROUPS_SQL),
    (p.sorted_invoice_code_groups, p.SORTED_INVOICE_CODE_GROUPS_SQL),
    (p.first_lines, p.FIRST_LINES_SQL),
    (p.batch_quartiles, p.BATCH_QUARTILES_SQL),
    (p.batch_fences, p.BATCH_FENCES_SQL),
    (p.box_stats, p.BOX_STATS_SQL),
    (p.outlier_counts, p.OUTLIER_COUNTS_SQL),
    (p.max_below_fence, p.MAX_BELOW_FENCE_SQL),
    (p.negative_quantity_lines, p.NEGATIVE_QUANTITY_LINES_SQL),
    (p.masked_lines, p.MASKED_LINES_SQL),
    (p.batch_profile, p.BATCH_PROFILE_SQL),
    (p.late_lines, p.LATE_LINES_SQL),
    (p.ingest_audit, p.INGEST_AUDIT_SQL),
    (p.load_reconciliation, p.LOAD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, folder, job, sql):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(job(spark, data_dir), cols, rows)


def test_batch_profile_bounds_the_lines_of_a_task(spark, tmp_path):
    rows = [(n, "1", "A", None, 1, "1/2/2024 9:00", float("nan"), 1.0, "Spain", "a.csv", date(2024, 1, 2)) for n in range(3)]
    spark.createDataFrame(rows, RAW_LINES).write.parquet(str(tmp_path / "raw_invoice_lines.parquet"))
    profile = p.batch_profile(spark, str(tmp_path))
    found = {r.column_name: (r.rows, r.missing, r.distinct_values) for r in profile.collect()}
    assert found["id"] == (3, 0, 3) and found["unitprice"] == found["description"] == (3, 3, 0) and found["country"] == (3, 0, 1)
    assert "REBALANCE_PARTITIONS_BY_COL" in profile._jdf.queryExecution().toString()
