"""Stored SQL statements run over warehouse tables with Spark SQL.

A statement names its input tables in braces (``{stored}``) and its run-time
values as named parameters (``:run_date``). ``spark.sql`` binds each brace name
to a DataFrame as a temporary view for that one statement, so no table name is
registered session-wide, and parameters are bound as typed literals rather than
pasted into the text. The statement is planned by Catalyst like any DataFrame
query: filters reach the Parquet scans and only the columns it reads are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: dict[str, DataFrame] | None = None,
    args: dict | None = None,
) -> DataFrame:
    """Run ``statement`` with ``{name}`` bound to ``tables[name]`` and ``:name`` to ``args[name]``."""
    return spark.sql(statement, args=args or None, **(tables or {}))
