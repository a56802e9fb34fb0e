"""Schema gates and integrity checks over warehouse tables.

Schema comparisons read only metadata. Key checks are distributed jobs: a
repeated-key check is a ``groupBy(key).count()`` with partial aggregation, and
a foreign-key check is an anti join of facts against a dimension's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.session import join_small

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """Raised before a write when a table's schema differs from the target's."""


def schema_rows(table: str, actual: T.StructType, expected: T.StructType) -> list[tuple]:
    """(table, column, expected type, actual type, status) for every column name in
    either schema; names compare case-insensitively; status is ok, type, missing or extra."""
    exp = {f.name.lower(): f.dataType.simpleString() for f in expected.fields}
    act = {f.name.lower(): f.dataType.simpleString() for f in actual.fields}
    rows = []
    for name in list(exp) + [n for n in act if n not in exp]:
        e, a = exp.get(name), act.get(name)
        if e is None:
            status = "extra"
        elif a is None:
            status = "missing"
        else:
            status = "ok" if e == a else "type"
        rows.append((table, name, e, a, status))
    return rows


def schema_report(spark: SparkSession, tables: dict[str, tuple[T.StructType, T.StructType]]) -> DataFrame:
    """A report over several tables: name -> (actual schema, expected schema)."""
    rows = [r for name, (act, exp) in tables.items() for r in schema_rows(name, act, exp)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def check_schema(df: DataFrame, expected: T.StructType, table: str, types_only: bool = False) -> None:
    """Raise :class:`SchemaMismatch` when ``df`` does not fit ``expected``.

    With ``types_only`` only type differences fail (missing and extra columns
    are tolerated); otherwise any fault fails.
    """
    faults = [r for r in schema_rows(table, df.schema, expected) if r[4] != "ok"]
    if types_only:
        faults = [r for r in faults if r[4] == "type"]
    if faults:
        raise SchemaMismatch(f"{table}: " + "; ".join(f"{r[1]} {r[4]} ({r[2]} vs {r[3]})" for r in faults))


def catalog_match(spark: SparkSession, tables: dict[str, tuple[T.StructType, list[tuple[str, str]]]]) -> DataFrame:
    """Per table: how many expected (column, type) pairs occur in its schema."""
    rows = []
    for name, (actual, expected) in tables.items():
        have = {(f.name.lower(), f.dataType.simpleString()) for f in actual.fields}
        matched = sum(1 for c, t in expected if (c.lower(), t) in have)
        rows.append((name, matched, len(expected), matched == len(expected)))
    schema = "table_name string, matched long, expected long, passed boolean"
    return spark.createDataFrame(rows, schema)


def key_problems(df: DataFrame, table: str, key: str) -> DataFrame:
    """Repeated values of ``key`` (with their row count) and a null-count row, if any."""
    counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    bad = counts.where(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"),
        F.when(F.col(key).isNull(), "null").otherwise("repeated").alias("problem"),
        F.col("rows").cast("long").alias("rows"),
    )


def orphans(
    fact: DataFrame, relation: str, fk, dim_keys: DataFrame, dim_key: str, shown=None
) -> DataFrame:
    """Facts whose non-null foreign key ``fk`` has no ``dim_key`` in ``dim_keys``."""
    keys = dim_keys.select(F.col(dim_key).alias("_k")).distinct()
    probe = fact.select("saleskey", fk.alias("_k"), (shown if shown is not None else fk).alias("_shown"))
    missing = join_small(probe.where(F.col("_k").isNotNull()), keys, "_k", "left_anti")
    return missing.select(
        "saleskey", F.lit(relation).alias("relation"), F.col("_shown").cast("string").alias("missing_value")
    )


def foreign_key_check(fact: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts with a customer, product or calendar day missing from the dimensions."""
    day = F.to_date("datekey")
    return (
        orphans(fact, "customer", F.col("customerkey"), customers, "customerid")
        .unionByName(orphans(fact, "product", F.col("productkey"), products, "productid"))
        .unionByName(
            orphans(
                fact,
                "date",
                day,
                calendar.select(F.to_date("datekey").alias("d")),
                "d",
                shown=F.date_format(day, "yyyy-MM-dd"),
            )
        )
    )


def cascade_delete(fact: DataFrame, deleted_customers: DataFrame) -> DataFrame:
    """Facts without those of deleted customers (an on-delete cascade)."""
    gone = deleted_customers.select(F.col("customerid").alias("customerkey")).distinct()
    return join_small(fact, gone, "customerkey", "left_anti").select(*fact.columns)


def cascade_rekey(fact: DataFrame, key_map: DataFrame) -> DataFrame:
    """Facts with product keys carried through an old -> new key map; keys absent
    from the map stay (an on-update cascade)."""
    m = key_map.select(F.col("old_key").alias("productkey"), F.col("new_key").alias("_new"))
    joined = join_small(fact, m, "productkey", "left")
    return joined.select(
        "saleskey",
        F.col("productkey").alias("old_productkey"),
        F.coalesce("_new", "productkey").alias("productkey"),
    )


FACT_VALUE_COLUMNS = ["invoiceno", "datekey", "invoicedate", "customerkey", "productkey", "unitprice", "quantity"]


def replayed_facts(fact: DataFrame) -> DataFrame:
    """Facts equal to one with a smaller saleskey on every other column, with that
    group's first saleskey. The first of each group comes from an aggregation and
    facts join back to it, so a large group is never sorted in one task."""
    groups = (
        fact.groupBy(*FACT_VALUE_COLUMNS)
        .agg(F.min("saleskey").alias("first_saleskey"), F.count("*").alias("_n"))
        .where("_n > 1")
        .select(*[F.col(c).alias(f"_g_{c}") for c in FACT_VALUE_COLUMNS], "first_saleskey")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in FACT_VALUE_COLUMNS]
    joined = fact.select("saleskey", *FACT_VALUE_COLUMNS).join(groups, cond, "inner")
    return joined.where(F.col("saleskey") != F.col("first_saleskey")).select("saleskey", "first_saleskey")


def overlap_count(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows, incoming rows and how many stacked rows repeat an earlier one, in
    one aggregation: group the stacked rows by their values, then sum per group."""
    both = stored.select(*FACT_VALUE_COLUMNS, F.lit(1).alias("_stored")).unionByName(
        incoming.select(*FACT_VALUE_COLUMNS, F.lit(0).alias("_stored"))
    )
    groups = both.groupBy(*FACT_VALUE_COLUMNS).agg(
        F.count("*").alias("_n"), F.sum("_stored").alias("_s")
    )
    return groups.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce(F.sum(F.col("_n") - F.col("_s")), F.lit(0)).cast("long").alias("new_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated"),
    )
