"""The daily job from landing files to facts, with an account of every delivered line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import is_missing
from starload.plans.loads import batches, seeded_store
from starload.plans.registered import load, replace_days
from starload.schemas import RAW_LINES
from starload.session import join_small, run_folder, write_and_read
from starload.sources.landing import parsed_lines
from starload.sources.tables import landing_text
from starload.sources.warehouse_store import WarehouseStore

# A landing file's name has the day on which it is loaded.
FILE_DAY = r"landing_(\d{8})"
LINE = ["load_date", "source_file", "id"]


def load_landing_files(store: WarehouseStore, landing: DataFrame) -> DataFrame:
    """Load landing files (one row per text line) and return one row per data line with what became of it.

    The files of one day are one batch. ``outcome`` is the first that applies:

    * ``bad_file``: the header is not the expected one, or the file name has no day;
    * ``bad_line``: the line has other than eight fields, or a value of the wrong type;
    * ``incomplete``: no description or no customer;
    * ``repeated``: equal to an earlier line of its batch;
    * ``no_code``: no product code;
    * ``loaded``: the line is a fact, whose key and values follow.

    Bad files and lines are kept in the warehouse's ``quarantine`` table.
    """
    day = F.try_to_timestamp(F.regexp_extract("file_name", FILE_DAY, 1), F.lit("yyyyMMdd")).cast("date")
    parsed = parsed_lines(landing).withColumn("load_date", day)
    parsed = parsed.withColumn("reason", F.when(day.isNull(), "file name").otherwise(F.col("reason")))
    parsed = parsed.withColumns({"source_file": F.col("file_name"), "id": F.col("line_no") - 2})
    parsed = write_and_read(parsed, run_folder(store.spark, "parsed"))

    days = batches(parsed.where(F.col("load_date").isNotNull()))
    replace_days(store, "quarantine", parsed.where(F.col("reason").isNotNull()).withColumnRenamed("text", "line"), days)
    load(store, parsed.where(F.col("reason").isNull()).select(*RAW_LINES.names), days)

    # Every fact has one line, so this join neither loses nor repeats any.
    facts = store.read_days("fact_lines", days).join(
        store.read_days("fact_sales", days).select("load_date", "saleskey", "productkey", "quantity", "unitprice"),
        ["load_date", "saleskey"],
    )
    without_code = store.read_days("rejects", days).select(*LINE, F.lit(True).alias("_no_code"))
    lines = parsed.select(
        "file_name",
        "line_no",
        *LINE,
        F.when(F.col("reason").isin("header", "file name"), "bad_file")
        .when(F.col("reason").isNotNull(), "bad_line")
        .when(F.col("description").isNull() | is_missing("customerid", floating=True), "incomplete")
        .alias("_dropped"),
    )
    found = join_small(lines.join(facts, LINE, "left"), without_code, LINE, "left")
    return found.select(
        "file_name",
        "line_no",
        F.coalesce(
            "_dropped", F.when(F.col("saleskey").isNotNull(), "loaded").when(F.col("_no_code"), "no_code"), F.lit("repeated")
        ).alias("outcome"),
        "saleskey",
        "productkey",
        "quantity",
        "unitprice",
    )


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files into the stored warehouse; one row per delivered line with its outcome."""
    return load_landing_files(seeded_store(spark, data_dir), landing_text(spark, data_dir))
