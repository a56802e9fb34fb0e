"""Landing files read as CSV straight from a folder, records that span several lines included.

Spark's CSV reader takes a file with line breaks inside quotes as a whole: one task reads
it from start to end, and different files are read side by side. Daily files are small
enough for that, and it makes the order of records within a file known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import null_token_to_null
from starload.schemas import DATA_COLUMNS, SOURCE_HEADER
from starload.session import join_small, run_folder, write_and_read
from starload.sources.landing import CSV_OPTIONS, typed_records


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record after the header of every CSV file below ``folder``, typed, with a skip ``reason``.

    Fields come back as written, line breaks and outer spaces included; the usual tokens
    for missing values read as null. ``id`` is the record's position in its file, from 0.
    ``source_file`` is the file's name, unless the folders are named ``source_file=...``;
    other folders of that kind, such as ``load_date=...``, become columns too. ``reason``
    is null for a good record, else what is wrong with its file's header, its number of
    fields or its values.
    """
    fields = ", ".join(f"{name} string" for name in [*DATA_COLUMNS, "_bad"])
    # With a fixed line separator the line breaks inside fields stay as they are.
    found = spark.read.options(**CSV_OPTIONS, multiLine=True, lineSep="\n", header=False).schema(fields).csv(folder)
    named = found if "source_file" in found.columns else found.withColumn("source_file", F.col("_metadata.file_name"))
    placed = named.withColumns({"_path": F.col("_metadata.file_path"), "_place": F.monotonically_increasing_id()})
    # Written once, so that places are fixed; a file's records lie side by side in it.
    last = DATA_COLUMNS[-1]
    records = write_and_read(placed.withColumn(last, F.regexp_replace(last, "\r$", "")), run_folder(spark, "csv-files"))

    written = F.concat_ws(",", *DATA_COLUMNS)
    # First places come before header texts: numbers are aggregated without sorting all records by file.
    firsts = records.groupBy("_path").agg(F.min("_place").alias("_first"))
    headers = join_small(records, firsts, "_path").where(F.col("_place") == F.col("_first")).select(
        "_path", "_first", written.alias("_header")
    )
    rest = join_small(records, headers, "_path").where(F.col("_place") > F.col("_first"))
    expected = F.regexp_replace("_header", "^﻿", "") == ",".join(SOURCE_HEADER)
    texts = rest.withColumns({name: null_token_to_null(F.col(name)) for name in DATA_COLUMNS}).withColumns(
        {"id": F.col("_place") - F.col("_first") - 1, "header_ok": expected, "fields_ok": F.col("_bad").isNull()}
    )
    return typed_records(texts).drop("_path", "_place", "_first", "_header", "_bad", "header_ok")
