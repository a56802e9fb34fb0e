"""Structured Streaming jobs over staged invoice lines landing as daily files.

Each job reads the landing folder with ``readStream`` and a declared schema,
keeps its progress in a checkpoint, and handles every micro-batch with
``foreachBatch``:

1. the micro-batch's lines are written to a staging table partitioned by load
   day and micro-batch id (replacing that id's partitions, so a retried
   micro-batch writes the same rows again instead of adding them twice);
2. the load days the micro-batch touched are read back whole from the staging
   table, listing only those days' folders, so the cost of a micro-batch
   follows the size of its days, not of everything landed so far;
3. the job's output partitions for those days are replaced (dynamic partition
   overwrite).

Step 2 makes the result exact even when a day's files are split across
micro-batches, and steps 1 and 3 make a retried micro-batch (after a failure or
a restart from the checkpoint) rewrite the same partitions with the same rows,
so no day is counted twice or skipped. Days are expected to land in ascending
order, as daily loads do; a load day is folded into the warehouse only after
every earlier day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starload.operators.cleaning import clean_lines
from starload.plans.loads import SAFE, load_days
from starload.schemas import RAW_LINES
from starload.sources.warehouse_store import WarehouseStore


# Staged lines of a stream: the landed columns plus the id of the micro-batch that read them.
STAGED_LINES = T.StructType(RAW_LINES.fields + [T.StructField("batch_id", T.LongType())])


def stage_batch(batch: DataFrame, batch_id: int, staging_dir: str) -> None:
    """Write a micro-batch's lines below ``load_date=<day>/batch_id=<id>``, replacing a retry's."""
    (
        batch.select(*RAW_LINES.names)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date", "batch_id")
        .parquet(staging_dir)
    )


def staged_days(spark: SparkSession, staging_dir: str, days: list[dt.date]) -> DataFrame:
    """Every staged line of the given days, from those days' folders only."""
    paths = [f"{staging_dir.rstrip('/')}/load_date={d.isoformat()}" for d in days]
    return (
        spark.read.schema(STAGED_LINES)
        .option("basePath", staging_dir)
        .parquet(*paths)
        .select(*RAW_LINES.names)
    )


def touched_days(batch: DataFrame) -> list[dt.date]:
    """The load days present in a micro-batch."""
    return sorted(r[0] for r in batch.select("load_date").distinct().collect())


def audit_lines(lines: DataFrame) -> DataFrame:
    """Per staged file and load day: lines, invoice values, distinct invoices, id range."""
    return lines.groupBy("source_file", "load_date").agg(
        F.count("*").alias("lines"),
        F.count("invoiceno").alias("invoice_values"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def _replace_days(df: DataFrame, sink_dir: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(sink_dir)
    )


def _day_handler(
    spark: SparkSession, staging_dir: str, work: Callable[[DataFrame, list[dt.date]], None]
) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        days = touched_days(batch)
        if days:
            stage_batch(batch, batch_id, staging_dir)
            work(staged_days(spark, staging_dir, days), days)

    return handle


def start(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, int], None],
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream over the landing folder calling ``handler`` per micro-batch."""
    reader = spark.readStream.schema(RAW_LINES).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def audit_stream(
    spark: SparkSession, landing_dir: str, staging_dir: str, sink_dir: str, checkpoint_dir: str, **kwargs
) -> StreamingQuery:
    """Keep a per-file ingest audit current as files land."""
    return start(
        spark,
        landing_dir,
        checkpoint_dir,
        _day_handler(spark, staging_dir, lambda full, days: _replace_days(audit_lines(full), sink_dir)),
        **kwargs,
    )


def clean_stream(
    spark: SparkSession, landing_dir: str, staging_dir: str, sink_dir: str, checkpoint_dir: str, **kwargs
) -> StreamingQuery:
    """Clean each landed day on its own (quartiles and caps per day) and write it."""
    return start(
        spark,
        landing_dir,
        checkpoint_dir,
        _day_handler(spark, staging_dir, lambda full, days: _replace_days(clean_lines(full), sink_dir)),
        **kwargs,
    )


def load_stream(
    spark: SparkSession, landing_dir: str, store: WarehouseStore, checkpoint_dir: str, rules: str = SAFE, **kwargs
) -> StreamingQuery:
    """Fold each landed day into the warehouse exactly once, in load-day order.

    Micro-batches are staged in the warehouse's ``landed`` table.
    """
    return start(
        spark,
        landing_dir,
        checkpoint_dir,
        _day_handler(spark, store.path("landed"), lambda full, days: load_days(store, full, rules)),
        **kwargs,
    )
