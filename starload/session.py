"""Session-level helpers: the shared work folder, checked broadcasts and lineage cuts.

Every job that writes intermediate tables writes them below the folder named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage
(HDFS, object store), so written tables survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side joined by broadcast must stay within these rows and bytes. Batch statistics,
# calendars and key-offset tables stay far below it; anything larger is joined
# by a shuffle, where adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    return f"{shared_folder(spark)}/starload/{label}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a scan of what was written.

    This cuts lineage: later stages read the stored table instead of recomputing
    its plan, and a lost executor costs a re-read rather than a recomputation.
    """
    if partition_by:
        # Rebalance by the partition columns so each task writes few partitions;
        # adaptive execution splits a large partition value across tasks.
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def checked_broadcast(small: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when its known row count is within the limit."""
    return F.broadcast(small) if rows <= max_rows else small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is checkpointed (so it is computed once), measured, and
    broadcast only if its rows are within ``max_rows`` and its values within
    ``BROADCAST_MAX_BYTES``; otherwise the join shuffles both sides.
    """
    small = small.checkpoint(eager=True)
    texts = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in small.dtypes if kind in ("string", "binary")]
    row_bytes = sum(texts, F.lit(16 * len(small.columns)).cast("long"))
    rows, size = small.agg(F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    fits = size <= BROADCAST_MAX_BYTES
    return big.join(checked_broadcast(small, rows, max_rows) if fits else small, on, how)
