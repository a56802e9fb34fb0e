"""Writing warehouse tables into a relational database over JDBC.

Spark's JDBC writer opens one connection per task and inserts in batches, so
the write is as parallel as the DataFrame's partitions; ``num_partitions``
caps the number of concurrent connections the database sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

WAREHOUSE_TABLES = ("dimcustomer", "dimproduct", "dimdate", "fact_sales")


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "overwrite",
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Write one DataFrame to ``table``; ``overwrite`` truncates instead of dropping,
    so the target's declared keys and types survive."""
    (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", num_partitions)
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .options(**properties)
        .save()
    )


def export_warehouse(tables: dict[str, DataFrame], url: str, properties: dict[str, str], **kwargs) -> None:
    """Write the dimensions first and the fact table last, as a load does."""
    order = [t for t in WAREHOUSE_TABLES if t in tables] + [t for t in tables if t not in WAREHOUSE_TABLES]
    for name in order:
        write_table(tables[name], url, name, properties, **kwargs)


def read_table(spark, url: str, table: str, properties: dict[str, str], key: str | None = None,
               lower: int = 0, upper: int = 0, num_partitions: int = 8) -> DataFrame:
    """Read a table back; with a numeric ``key`` and bounds the read is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if key:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", num_partitions)
        )
    return reader.load()
