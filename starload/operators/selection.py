"""Exact quantiles of columns with many distinct values, without sorting or gathering them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import run_folder, write_and_read

# Equal parts that the range holding a rank is cut into on every pass.
PARTS = 1000


def value_at_rank(values: DataFrame, rank: int) -> float:
    """The value at ``rank`` (from 0) in the sorted order of the one double column of ``values``.

    Every pass counts the values in equal parts of the range that holds the rank, and goes
    on with the part that the rank falls into, until that part has one value only. A pass
    returns one row per part, however many rows or distinct values there are.
    """
    (name,) = values.columns
    value = F.col(name)
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        part = F.least(F.floor((value - F.lit(low)) / F.lit(high - low) * PARTS), F.lit(PARTS - 1))
        counted = values.where(value <= high).groupBy(F.when(value < low, -1).otherwise(part).alias("part")).agg(
            F.count("*").alias("rows"), F.min(name).alias("low"), F.max(name).alias("high")
        )
        before = 0
        for row in sorted(counted.collect()):
            if rank < before + row["rows"]:
                low, high = row["low"], row["high"]
                break
            before += row["rows"]
    return low


def exact_quantiles(df: DataFrame, column: str, shares: list[float]) -> list[float | None]:
    """Exact quantiles of a numeric column with linear interpolation; nulls and NaN don't count.

    Without any value all quantiles are null.
    """
    values = df.select(F.col(column).cast("double").alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
    values = write_and_read(values, run_folder(df.sparkSession, "selection"))
    rows = values.count()
    if not rows:
        return [None] * len(shares)
    places = [share * (rows - 1) for share in shares]
    found = {rank: value_at_rank(values, rank) for rank in {r for p in places for r in (math.floor(p), math.ceil(p))}}
    return [
        found[math.floor(p)] + (found[math.ceil(p)] - found[math.floor(p)]) * (p - math.floor(p)) for p in places
    ]
