"""Shared steps of the corpus operators: reading tables, finding like sets and connected components."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import join_small, run_folder, write_and_read

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Sets of one size class differ in size by at most this factor.
SIZE_STEP = 1.03


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ranked_sets(members: DataFrame) -> DataFrame:
    """``(node, size, ranked, common)`` of sets given by distinct rows ``(node, size, member)``.

    ``ranked`` holds the members that several sets have, those of the fewest sets first, and
    ``common`` is the sum of these numbers of sets.
    """
    counts = members.groupBy("member").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        join_small(members, counts, "member")
        .groupBy("node", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "member")))["member"].alias("ranked"), F.sum("n").alias("common"))
    )


def overlapping_sets(asked: DataFrame, others: DataFrame, least: float) -> DataFrame:
    """Pairs ``(a, b)`` of sets of different groups that may have a Jaccard similarity of ``least`` or more.

    Both frames have the columns ``node``, ``group``, ``size`` and ``ranked``, the members in one
    order for all sets. Members left out of ``ranked`` count as the first ones; they are never shared.

    Sets of sizes s and t with that similarity share at least ``o = (s + t) * least / (1 +
    least)`` members, so one of them is among the first ``s - o + 1`` of the one and the first
    ``t - o + 1`` of the other. The rarest members come first: near copies of a text that
    differ too much have only their own changes there, and don't meet. Sets are dealt by size
    classes, which keeps these starts short.
    """
    step = math.log(SIZE_STEP)

    def start(size: Column, other: Column) -> Column:
        # The margin keeps rounding from losing a pair that is just like enough.
        return size - F.ceil((size + other) * (least / (1 + least)) - 1e-6) + 1

    def first(count: Column) -> Column:
        return F.slice("ranked", F.lit(1), F.greatest(F.lit(0), count - F.col("left_out")).cast("int"))

    def placed(sets: DataFrame) -> DataFrame:
        return sets.withColumn("left_out", F.col("size") - F.size("ranked")).where(
            F.size("ranked") >= F.col("size") * least - 1e-6
        )

    size = F.col("size")
    classes = F.sequence(F.floor(F.log(size * least) / step - 1e-6), F.floor(F.log(size / least) / step + 1e-6))
    smallest = F.greatest(F.exp(F.col("class") * step), size * least)
    probes = (
        placed(asked)
        .withColumn("class", F.explode(classes))
        .select(F.col("node").alias("a"), F.col("group").alias("_ga"), size.alias("_sa"), "class", "left_out", F.posexplode(first(start(size, smallest))))
        .select("a", "_ga", "_sa", "class", (F.col("pos") + F.col("left_out") + 1).alias("_pa"), F.col("col").alias("member"))
    )
    index = (
        placed(others)
        .withColumn("class", F.floor(F.log(size) / step))
        .select(F.col("node").alias("b"), F.col("group").alias("_gb"), size.alias("_sb"), "class", "left_out", F.posexplode(first(start(size, size * least))))
        .select("b", "_gb", "_sb", "class", (F.col("pos") + F.col("left_out") + 1).alias("_pb"), F.col("col").alias("member"))
    )
    fits = (F.col("_pa") <= start(F.col("_sa"), F.col("_sb"))) & (F.col("_pb") <= start(F.col("_sb"), F.col("_sa")))
    return probes.join(index, ["member", "class"]).where((F.col("_ga") != F.col("_gb")) & fits).select("a", "b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` holds undirected pairs of long ids in any order, repeats and
    self-links included. Returns ``(node, component)`` for every node that has
    a link to another node. Rounds of star contraction hang each node below the
    smallest one around it; a node with very many links is only ever seen through
    a minimum and a join, so no task gathers its links. Each round is written to
    the shared folder, which bounds the lineage and survives lost executors.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = write_and_read(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .distinct(),
        f"{folder}/0",
    )
    step = 0
    while True:
        step += 1
        both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        lowest = both.groupBy("child").agg(F.min("parent").alias("low"))
        # Large star: the neighbours above a node move to its lowest neighbour.
        raised = (
            edges.select(F.col("parent").alias("hub"), F.col("child").alias("above"))
            .join(lowest.select(F.col("child").alias("hub"), "low"), "hub")
            .select(F.col("above").alias("child"), F.least("low", "hub").alias("parent"))
            .distinct()
        )
        # Small star: a node and its parents all move to the lowest parent.
        base = raised.groupBy("child").agg(F.min("parent").alias("low"))
        edges = write_and_read(
            raised.join(base, "child")
            .where(F.col("parent") != F.col("low"))
            .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
            .unionByName(base.select("child", F.col("low").alias("parent")))
            .distinct(),
            f"{folder}/{step}",
        )
        # Done when every child has one parent and no parent is itself a child.
        several = edges.groupBy("child").count().where("count > 1")
        nested = edges.join(edges.select(F.col("child").alias("parent")), "parent", "left_semi")
        if several.select("child").unionByName(nested.select("child")).isEmpty():
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
                edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
            )
