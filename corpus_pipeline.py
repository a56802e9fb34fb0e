"""Prepares the documents of a corpus for training: filters, removes repeats, packs.

``run(spark, data_dir)`` applies the stages in order. Each stage gets what the one
before kept, reads it from Parquet, and returns documents; the last one returns the
pieces of the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import line_chunks, packing, quality, sentence_spans, simhash
from starload.llm.corpus import documents
from starload.session import run_folder, write_and_read


def _as_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the text as it is now; emptied documents go."""
    return rows.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_usual_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are very short, repeat themselves, or look unlike text of any language."""
    return quality.judge(docs).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out chunks of lines that an earlier document holds."""
    return _as_documents(line_chunks.remove_repeated_chunks(docs), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Rows without an id, or with the same id and another text, are documents of their own.
    """
    classes = simhash.near_duplicates(docs, width=4, max_bits=4)
    stays = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("stays"))
    return docs.join(stays, docs["doc_id"].eqNullSafe(F.col("stays")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out sentences of passages that an earlier document holds."""
    return _as_documents(sentence_spans.remove_repeated_spans(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", keep_usual_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written to the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = documents(spark, data_dir)
    for place, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, data_dir), f"{folder}/{place}")
    return docs
