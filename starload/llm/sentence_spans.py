"""Removes passages that repeat across documents, found by sliding runs of sentences.

Every run of consecutive sentences is hashed and the hashes are joined over the whole
corpus. Sentences covered by a run that occurs earlier are removed.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.corpus import documents
from starload.session import join_small, run_folder, write_and_read

# A sentence with its end marks and the white space behind it. Where no mark comes for 150
# characters, the text is cut at commas and behind words of certain last letters instead, so
# that the same passage is cut alike whatever stands around it.
MARKS, OTHER_MARKS = r".!?\n", "。！？｡।؟۔…"


def _sentence(marks: str) -> str:
    cut = r"[^{0}]*?(?:[,，、،]|[glyаи](?=\s))"
    return (r"(?:[^{0}]{{0,149}}+(?:[{0}]++|$)|" + cut + r"|[^{0}]++[{0}]*+)\s*+").format(marks)


def _parts(text: Column) -> Column:
    """The sentences of a text, which concatenate to it."""
    cut = lambda marks: F.regexp_extract_all(text, F.lit(_sentence(marks)), F.lit(0))
    # The other marks slow the search down, so they are only looked for where they occur.
    others = reduce(or_, (F.contains(text, F.lit(mark)) for mark in OTHER_MARKS))
    return F.array_remove(F.when(others, cut(MARKS + OTHER_MARKS)).otherwise(cut(MARKS)), "")


RUN_SENTENCES = 2
RUN_WORDS = 12


def _split(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add ``s_key`` (the row's id and text) and ``s_parts``, the sentences that concatenate to the text."""
    return docs.withColumns(
        {
            "s_key": F.xxhash64(F.col(id_col), F.col(text_col)),
            "s_parts": _parts(F.coalesce(F.col(text_col), F.lit(""))),
        }
    )


def remove_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    run: int = RUN_SENTENCES,
    min_words: int = RUN_WORDS,
) -> DataFrame:
    """The rows of ``docs`` without sentences covered by a run that occurs earlier.

    A run is ``run`` or more consecutive sentences, as many as it takes to hold
    ``min_words`` words; it stays in the document with the smallest id, and there at its first place.
    ``n_removed_sentences`` counts what went (a column of that name is replaced); a text may become empty. Null texts stay
    null. Rows equal in id and text count as one document, so they keep the same
    sentences. Names starting with ``s_`` are used inside.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "sentence-spans")
    told = _split(docs.select(F.col(id_col).alias("s_id"), F.col(text_col).alias("s_text")), "s_id", "s_text")

    def words(s: Column) -> Column:
        """Words by their spaces; in scripts without spaces about four characters count as one."""
        return F.length(s) - F.length(F.translate(s, " ", "")) + 1 + F.floor((F.octet_length(s) - F.length(s)) / 8).cast("int")

    # The white space behind a sentence says nothing about it.
    trimmed = F.transform("s_parts", lambda s: F.rtrim(s, F.lit(" \t\r\n\f\x0b")))
    told = told.withColumn(
        "s_marks", F.transform(trimmed, lambda s: F.struct(F.xxhash64(s).alias("h"), words(s).alias("n")))
    )

    def enough(count: Column, words: Column) -> Column:
        return (count >= run) & (words >= min_words)

    def longer(found: Column, s: Column) -> Column:
        """Add a sentence; runs that would do without their first or last sentence are not needed."""
        count, words, hashed = found["count"] + 1, found["words"] + s["n"], F.xxhash64(found["hash"], s["h"])
        first = F.when(found["count"] == 0, s["n"]).otherwise(found["first"])
        needed = enough(count, words) & ~(enough(found["count"], found["words"]) & enough(found["count"], words - first))
        ended = F.when(needed, F.array_append(found["runs"], F.struct(hashed.alias("hash"), count.alias("count")))).otherwise(found["runs"])
        return F.struct(count.alias("count"), words.alias("words"), first.alias("first"), hashed.alias("hash"), ended.alias("runs"))

    start = F.struct(
        F.lit(0).alias("count"),
        F.lit(0).alias("words"),
        F.lit(0).alias("first"),
        F.lit(0).cast("long").alias("hash"),
        F.array().cast("array<struct<hash:bigint,count:int>>").alias("runs"),
    )
    # Every sentence has a word at least, so no needed run is longer than this.
    most = max(run, min_words) + 1
    runs = F.flatten(
        F.transform(
            "s_marks",
            lambda s, i: F.transform(
                F.aggregate(F.slice("s_marks", i + 1, F.lit(most)), start, longer, lambda found: found["runs"]),
                lambda r: F.struct(i.alias("place"), r["hash"].alias("hash"), r["count"].alias("count")),
            ),
        )
    )
    # An outer explode: a filter on its input would compute the runs once more per sentence.
    placed = (
        told.select("s_id", "s_key", F.explode_outer(runs).alias("r"))
        .where(F.col("r").isNotNull())
        .select("s_id", "s_key", F.col("r.place").alias("s_place"), F.col("r.count").alias("s_count"), F.col("r.hash").alias("s_hash"))
    )
    placed = write_and_read(placed, f"{folder}/runs")
    place = F.struct("s_id", "s_key", "s_place")
    # Written first, so that a very common run is sent to the tasks or split over them.
    repeated = write_and_read(
        placed.groupBy("s_hash")
        .agg(F.min(place).alias("s_first"), F.max(place).alias("s_last"))
        .where(~F.col("s_first").eqNullSafe(F.col("s_last")))
        .select("s_hash", "s_first"),
        f"{folder}/repeated",
    )
    gone = (
        join_small(placed, repeated, "s_hash")
        .where(~place.eqNullSafe(F.col("s_first")))
        .groupBy("s_key")
        .agg(F.collect_set(F.struct("s_place", "s_count")).alias("s_starts"))
    )
    joined = _split(docs, id_col, text_col).join(gone, "s_key", "left")
    covered = F.array_distinct(F.flatten(F.transform("s_starts", lambda r: F.sequence(r["s_place"], r["s_place"] + r["s_count"] - 1))))
    joined = joined.withColumn("s_gone", covered)
    stay = F.array_except(F.sequence(F.lit(0), F.size("s_parts") - 1), F.col("s_gone"))
    text = F.when(F.col("s_gone").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("s_parts", i)), "")
    )
    return joined.select(
        *[text.alias(text_col) if name == text_col else F.col(f"`{name}`") for name in docs.columns if name != "n_removed_sentences"],
        F.when(F.col("s_gone").isNull(), 0).otherwise(F.size("s_gone")).alias("n_removed_sentences"),
    )


def documents_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, less the sentences of passages that an earlier document holds."""
    return remove_repeated_spans(documents(spark, data_dir).select("doc_id", "text"))
