"""Removes multi-line chunks of text that other documents hold already.

A hash rolls over every two neighbouring lines. Where hashes seen before in the corpus
begin and end, a repeated block has its boundaries, wherever it stands. Its lines are
compared byte by byte with the first ones, and the block is removed if it has enough
words: closing lines that two functions share are no repeated passage. All steps are
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.corpus import documents
from starload.session import join_small, run_folder, write_and_read

# A block of fewer words stays. In scripts without spaces every character is a word.
BLOCK_WORDS = 12
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[^\s\p{L}\p{N}]*[\p{L}\p{N}]\S*"


def _words(text: Column | str) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def _with_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add ``c_key`` (the row's id and text) and ``c_lines``, each with the blank lines behind it."""
    return docs.withColumns(
        {
            "c_key": F.xxhash64(F.col(id_col), F.col(text_col)),
            "c_lines": F.split(F.coalesce(F.col(text_col), F.lit("")), r"\n(?=[^\n]*\S)"),
        }
    )


def remove_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = BLOCK_WORDS
) -> DataFrame:
    """The rows of ``docs`` with later copies of multi-line chunks taken out of their texts.

    The chunk of the smallest id, and there the earliest, stays, so every line stays where
    it stands first. A stretch of repeated lines goes if it has two lines and ``min_words``
    words or more. ``n_removed_chunks`` counts the stretches that went (a column of that name
    is replaced); a text may become empty. Single lines are never removed for themselves, blank lines
    only with the line before them. Null texts stay null. Rows equal in id and text count
    as one document, so they keep the same chunks. Names starting with ``c_`` are
    used inside.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-chunks")
    # White space behind the second line may differ where a block ends.
    pairs = F.transform(
        F.slice("c_lines", F.lit(1), F.size("c_lines") - 1),
        lambda line, i: F.concat(line, F.lit("\n"), F.rtrim(F.get("c_lines", i + 1), F.lit(" \t\r\n"))),
    )
    placed = (
        _with_lines(docs.select(F.col(id_col).alias("c_id"), F.col(text_col).alias("c_text")), "c_id", "c_text")
        # An outer explode: a filter on its input would compute the pairs once more per line.
        .select("c_id", "c_key", F.posexplode_outer(pairs).alias("c_place", "c_chunk"))
        # Only a text's first line can be blank.
        .where((F.col("c_place") > 0) | F.col("c_chunk").rlike(r"^[^\n]*[^\s]"))
        .withColumn("c_hash", F.xxhash64("c_chunk"))
    )
    place = F.struct("c_id", "c_key", "c_place")
    # Written first, so that a very common pair of lines is sent to the tasks or split over them.
    repeated = write_and_read(
        placed.groupBy("c_hash")
        .agg(F.min(place).alias("c_first"), F.max(place).alias("c_last"))
        .where(~F.col("c_first").eqNullSafe(F.col("c_last")))
        .select("c_hash", "c_first"),
        f"{folder}/repeated",
    )
    stays = place.eqNullSafe(F.col("c_first")).alias("c_stays")
    copies = write_and_read(
        join_small(placed, repeated, "c_hash").select("c_hash", "c_key", "c_place", "c_chunk", stays), f"{folder}/copies"
    )
    # Rows equal in id and text give every chunk more than once.
    first = copies.where("c_stays").groupBy("c_hash").agg(F.first("c_chunk").alias("c_kept"))
    own = _words(F.substring_index("c_chunk", "\n", 1))
    seen = (
        join_small(copies.where("not c_stays"), first, "c_hash")
        .where(F.col("c_chunk") == F.col("c_kept"))
        .groupBy("c_key", "c_place")
        .agg(F.first(own).alias("c_own"), F.first(_words("c_chunk") - own).alias("c_next"))
    )
    # Places without a gap are one stretch; its words are those of each first line and the last second one.
    stretch = F.col("c_place") - F.row_number().over(Window.partitionBy("c_key").orderBy("c_place"))
    gone = (
        seen.withColumn("c_stretch", stretch)
        .groupBy("c_key", "c_stretch")
        .agg(
            F.collect_list("c_place").alias("c_places"),
            (F.sum("c_own") + F.max_by("c_next", "c_place")).alias("c_words"),
        )
        .where(F.col("c_words") >= min_words)
        .groupBy("c_key")
        .agg(F.flatten(F.collect_list("c_places")).alias("c_gone"))
    )
    joined = _with_lines(docs, id_col, text_col).join(gone, "c_key", "left")
    joined = joined.withColumn("c_gone", F.array_distinct(F.flatten(F.transform("c_gone", lambda i: F.array(i, i + 1)))))
    stay = F.array_except(F.sequence(F.lit(0), F.size("c_lines") - 1), F.col("c_gone"))
    text = F.when(F.col("c_gone").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("c_lines", i)), "\n")
    )
    starts = F.size(F.array_except("c_gone", F.transform("c_gone", lambda i: i + 1)))
    return joined.select(
        *[text.alias(text_col) if name == text_col else F.col(f"`{name}`") for name in docs.columns if name != "n_removed_chunks"],
        F.when(F.col("c_gone").isNull(), 0).otherwise(starts).alias("n_removed_chunks"),
    )


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, less the multi-line chunks that an earlier document holds."""
    return remove_repeated_chunks(documents(spark, data_dir).select("doc_id", "text"))
