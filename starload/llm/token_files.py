"""Documents as token ids in ORC files, and reading them back.

ORC keeps integers run-length encoded in stripes that tasks read in parallel.
Row indexes and Bloom filters on the document id let a reader skip stripes and row
groups that cannot hold the ids asked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.corpus import documents
from starload.llm.tokenization import text_encoder, tokenizer_file
from starload.session import run_folder

END_ID = 0


def write_token_ids(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending id order.

    Every file ("part") holds a range of document ids. Its rows are ``doc_id``,
    ``part``, ``start`` (ids of the part's documents before this one), ``n_tokens``
    and ``ids``. Null texts count as empty and hold the end id alone. Rows that share
    an id follow one another in the order of their texts. No document: no file.
    """

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in parts:
            for first, ids, ends in encoder.encode(batch.column(1)):
                ends = np.concatenate(([0], ends))
                # One more id behind every document.
                ids = np.insert(ids, ends[1:], end_id).astype(np.int32)
                ends = ends + np.arange(len(ends))
                n = len(ends) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(np.full(n, part, np.int32)),
                        pa.array(written + ends[:-1]),
                        pa.array(np.diff(ends).astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                    ],
                    ["doc_id", "part", "start", "n_tokens", "ids"],
                )
                written += int(ends[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encoded, f"doc_id {kind}, part int, start long, n_tokens int, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.row.index.stride", "2000")
        .option("orc.stripe.size", str(32 << 20))
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_ids(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` as written; ``start`` counts all documents before.

    With ``doc_ids`` only these documents are read; stripes and row groups without
    them are skipped by their statistics and Bloom filters.
    """
    stored = spark.read.schema("doc_id long, part int, start long, n_tokens int, ids array<int>").orc(path)
    # One row per file.
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("ahead"))
    wanted = stored if doc_ids is None else stored.where(F.col("doc_id").isin(list(doc_ids)))
    return wanted.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("ahead")).alias("start"), "n_tokens", "ids")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as byte-level BPE ids, read the files back and sum up each document.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the
    ids as little-endian unsigned 32-bit integers.
    """
    path = f"{run_folder(spark, 'token-ids')}/orc"
    write_token_ids(documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"))

    def summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column(3)
            raw, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy().astype(np.int64)
            ends = (ends - ends[0]) * 4 if len(ends) else ends
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), part.column(2).cast(pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read_token_ids(spark, path).mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")
