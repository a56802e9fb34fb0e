"""Packs tokenized documents into sequences of a fixed length, with as few sequences as it can.

Hierarchical residual packing: partitions pack their own pieces best-fit; nearly full
sequences are final; the underfull ones go on as items of the next round, which runs
in at most half as many partitions, until one partition has seen all that is left.
Best-fit leaves each partition at most one sequence that is half full or less, and two
sequences only ever join if one of them is such. So of equally full sequences no more
go on than there are partitions; the others could never be needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.corpus import documents
from starload.llm.tokenization import text_encoder, tokenizer_file
from starload.session import run_folder, write_and_read

END_ID = 1
SEQUENCE_TOKENS = 4096
# Pieces that one task packs at a time.
TASK_PIECES = 50_000


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode documents and cut those longer than ``capacity`` into pieces.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids before
    it), ``length`` and ``ids_crc32``. Every document ends with ``end_id``, so a null or
    empty text is one piece of one id.
    """

    def pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for part in parts:
            for first, ids, ends in encoder.encode(part.column(1)):
                ids = np.insert(ids, ends, end_id).astype("<u4").tobytes()
                ends = ends + 1 + np.arange(len(ends))
                sizes = np.diff(ends, prepend=0)
                n = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(capacity, sizes[owner] - start)
                at = ((ends - sizes)[owner] + start) * 4
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length * 4)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(first + owner)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every size, largest first, each into the fullest bin with room."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r more
    made = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, target, made = capacity, made, made + 1
        bins[i], offsets[i] = target, capacity - room
        left = room - size
        if left:
            open_bins[left].append(target)
            rooms |= 1 << left
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, spare: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    A sequence's rows fill it from offset 0 without gaps. Sequences with at most
    ``spare`` free tokens are final at once. Columns other than ``length`` are kept;
    their names must differ from ``sequence_id``, ``offset`` and ``closed``. Repeated
    rows are packed each by itself; an empty table stays empty.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    columns = pieces.columns
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)

    def packed(step: int, tasks: int):
        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [part for part in parts if part.num_rows]
            if not rows:
                return
            table = pa.Table.from_batches(rows)
            # A fixed order, so that a repeated task packs the same way.
            table = table.sort_by([(name, "ascending") for name in ("sequence_id", "offset", *columns)])
            length = table["length"].to_numpy()
            if step:
                _, item = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
                inner = table["offset"].to_numpy()
            else:
                item, inner = np.arange(len(length)), np.zeros(len(length), np.int64)
            sizes = np.bincount(item, length).astype(np.int64)
            bins, offsets = best_fit(sizes, capacity)
            filled = np.bincount(bins, sizes)
            target = bins[item]
            order = np.argsort(filled, kind="stable")
            equal_before = np.empty(len(filled), np.int64)
            equal_before[order] = np.arange(len(filled)) - np.searchsorted(filled[order], filled[order])
            closed = (filled >= capacity - spare) | ((2 * filled > capacity) & (equal_before >= tasks))
            base = (step << 56) + (TaskContext.get().partitionId() << 32)
            new = {
                "sequence_id": pa.array(base + target),
                "offset": pa.array(offsets[item] + inner),
                "closed": pa.array(closed[target]),
            }
            table = table.select(columns)
            for name, values in new.items():
                table = table.append_column(name, values)
            yield from table.to_batches()

        return run

    done = []
    left = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    count, step = pieces.count(), 0
    tasks = max(1, -(-count // TASK_PIECES))
    while True:
        spread = left.repartition(tasks, *(["sequence_id"] if step else columns))
        result = write_and_read(
            spread.mapInArrow(packed(step, tasks), f"{kinds}, sequence_id long, offset long, closed boolean"), f"{folder}/{step}"
        )
        done.append(result.where("closed").drop("closed"))
        left = result.where("not closed").drop("closed")
        count, step = left.count(), step + 1
        if tasks == 1 or count == 0:
            break
        tasks = max(1, min(tasks // 2, -(-count // TASK_PIECES)))
    for part in done:
        left = left.unionByName(part)
    return left


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenized by words and packed into sequences of 4,096 tokens."""
    return packed_pieces(documents(spark, data_dir))


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces; the pieces are written once before packing."""
    pieces = token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"))
    stored = write_and_read(pieces, f"{run_folder(docs.sparkSession, 'pieces')}/pieces")
    return pack(stored).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
