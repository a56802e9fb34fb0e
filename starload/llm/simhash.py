"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A document's fingerprint has 64 bits; two documents are linked when their
fingerprints differ in few bits. Candidates come from precomputed distances to
reference fingerprints (pivots):

* the 64 near pivots each differ from a fixed centre in one bit. A fingerprint's
  distance to such a pivot is its distance to the centre plus or minus one, so
  the whole row of 64 distances is kept as 64 bits;
* the far pivots are spread over the space; their distances are kept as bytes.

Two fingerprints with a distance of d differ in exactly d near coordinates and by
at most d in every far one. With the near coordinates cut into segments, all
segments but d of them agree, which gives equality keys for the search; pairs
whose largest far coordinate difference exceeds d are discarded, and the
survivors are verified on the fingerprints.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.corpus import connected_components, documents
from starload.session import join_small, run_folder, write_and_read

CENTRE = 0x5555555555555555
FAR_PIVOTS = [0x0, 0x00000000FFFFFFFF, 0x0000FFFF0000FFFF, 0x00FF00FF00FF00FF]
# A group of equal keys above this many rows is compared in blocks by several tasks.
BLOCK_ROWS = 2000


def document_hashes(text: bytes, width: int) -> list[int]:
    """Unsigned XXH64 values of a text's word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s : e - 1], 42) for s, e in zip(starts, ends[min(width, len(words)) - 1 :])]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document the 64-bit word of the bits set in over half of its hashes."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    starts = np.concatenate(([0], np.cumsum(counts[full])[:-1]))
    half = counts[full].astype(np.uint64)
    low_half = np.uint64(0xFFFFFFFF)
    for bit in range(32):
        # Two counters share a 64-bit sum: bit k below, bit k + 32 above.
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x100000001), starts)
        low = (sums & low_half) * np.uint64(2) > half
        high = (sums >> np.uint64(32)) * np.uint64(2) > half
        out[full] |= (low.astype(np.uint64) << np.uint64(bit)) | (high.astype(np.uint64) << np.uint64(bit + 32))
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """``(doc_id, fingerprint long)`` of every row.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text with fewer words than ``width`` is one shingle; null, empty and blank
    texts have the fingerprint 0.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            hashes, counts = [], np.zeros(part.num_rows, np.int64)
            for i, text in enumerate(part.column(1)):
                own = document_hashes(text.as_py() or b"", width)
                hashes.append(np.array(own, np.uint64))
                counts[i] = len(own)
            bits = majority_bits(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        batches, f"id {kind}, fingerprint long"
    ).withColumnRenamed("id", "doc_id")


def _agreeing_sets(rows: int, max_bits: int) -> list[int]:
    """Bit masks of the near coordinates that a linked pair may agree on.

    With s segments a linked pair agrees on at least s - max_bits of them. More
    segments mean more keys per row but fewer chance matches; the number with the
    least expected work for ``rows`` fingerprints is taken. Every choice finds
    every pair.
    """

    def work(segments: int) -> float:
        keys = math.comb(segments, max_bits)
        return rows * keys * (1 + rows / 2 ** (64 * (segments - max_bits) / segments + 1))

    segments = min(range(max_bits + 1, max_bits + 6), key=work)
    cuts = [round(64 * i / segments) for i in range(segments + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in itertools.combinations(masks, segments - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link_rows(keys: np.ndarray, points: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows of equal key within ``max_bits`` of each other.

    Rows come sorted by key and the first far coordinate. Returns at most one link
    per row, to the smallest row of its group.
    """
    n = len(keys)
    label = np.arange(n)
    far = np.stack([np.bitwise_count(points ^ np.uint64(p)).astype(np.int16) for p in FAR_PIVOTS])

    def merge(a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low = np.minimum(label[a], label[b])
            if (label[a] == low).all() and (label[b] == low).all():
                return
            for side in (a, b, label[a], label[b]):
                np.minimum.at(label, side, low)
            while (label[label] != label).any():
                label[:] = label[label]

    left, lag = np.arange(n), 0
    while len(left):
        lag += 1
        left = left[left + lag < n]
        right = left + lag
        near = (keys[left] == keys[right]) & (far[0, right] - far[0, left] <= max_bits)
        left, right = left[near], right[near]
        if len(left):
            close = np.abs(far[1:, left] - far[1:, right]).max(axis=0) <= max_bits
            a, b = left[close], right[close]
            met = np.bitwise_count(points[a] ^ points[b]) <= max_bits
            merge(a[met], b[met])
    joined = np.flatnonzero(label != np.arange(n))
    return ids[joined], ids[label[joined]]


def links(points: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` between ids that join all fingerprints within ``max_bits``.

    ``points`` has one row ``(id, fingerprint)`` per distinct fingerprint. The links
    span the groups of near fingerprints, at most one per row and key, instead of
    listing every pair of a group.
    """
    rows = points.count()
    sets = F.explode(F.array(*[F.struct(F.lit(i).alias("n"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(_agreeing_sets(rows, max_bits))]))
    near = F.col("fingerprint").bitwiseXOR(F.lit(CENTRE))
    keyed = points.select("id", "fingerprint", sets.alias("s")).select(
        "id", "fingerprint", F.xxhash64("s.n", near.bitwiseAND(F.col("s.mask"))).alias("key")
    )
    hot = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
    blocks = hot.select("key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    # A row of a hot key goes to every pair of blocks that its own block is part of.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = F.when(
        F.col("blocks").isNotNull(),
        F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.xxhash64(F.col("key"), F.least(own, other.cast("long")), F.greatest(own, other.cast("long"))),
        ),
    ).otherwise(F.array("key"))
    cells = join_small(keyed, blocks, "key", "left").select("id", "fingerprint", F.explode(pairs).alias("key"))
    first = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(FAR_PIVOTS[0])))

    def linked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for part in itertools.chain(parts, [None]):
            if part is None:
                table, rest = rest, None
            else:
                table = pa.Table.from_batches([part])
                table = pa.concat_tables([rest, table]) if rest is not None else table
                keys = table["key"].to_numpy()
                # The last key may go on in the next batch.
                cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if len(keys) and (keys != keys[-1]).any() else 0
                table, rest = table.slice(0, cut), table.slice(cut)
            if table is not None and table.num_rows:
                a, b = link_rows(
                    table["key"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), table["id"].to_numpy(), max_bits
                )
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        cells.repartition("key").sortWithinPartitions("key", first).select("key", "id", "fingerprint").mapInArrow(linked, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row.

    ``component_id`` is the smallest id reachable over links between fingerprints
    that differ in at most ``max_bits`` bits, the document's own id included. Rows
    with equal fingerprints, texts without words among them, are linked. Repeated
    rows each get a row of the result; an empty table gives an empty result. Rows with
    a null id are linked to equal fingerprints only.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    prints = write_and_read(fingerprints(docs, id_col, text_col, width), f"{folder}/fingerprints")
    points = write_and_read(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), f"{folder}/points")
    groups = connected_components(links(points.where(F.col("id").isNotNull()), max_bits))
    classes = points.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 4-word shingles, up to 4 differing bits."""
    return near_duplicates(documents(spark, data_dir), width=4, max_bits=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
