"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Its sketch has ``REGISTERS`` registers: each
is the smallest of one exponentially distributed value per shingle, truncated to a whole
power of ``BASE``. The sketch of a union is the register-wise maximum of the sketches,
and two sketches agree in a register about as often as the sets' similarity says.

The search takes these steps:

1. documents with equal sets become one node;
2. registers are banded: nodes that agree in all registers of a band meet in a bucket.
   A pair at the least similarity misses all bands once in millions of pairs;
3. of each pair that meets, the similarity is estimated by maximum likelihood from both
   sketches and set sizes together; pairs far below the least similarity are discarded;
4. the others are verified on their full sets.

A bucket of n nodes gives n - 1 pairs first, each with the bucket's first node. Where a
bucket then still holds several groups, the nodes outside its largest group are compared
with the middle of that group, and after that with those nodes of other groups that share
one of their rarest shingles, of which so many are taken as sets of the least similarity
cannot lack all. So no link is lost, and neither a large group of near copies nor the texts
that just miss it list all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.corpus import connected_components, documents, overlapping_sets, ranked_sets
from starload.session import join_small, run_folder, write_and_read

BANDS, BAND_REGISTERS = 50, 6
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001
RATE = 20.0
TOP = 2**16 - 1
# Pairs estimated this far below the least similarity are discarded: over six standard errors.
MARGIN = 0.15

_seeds = np.random.default_rng(20).integers(0, 2**63, (2, REGISTERS), np.uint64)
FACTORS, SHIFTS = _seeds[0] * np.uint64(2) + np.uint64(1), _seeds[1]


def shingles(text: bytes | None, width: int) -> set[bytes]:
    """The text's distinct word shingles, A-Z lower-cased; with fewer words, all of them as one."""
    words = (text or b"").lower().split()
    if not words:
        return set()
    return {b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set given by unsigned 64-bit hashes of its members."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 4096):
        values = np.multiply.outer(hashes[start : start + 4096], FACTORS)
        values += SHIFTS
        np.minimum(lowest, values.min(axis=0), out=lowest)
    exponential = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE)), 0, TOP).astype(np.uint16)


def likely_similarity(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood estimates of the Jaccard similarity of pairs, to a hundredth.

    Rows of ``first`` and ``second`` are the sketches of the pairs. The likelihood takes
    the numbers of greater, smaller and equal registers together with both set sizes.
    """
    share = (sizes / (sizes + other_sizes))[:, None]
    rest = 1 - share
    greater = (first > second).sum(axis=1)[:, None]
    smaller = (first < second).sum(axis=1)[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share / rest, rest / share)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    above, below = chance(share - rest * grid), chance(rest - share * grid)
    equal = np.clip(1 - above - below, 1e-12, 1)
    likelihood = greater * np.log(above) + smaller * np.log(below) + (REGISTERS - greater - smaller) * np.log(equal)
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 2) -> DataFrame:
    """``(doc_id, text_hash, size, members, registers)`` of every row; ``members`` is a digest of the set."""

    def sketched(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, members, sketch = [], [], []
            for text in part["text"]:
                own = sorted(xxhash.xxh64_intdigest(s) for s in shingles(text.as_py(), width))
                hashes = np.array(own, np.uint64)
                sizes.append(len(own))
                members.append(xxhash.xxh3_128_digest(hashes.tobytes()) if own else None)
                sketch.append(registers(hashes).tobytes() if own else None)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_hash"], pa.array(sizes, pa.int64()), pa.array(members, pa.binary()), pa.array(sketch, pa.binary())],
                ["doc_id", "text_hash", "size", "members", "registers"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text")
    ).mapInArrow(sketched, f"doc_id {kind}, text_hash long, size long, members binary, registers binary")


def _bucketed(nodes: DataFrame) -> DataFrame:
    """One row ``(key, ...)`` for every band of every node."""
    width = 2 * BAND_REGISTERS
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col("registers"), band * width + 1, F.lit(width))),
    )
    return nodes.select(F.explode(keys).alias("key"), *(c for c in nodes.columns if c != "registers"))


def _likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches don't rule out the least similarity."""

    def estimated(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                first, second = (
                    np.frombuffer(b"".join(part[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("_ra", "_rb")
                )
                found = likely_similarity(first, second, part["_na"].to_numpy(), part["_nb"].to_numpy())
                yield part.select(["a", "b"]).filter(pa.array(found >= least - MARGIN))

    own = nodes.select("node", "size", "registers")
    return (
        pairs.join(own.toDF("a", "_na", "_ra"), "a")
        .join(own.toDF("b", "_nb", "_rb"), "b")
        .mapInArrow(estimated, "a long, b long")
    )


def _texts(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``(node, text)`` of the nodes in ``wanted``, once for every row that repeats the node's document."""
    own = nodes.select("node", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    wanted = own.join(wanted.select("node"), "node")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return join_small(docs, wanted, same).select("node", F.col("text").cast("binary").alias("text"))


def _members(texts: DataFrame, width: int) -> DataFrame:
    """``(node, size, member)``: the hashed shingles of every node's text."""

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for node, text in zip(part["node"].to_pylist(), part["text"]):
                own = np.array([xxhash.xxh64_intdigest(s) for s in shingles(text.as_py(), width)], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node]), pa.array([len(own)]), pa.array([own], pa.list_(pa.int64()))], ["node", "size", "members"]
                )

    told = texts.mapInArrow(hashed, "node long, size long, members array<long>").dropDuplicates(["node"])
    return told.select("node", "size", F.explode("members").alias("member"))


def _middles(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``(component, node)``: the set of every group that differs least from the others in it.

    The differences are told by how many sets have each member, without comparing sets.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    alike = 2 * F.col("common") - F.col("n") * F.col("size")
    told = sets.join(groups, "node").join(sizes, "component")
    return told.groupBy("component").agg(F.max_by("node", F.struct(alike, "node")).alias("node"))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, least: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have the least similarity."""

    def confirmed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, set()
        for part in parts:
            keep = []
            for b, text, other in zip(part["b"].to_pylist(), part["_tb"], part["_ta"]):
                if b != last:
                    last, own = b, shingles(text.as_py(), width)
                members = shingles(other.as_py(), width)
                shared = len(own & members)
                keep.append(100 * shared >= round(100 * least) * (len(own) + len(members) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs)
    return (
        pairs.join(texts.toDF("a", "_ta"), "a").join(texts.toDF("b", "_tb"), "b").mapInArrow(confirmed, "a long, b long")
    )


def _alike_in_size(a: str, b: str, least: float) -> F.Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * round(100 * least)


def links(nodes: DataFrame, docs: DataFrame, width: int, least: float) -> DataFrame:
    """Links ``(a, b)`` that join all nodes whose sets have the least similarity."""
    folder = run_folder(nodes.sparkSession, "sketch-links")
    rows = _bucketed(nodes.select("node", "size", "registers"))
    buckets = write_and_read(
        rows.groupBy("key").agg(F.min(F.struct("node", "size")).alias("first"), F.count("*").alias("rows")).where("rows > 1"),
        f"{folder}/buckets",
    )
    met = join_small(rows, buckets, "key").where(
        (F.col("node") != F.col("first.node")) & _alike_in_size("size", "first.size", least)
    )
    met = write_and_read(met.select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct(), f"{folder}/met")
    found = write_and_read(
        _verified(write_and_read(_likely(met, nodes, least), f"{folder}/likely"), nodes, docs, width, least), f"{folder}/links"
    )

    # Buckets that still hold several groups: whoever is outside the largest one may be linked to any other.
    groups = connected_components(found)
    grouped = nodes.select("node", "size", "registers").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    large = buckets.where("rows > 2").select("key")
    rows = write_and_read(join_small(_bucketed(grouped), large, "key"), f"{folder}/crowded")
    mixed = (
        rows.groupBy("key", "component").count().groupBy("key")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1").drop("groups")
    )
    rows = write_and_read(join_small(rows, mixed, "key"), f"{folder}/mixed")
    crowd = rows.select("node", "component").distinct()
    sets = write_and_read(ranked_sets(_members(_texts(crowd, nodes, docs), width)), f"{folder}/sets")

    # Most of those outside are near the middle of the largest group, if they are near any of it.
    middle = _middles(sets, crowd).select(F.col("component").alias("largest"), F.col("node").alias("middle"))
    away = rows.where(F.col("component") != F.col("largest")).select("node", "largest").distinct()
    pairs = away.join(middle, "largest").select(F.least("node", "middle").alias("a"), F.greatest("node", "middle").alias("b"))
    central = write_and_read(_likely(pairs.distinct(), nodes, least), f"{folder}/likely-central")
    found = found.unionByName(write_and_read(_verified(central, nodes, docs, width, least), f"{folder}/links-central"))

    groups = connected_components(found)
    rows = (
        rows.select("node", "largest")
        .distinct()
        .join(groups.toDF("node", "group"), "node", "left")
        .join(groups.toDF("largest", "_largest"), "largest", "left")
        .select("node", F.coalesce("group", "node").alias("group"), F.coalesce("_largest", "largest").alias("largest"))
    )
    crowd = rows.groupBy("node", "group").agg(F.max(F.col("group") != F.col("largest")).alias("outside"))
    sets = write_and_read(sets.join(crowd, "node"), f"{folder}/grouped")
    pairs = overlapping_sets(sets.where("outside"), sets, least)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = write_and_read(pairs, f"{folder}/met-late")
    likely = write_and_read(_likely(pairs, nodes, least), f"{folder}/likely-late")
    return found.unionByName(_verified(likely, nodes, docs, width, least))


def near_duplicates(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of ``least`` (in whole hundredths) or more. ``component_id`` is the
    smallest id reachable over links, the own one included. Null, empty and blank texts
    have no shingles and are linked with nothing. Repeated rows each get a row of the
    result; rows with a null id take part in links and have a null component only if no
    linked document has an id. An empty table gives an empty result.
    """
    folder = run_folder(docs.sparkSession, "sketches")
    rows = write_and_read(sketches(docs, width=width), f"{folder}/documents")
    filled = rows.where("size > 0")
    nodes = filled.groupBy("members").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("one"),
        F.first("size").alias("size"), F.first("registers").alias("registers"),
    )
    nodes = write_and_read(
        nodes.select(
            F.monotonically_increasing_id().alias("node"), "members", "one.doc_id", "one.text_hash", "size", "registers"
        ),
        f"{folder}/nodes",
    )
    groups = connected_components(links(nodes, docs.select("doc_id", "text"), width, least))
    classes = nodes.select("node", "members", "doc_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    lowest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(lowest, "component").select("members", "component_id")
    alone = rows.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return (
        filled.join(classes, "members").select("doc_id", F.col("size").alias("n_shingles"), "component_id").unionByName(alone)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 2-word shingles, similarity 0.8 or more."""
    return near_duplicates(documents(spark, data_dir), width=2, least=0.8).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )
