"""A Merkle manifest of a table: one digest for all of it, and proofs for single rows.

Every row is a leaf. Within its group the leaves are put in order, and runs of
``ARITY`` neighbouring nodes are hashed together until one node is left, the group's
subroot. The subroots, in the order of their groups, are hashed the same way into the
root of the table.

The manifest is stored by content: each record maps a digest to the digests of its
children. Records are kept in segments of ``SEGMENT`` levels below one node, so a
descent over billions of leaves takes a handful of joins, and no task ever sees more
than one segment of a group, however large the group is.

A proof is found from the top. The request for a leaf descends from the root by the
digits of the leaf's rank and collects the children that it passes by; the collected
parts are then turned round, so that the proof starts at the leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.keys import dense_keys
from starload.session import join_small, run_folder, write_and_read

ARITY = 3
SEGMENT = 6
SEGMENT_LEAVES = ARITY**SEGMENT

RECORDS = "array<struct<digest: string, children: array<string>>>"


def row_digest(*columns) -> F.Column:
    """SHA-256 of a row as lowercase hex digits.

    Each value is written as its number of UTF-8 bytes, a colon and the value, and a
    null as ``-``, so that no two different rows are written alike.
    """
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def joint_digest(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def folded(digest: str, siblings: list[str], spots: list[tuple[int, int]]) -> str:
    """The root that a leaf and its proof lead to.

    ``spots`` has the rank and the number of leaves of each tree on the way up.
    """
    used = 0
    for rank, width in spots:
        while width > 1:
            digit = rank % ARITY
            others = siblings[used : used + min(ARITY, width - rank + digit) - 1]
            used += len(others)
            digest = joint_digest([*others[:digit], digest, *others[digit:]])
            rank, width = rank // ARITY, -(-width // ARITY)
    return digest


def _levels(width: int) -> int:
    """Levels of a segment in a tree that has ``width`` nodes at the segment's lower end."""
    levels = 0
    while width > 1 and levels < SEGMENT:
        width, levels = -(-width // ARITY), levels + 1
    return levels


def _store_segments(nodes: DataFrame, path: str) -> DataFrame:
    """Hash the nodes ``(tree, width, rank, digest)`` of each segment up to one node and store its records."""

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            tops, records = [], []
            for width, nodes in zip(part["width"].to_pylist(), part["nodes"].to_pylist()):
                layer, found = [n["digest"] for n in nodes], []
                for _ in range(_levels(width)):
                    runs = [layer[i : i + ARITY] for i in range(0, len(layer), ARITY)]
                    layer = [joint_digest(run) for run in runs]
                    found += [{"digest": d, "children": run} for d, run in zip(layer, runs)]
                tops.append(layer[0])
                records.append(found)
            kind = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays(
                [part["tree"], part["width"], part["segment"], pa.array(tops, pa.string()), pa.array(records, kind)],
                ["tree", "width", "segment", "digest", "records"],
            )

    grouped = nodes.groupBy("tree", "width", F.floor(F.col("rank") / SEGMENT_LEAVES).alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes")
    )
    return write_and_read(
        grouped.mapInArrow(hashed, f"tree string, width long, segment long, digest string, records {RECORDS}"), path
    )


def _store_trees(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Store the segments of all trees, lowest first; returns them and each tree's ``(tree, subroot)``."""
    nodes, layers, roots = leaves, [], leaves.where("width = 1").select("tree", F.col("digest").alias("subroot"))
    while not (open_nodes := nodes.where("width > 1")).isEmpty():
        layers.append(_store_segments(open_nodes, f"{folder}/{len(layers)}"))
        nodes = layers[-1].select(
            "tree", F.ceil(F.col("width") / SEGMENT_LEAVES).alias("width"), F.col("segment").alias("rank"), "digest"
        )
        roots = roots.unionByName(nodes.where("width = 1").select("tree", F.col("digest").alias("subroot")))
    return layers, roots


def _descend(segments: DataFrame, above: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow requests ``(tree, rank, wanted)`` through one layer of segments.

    ``above`` has the proof ``(tree, segment, proof)`` of the node on top of each
    segment. Returns ``(tree, rank, wanted, proof)``, the proof starting at the rank's node.
    """
    wanted = dict(requests.dtypes)["wanted"]

    def followed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            kind = part.schema.field("asked").type.value_type.field("wanted").type
            columns = [part[name].to_pylist() for name in ("tree", "width", "digest", "records", "proof", "asked")]
            for tree, width, top, records, upper, asked in zip(*columns):
                children = {r["digest"]: r["children"] for r in records}
                proofs = []
                for request in asked:
                    node, passed = top, []
                    for level in reversed(range(_levels(width))):
                        run, digit = children[node], request["rank"] // ARITY**level % ARITY
                        passed.append(run[:digit] + run[digit + 1 :])
                        node = run[digit]
                    proofs.append([d for others in reversed(passed) for d in others] + upper)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([tree] * len(asked), pa.string()),
                        pa.array([a["rank"] for a in asked], pa.int64()),
                        pa.array([a["wanted"] for a in asked], kind),
                        pa.array(proofs, pa.list_(pa.string())),
                    ],
                    ["tree", "rank", "wanted", "proof"],
                )

    asked = requests.groupBy("tree", F.floor(F.col("rank") / SEGMENT_LEAVES).alias("segment")).agg(
        F.collect_list(F.struct("rank", "wanted")).alias("asked")
    )
    return (
        segments.join(above, ["tree", "segment"])
        .join(asked, ["tree", "segment"])
        .select("tree", "width", "digest", "records", "proof", "asked")
        .mapInArrow(followed, f"tree string, rank long, wanted {wanted}, proof array<string>")
    )


def _proofs(layers: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Proofs of the requested leaves; ``tops`` has ``(tree, width, proof)``, the proof of each tree's own root."""
    above = None
    for depth in reversed(range(len(layers) + 1)):
        # Trees whose one node lies at this height start here.
        per_node = SEGMENT_LEAVES**depth
        whole = F.col("width") <= per_node
        if depth:
            whole &= F.col("width") > per_node // SEGMENT_LEAVES
        starting = tops.where(whole).select("tree", F.lit(0).cast("long").alias("segment"), "proof")
        if depth:
            above = starting if above is None else above.unionByName(starting)
            asked = (
                requests if depth == 1 else requests.select("tree", F.floor(F.col("rank") / (per_node // SEGMENT_LEAVES)).alias("rank"))
                .distinct().withColumn("wanted", F.lit(True))
            )
            found = _descend(layers[depth - 1], above, asked)
            above = found.select("tree", F.col("rank").alias("segment"), "proof")
        else:
            alone = requests.join(starting.drop("segment"), "tree").select("tree", "rank", "wanted", "proof")
            return found.unionByName(alone) if layers else alone


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows of ``(tree, ...)`` with their rank within the tree, from 0, and the tree's number of leaves."""
    placed = dense_keys(rows, ["tree", *order], "_place", 0)
    trees = placed.groupBy("tree").agg(F.min("_place").alias("_first"), F.count("*").alias("width"))
    return join_small(placed, trees, "tree").withColumn("rank", F.col("_place") - F.col("_first")).drop("_place", "_first")


def audit(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check received rows against it.

    ``rows`` has ``doc_id``, ``source`` (the group), ``leaf`` (the digest that the
    manifest is made of) and ``received`` (the digest of the row as it is now); other
    columns are ignored. Returns per row ``doc_id, leaf, subroot, root, siblings,
    folded_root``: the proof of the leaf, and the root that the received row leads to
    with it. That root is the manifest's if and only if the row is unchanged.

    Within a source, leaves are in the order of ``doc_id`` (null first), then of the
    digest; repeated rows are leaves of their own. Rows without a source form the first
    group. An empty table gives an empty result.
    """
    folder = run_folder(rows.sparkSession, "manifest")
    # An empty key stands for a missing source and comes before all others.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = write_and_read(
        _ranked(rows.select(tree.alias("tree"), "doc_id", "leaf", "received"), ["doc_id", "leaf"]), f"{folder}/leaves"
    )
    layers, subroots = _store_trees(leaves.select("tree", "width", "rank", F.col("leaf").alias("digest")), f"{folder}/records")

    # The subroots are the leaves of one more tree.
    widths = leaves.groupBy("tree").agg(F.first("width").alias("width"))
    groups = subroots.join(widths, "tree").withColumnsRenamed({"tree": "group", "width": "leaves"}).withColumn("tree", F.lit(""))
    groups = write_and_read(_ranked(groups, ["group"]), f"{folder}/groups")
    top_layers, roots = _store_trees(
        groups.select("tree", "width", "rank", F.col("subroot").alias("digest")), f"{folder}/top"
    )
    wanted = F.struct("group", "leaves", "subroot", F.col("rank").alias("place"), F.col("width").alias("places"))
    top = groups.select("tree", "width").distinct().withColumn("proof", F.array().cast("array<string>"))
    group_proofs = _proofs(top_layers, top, groups.select("tree", "rank", wanted.alias("wanted")))
    tops = write_and_read(
        group_proofs.join(roots.withColumnRenamed("subroot", "root"), "tree").select(
            F.col("wanted.group").alias("tree"), F.col("wanted.leaves").alias("width"), "wanted.subroot", "wanted.place",
            "wanted.places", "root", "proof",
        ),
        f"{folder}/tops",
    )

    proofs = _proofs(
        layers, tops.select("tree", "width", "proof"),
        leaves.select("tree", "rank", F.struct("doc_id", "leaf", "received").alias("wanted")),
    )

    def checked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            names = ("received", "proof", "rank", "width", "place", "places")
            roots = [
                folded(received, proof, [(rank, width), (place, places)])
                for received, proof, rank, width, place, places in zip(*(part[n].to_pylist() for n in names))
            ]
            kept = ["doc_id", "leaf", "subroot", "root", "proof"]
            yield pa.RecordBatch.from_arrays(
                [*(part[n] for n in kept), pa.array(roots, pa.string())], [*kept[:-1], "siblings", "folded_root"]
            )

    facts = join_small(proofs, tops.drop("proof"), "tree").select("*", "wanted.*").drop("wanted")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return facts.mapInArrow(
        checked, f"doc_id {kind}, leaf string, subroot string, root string, siblings array<string>, folded_root string"
    )
