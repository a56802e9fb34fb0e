"""The Merkle manifest against one built in plain Python; all rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from starload.llm import manifest

SCHEMA = "doc_id long, source string, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def layers(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree: list[list[str]], rank: int) -> list[str]:
    found = []
    for layer in tree[:-1]:
        start = rank // 3 * 3
        found += layer[start:rank] + layer[rank + 1 : start + 3]
        rank //= 3
    return found


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for group in groups:
        members = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == group)
        trees.append((members, layers([m[2] for m in members])))
    top = layers([tree[-1][0] for _, tree in trees])
    return {
        (m[1] if m[0] else None, m[2], rank): (tree[-1][0], top[-1][0], siblings(tree, rank) + siblings(top, place))
        for place, (members, tree) in enumerate(trees)
        for rank, m in enumerate(members)
    }


def audited(spark, rows: list[tuple], altered: F.Column | None = None):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("another column"))
    now = F.col("text") if altered is None else altered
    return manifest.audit(
        table.withColumn("leaf", manifest.row_digest("doc_id", "source", "text"))
        .withColumn("received", manifest.row_digest("doc_id", "source", now))
    ).collect()


def test_proofs_lead_to_the_root(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["web", "web", "web", "böoks", "", None]), f"text {i}\nend") for i in range(800)]
    # More than one segment of leaves in one group, groups of one, repeated rows and nulls.
    rows += [(i, "large", None if i % 7 == 0 else "x" * (i % 5)) for i in range(2000)]
    rows += [(5, "alone", "a"), (None, "web", "no id"), (None, None, None), rows[0], rows[0], (7, "pair", "b"), (7, "pair", "c")]
    found = audited(spark, rows)
    assert len(found) == len(rows)
    wanted = sorted((str(k[0]), k[1], *v[:2], v[2]) for k, v in expected(rows).items())
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings) for r in found) == wanted
    assert all(r.folded_root == r.root for r in found)


def test_altered_rows_lead_elsewhere(spark):
    rows = [(i, "ab"[i % 2], "one\ntwo" if i % 3 else "one line") for i in range(50)]
    found = audited(spark, rows, F.translate("text", "\n", ""))
    assert {r.doc_id for r in found if r.folded_root == r.root} == {i for i in range(50) if i % 3 == 0}


def test_one_row_and_no_rows(spark):
    (only,) = audited(spark, [(1, "a", "text")])
    assert only.leaf == only.subroot == only.root == only.folded_root and only.siblings == []
    assert audited(spark, []) == []


def test_digests_tell_nulls_from_text(spark):
    rows = spark.createDataFrame([(None, "a"), ("-", "a"), ("1:a", None), ("", "é")], "x string, y string")
    found = [r[0] for r in rows.select(manifest.row_digest("x", "y")).collect()]
    assert found == [digest("-1:a"), digest("1:-1:a"), digest("3:1:a-"), digest("0:2:é")]
