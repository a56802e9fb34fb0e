"""Near duplicates by set sketches against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from starload.llm import set_sketch

WORDS = [f"{a}{b}" for a in "river stone garden window market letter".split() for b in range(40)]


def classes(rows: list[tuple], width: int) -> list[tuple]:
    """``(doc_id, set size, smallest linked id)`` by comparing every pair."""
    sets = [set_sketch.shingles(text.encode() if text else None, width) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return [
        (doc_id, len(own), min(rows[i][0] for i, g in enumerate(group) if g == group[n]))
        for n, ((doc_id, _), own) in enumerate(zip(rows, sets))
    ]


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def test_classes_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    base = rng.choices(WORDS, k=150)
    # Copies of one text with edits of their own: near the text, often not near each other.
    texts += [edited(rng, base, rng.randint(2, 16)) for _ in range(120)]
    texts += [texts[3].upper(), texts[3] + "\n", None, "", " \n", "one", "One", "two words", "\ttwo  WORDS\n", "é É", "é é"]
    texts.append(" ".join(rng.choices(WORDS, k=30000)))
    rows = [(n * 7 % 1000, text) for n, text in enumerate(texts)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    for width in (2, 5):
        found = set_sketch.near_duplicates(table, width=width).collect()
        assert sorted(map(tuple, found)) == sorted(classes(rows, width))


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert set_sketch.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    blank = set_sketch.near_duplicates(spark.createDataFrame([(2, None), (1, " "), (None, "")], schema)).collect()
    assert sorted(map(tuple, blank), key=str) == [(1, 0, 1), (2, 0, 2), (None, 0, None)]
    same = "a b c d e f"
    rows = [(4, same), (4, same), (None, same), (9, same), (None, "g h i j k l")]
    found = set_sketch.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 2, 4), (None, 2, None)]


def hashes(names) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(str(n)) for n in names], np.uint64)


def test_sketches_merge_and_estimate():
    left, right = range(0, 900), range(100, 1000)
    a, b = set_sketch.registers(hashes(left)), set_sketch.registers(hashes(right))
    assert (np.maximum(a, b) == set_sketch.registers(hashes(range(1000)))).all()
    estimate = set_sketch.likely_similarity(a[None], b[None], np.array([900]), np.array([900]))
    assert abs(estimate[0] - 0.8) < 0.1
    small = set_sketch.registers(hashes(range(90)))
    estimate = set_sketch.likely_similarity(a[None], small[None], np.array([900]), np.array([90]))
    assert abs(estimate[0] - 0.1) < 0.06


def test_near_misses_are_not_compared_with_a_whole_group(spark, monkeypatch):
    rng = random.Random(11)
    base = rng.choices(WORDS, k=150)
    # Copies of one text: most are near it, the others miss the least similarity by little.
    texts = [" ".join(base)] + [edited(rng, base, rng.choice((1, 2, 3, 4, 11, 12, 13))) for _ in range(300)]
    rows = list(enumerate(texts))
    compared, likely = [], set_sketch._likely

    def counted(pairs, *others):
        compared.append(pairs.count())
        return likely(pairs, *others)

    monkeypatch.setattr(set_sketch, "_likely", counted)
    found = set_sketch.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert sorted(map(tuple, found)) == sorted(classes(rows, 2))
    assert sum(compared[1:]) < 3 * len(rows)
