"""All stages of the corpus pipeline, one after another, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = (
    "the river and a garden of stone in the market where letters to the old bridge were written by people who had seen "
    "summer come after winter with copper silver wool paper salt bread for all that it was"
).split()


def prose(rng: random.Random, sentences: int) -> str:
    return " ".join(" ".join(rng.choices(WORDS, k=rng.randint(8, 14))).capitalize() + "." for _ in range(sentences))


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_stages_keep_what_is_new(spark, tmp_path):
    rng = random.Random(6)
    texts = {i: prose(rng, 12) for i in range(30)}
    passage = prose(rng, 8)
    texts |= {100: f"{texts[1]}", 101: f"{prose(rng, 9)} {passage} {prose(rng, 9)}", 102: f"{prose(rng, 9)} {passage} {prose(rng, 9)}"}
    texts |= {200: None, 201: "", 202: " \n", 203: "too short", 204: "spam " * 200, 205: passage}
    rows = [(i, text, "en", None if i % 2 else "web", len(text or "")) for i, text in texts.items()]
    rows += [rows[0], (None, prose(rng, 12), None, None, None)]
    packed = run(spark, tmp_path, rows)
    kept = {r.doc_id for r in packed}
    # The copy, the texts without words, the repetitive one, and the passage that 101 holds are gone.
    assert kept == {*range(30), 101, 102, None}
    assert len(packed) == len(kept)
    length = {r.doc_id: r.length for r in packed}
    assert length[102] < length[101] * 0.8


def test_no_documents_give_no_sequences(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
