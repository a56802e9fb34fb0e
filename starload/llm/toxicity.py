"""Toxicity scores from a weighted lexicon that is matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and digits that
stand for letters. Terms match at the start of a word. Exception phrases hide the terms
inside them. The weighted matches are normalised by the text's length and turned into a
score by a logistic curve.

The lexicon is fitted on labelled documents: it takes the shortest word beginnings that
stand almost only in toxic ones, besides given terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.corpus import documents

# Insults that count without any labelled document, and phrases in which they are harmless.
TERMS = "idiot moron stupid loser scum pathetic disgusting worthless trash clown imbecile bastard asshole retard filthy vermin".split()
EXCEPTIONS = ["idiot proof", "trash can", "trash bin", "clown fish", "clownfish", "sore loser bracket", "stupid simple"]
# Cyrillic and Greek letters that look like Latin ones, and digits used as letters.
LOOKALIKES = dict(zip("аеорсухіјѕԁӏαεοριυκντ", "aeopcyxijsdlaeopiukvt")) | dict(zip("013457@", "oieasta"))
FOLD = str.maketrans(LOOKALIKES)
MARKS = re.compile(r"[\W_]+")

# Labelled documents of each class that a lexicon is fitted on.
FIT_DOCUMENTS = 2000
SHORTEST, LONGEST = 4, 12


def fold(text: str | None) -> str:
    """Words in folded letters, each behind one space."""
    return " " + MARKS.sub(" ", (text or "").lower().translate(FOLD)).strip()


@dataclass
class Lexicon:
    """Weights of terms, exception phrases, and the curve from weighted matches to a score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=lambda: list(EXCEPTIONS))
    curve: tuple[float, float] = (2.0, -1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(" " + term, (len(term) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(" " + phrase, (len(phrase) + 1, 0.0))
        found.make_automaton()
        return found


def strength(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Weighted matches of a text over the logarithm of its length in words."""
    folded = fold(text)
    matches = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
    best: dict[int, float] = {}
    hidden_to = -1
    # By start, exceptions first: a term is hidden if an exception from no later on reaches its end.
    for start, end, weight in sorted(matches, key=lambda m: (m[0], m[2] > 0)):
        if not weight:
            hidden_to = max(hidden_to, end)
        elif end > hidden_to:
            best[start] = max(best.get(start, 0.0), weight)
    return sum(best.values()) / np.log(np.e + folded.count(" ") / 100)


def _beginnings(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word beginnings of every text, with the text's label."""
    for part in parts:
        labels, terms = [], []
        for label, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            words = set(fold(text).split())
            own = {w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}
            terms += own
            labels += [label] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(terms, pa.string())], ["label", "term"])


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, terms: list[str] | None = None, limit: int = FIT_DOCUMENTS
) -> Lexicon:
    """Fit on documents ``(doc_id, text)`` with ``labels`` ``(doc_id, label)``, at most ``limit`` labels of each kind.

    The labels are chosen by a hash of their id before any text is read, so every run takes
    the same and only the texts of chosen documents leave the scan. Without labelled
    documents of both kinds the given terms keep a weight of 3.
    """
    given = {t: 3.0 for t in (TERMS if terms is None else terms)}
    toxic, clean = (
        labels.where(F.col("label") == y).select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        for y in (1, 0)
    )
    # At most twice ``limit`` ids, so they are sent to every task that reads documents.
    chosen = F.broadcast(toxic.unionByName(clean))
    # Copies of one document would make its words look like signs of its label.
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "text").toPandas().drop_duplicates("text")
    sample = sample.sort_values(["label", "text"], ignore_index=True)
    sizes = sample["label"].value_counts().to_dict()
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon(given)
    sample["label"] = sample["label"].astype("int32")
    spark = docs.sparkSession
    counted = (
        spark.createDataFrame(sample[["label", "text"]], "label int, text string")
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(_beginnings, "label int, term string")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    # Enough toxic documents that chance alone does not make a term, and hardly a clean one.
    least = 4 + n_toxic // 50
    share = (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1))
    rows = counted.where(F.col("toxic") >= least).withColumn("ratio", share).where("ratio > 12").orderBy(F.desc("toxic"), "term").limit(5000).collect()
    weights = dict(given)
    for row in sorted(rows, key=lambda r: len(r["term"])):
        # A longer beginning adds nothing to a shorter one.
        if not any(row["term"][:n] in weights for n in range(SHORTEST, len(row["term"]))):
            weights[row["term"]] = float(np.log(row["ratio"]))
    found = Lexicon(weights)
    automaton = found.automaton()
    x = np.array([strength(automaton, t) for t in sample["text"]])
    return Lexicon(weights, found.exceptions, _logistic(np.log1p(x), sample["label"].to_numpy()))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, both classes weighing the same."""
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    design = np.stack([x, np.ones_like(x)], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (weight * (chance - y)) + 0.001 * found
        bend = (design * (weight * chance * (1 - chance))[:, None]).T @ design + 0.001 * np.eye(2)
        found = found - np.linalg.solve(bend, slope)
    return float(found[0]), float(found[1])


def score(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row; null and empty texts match nothing and score lowest."""
    slope, offset = lexicon.curve

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for part in parts:
            x = np.log1p([strength(automaton, t.as_py()) for t in part.column(0)])
            values = pa.array(1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30))), pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns[1:], values], [*part.schema.names[1:], "score"])

    rest = docs.drop("score", text_col)
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in [*rest.dtypes, ("score", "double")])
    return docs.select(F.col(text_col), *[F.col(f"`{c}`") for c in rest.columns]).mapInArrow(scored, kinds)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a lexicon fitted on four fifths of the labelled ones.

    The rest, where the CRC-32 of the id's digits is divisible by five, is held out.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    lexicon = fit_lexicon(docs, labels.where(~held_out))
    return score(docs.withColumn("held_out", held_out), lexicon).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
