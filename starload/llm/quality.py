"""Quality rules: repetition counts and distance from the usual text of a language.

A document's histograms over character classes and over groups of common words are
compared with those of each language by Jensen-Shannon distance. Short texts have
noisy histograms, so each histogram is judged only above a minimum length. All steps
are built-in column functions; documents are read twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.corpus import documents

SPACE = r"[\x20\x09-\x0D]+"
# Frequent function words per language: the most common ones, then the rest.
COMMON_WORDS = {
    "en": (["the", "of", "and", "to"], ["a", "in", "is", "it", "that", "for", "was", "on", "are", "as", "with", "be", "by", "at", "this", "from", "or", "an"]),
    "de": (["der", "die", "und", "den"], ["das", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als", "auch"]),
    "fr": (["de", "la", "le", "et"], ["les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "sur", "au", "pas", "avec"]),
    "es": (["de", "la", "que", "el"], ["en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su", "para", "es", "al"]),
}
# Letters, spaces, capitals, digits, symbols and other characters.
CLASSES = [r"\p{Ll}+", SPACE, r"\p{Lu}+", r"\p{Nd}+", r"[#*$%&|<>]+"]
# Shares of the character classes and of the common words (most common, rest, others) in usual prose.
USUAL = {
    "en": {"chars": [0.795, 0.167, 0.014, 0.0, 0.0, 0.024], "words": [0.122, 0.114, 0.764]},
    "de": {"chars": [0.811, 0.155, 0.012, 0.0, 0.0, 0.022], "words": [0.117, 0.096, 0.787]},
    "fr": {"chars": [0.795, 0.166, 0.015, 0.0, 0.0, 0.024], "words": [0.120, 0.108, 0.772]},
    "es": {"chars": [0.801, 0.162, 0.014, 0.0, 0.0, 0.023], "words": [0.119, 0.105, 0.776]},
}
# Medians over fewer documents of a language than this are noise.
REFERENCE_DOCUMENTS = 20
MIN_CHARS, MAX_CHAR_DISTANCE = 100, 0.3
MIN_WORDS, MAX_WORD_DISTANCE = 40, 0.21


ADDED = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "char_distance", "word_distance", "kept"
]


def _with_words(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``q_text``, ``q_words`` and ``q_left``, the lengths left after taking out each character class in turn."""
    told = docs.withColumn("q_text", F.coalesce(F.col(text_col), F.lit("")))
    told = told.withColumns({"q_rest": F.col("q_text"), "q_left": F.array(F.length("q_text"))})
    for pattern in CLASSES:
        told = told.withColumn("q_rest", F.regexp_replace("q_rest", pattern, "")).withColumn(
            "q_left", F.array_append("q_left", F.length("q_rest"))
        )
    return told.drop("q_rest").withColumn("q_words", F.array_remove(F.split("q_text", SPACE), ""))


def _histograms(docs: DataFrame) -> DataFrame:
    """Add ``q_chars`` (shares of the character classes) and ``q_common`` (per language: shares of its common words)."""
    chars = F.transform(
        F.sequence(F.lit(0), F.lit(len(CLASSES))), lambda i: (F.get("q_left", i) - F.coalesce(F.get("q_left", i + 1), F.lit(0))) / F.get("q_left", F.lit(0))
    )
    every = sorted({w for groups in COMMON_WORDS.values() for g in groups for w in g})
    hits = F.filter(F.transform("q_words", F.lower), lambda w: w.isin(every))

    def share(words: list[str]) -> Column:
        return F.size(F.filter("q_hits", lambda w: w.isin(words))) / F.size("q_words")

    groups = [F.array(share(top), share(rest)) for top, rest in COMMON_WORDS.values()]
    return (
        docs.withColumns({"q_chars": F.when(F.get("q_left", F.lit(0)) > 0, chars), "q_hits": hits})
        .withColumn("q_common", F.when(F.size("q_words") > 0, F.array(*groups)))
        .drop("q_hits")
    )


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[dict]:
    """Usual histograms of languages: ``lang``, ``chars``, ``group`` and ``words``.

    They are medians over the language's documents, which ignore the junk among them. A
    language of ``COMMON_WORDS`` with too few documents has those of ``USUAL``, so it has a
    reference whatever else is in the table. ``chars`` or ``words`` of another language is
    None where fewer than ``REFERENCE_DOCUMENTS`` documents are long enough to tell it.
    """
    told = _histograms(_with_words(docs.select(F.col(lang_col).alias("q_lang"), F.col(text_col).alias("q_raw")), "q_raw"))
    languages = list(COMMON_WORDS)
    cells = {f"c{i}": F.get("q_chars", F.lit(i)) for i in range(len(CLASSES) + 1)}
    long_enough = F.size("q_words") >= MIN_WORDS
    for n in range(len(languages)):
        for g in range(2):
            cells[f"w{n}_{g}"] = F.when(long_enough, F.get(F.get("q_common", F.lit(n)), F.lit(g)))
    medians = told.where(F.col("q_lang").isNotNull()).groupBy("q_lang").agg(
        F.count("q_chars").alias("n_chars"),
        F.count(F.when(long_enough, 1)).alias("n_words"),
        *[F.percentile_approx(c, 0.5, 1000).alias(name) for name, c in cells.items()],
    )
    found = {lang: {"lang": lang, "group": n, **USUAL[lang]} for n, lang in enumerate(languages)}
    for row in medians.where(F.greatest("n_chars", "n_words") >= REFERENCE_DOCUMENTS).collect():
        own = found.setdefault(row["q_lang"], {"lang": row["q_lang"], "group": 0, "chars": None, "words": None})
        chars = [row[f"c{i}"] or 0.0 for i in range(len(CLASSES) + 1)]
        if row["n_chars"] >= REFERENCE_DOCUMENTS and sum(chars):
            own["chars"] = [c / sum(chars) for c in chars]
        if row["n_words"] >= REFERENCE_DOCUMENTS:
            # The word groups that tell this language best are those it uses most.
            own["group"] = max(range(len(languages)), key=lambda n: row[f"w{n}_0"] + row[f"w{n}_1"])
            words = [row[f"w{own['group']}_{g}"] for g in range(2)]
            own["words"] = [*words, max(0.0, 1 - sum(words))]
    return list(found.values())


def _divergence(own: list[Column], reference: list[Column]) -> Column:
    """Jensen-Shannon distance, from 0 (alike) to 1 (nothing in common)."""

    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    terms = []
    for p, q in zip(own, reference):
        middle = (p + q) / 2
        terms.append((part(p, middle) + part(q, middle)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), reduce(lambda a, b: a + b, terms)))


def _repeat_words(docs: DataFrame, window: int = 5) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of words that occurs twice or more in the text."""
    hashes = F.transform("q_words", lambda w: F.xxhash64(w))
    windows = F.when(
        F.size("q_hashes") >= window,
        F.transform(
            F.slice("q_hashes", F.lit(1), F.size("q_hashes") - (window - 1)),
            lambda h, i: F.xxhash64(h, *[F.get("q_hashes", i + k) for k in range(1, window)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    repeats = F.size(F.array_distinct("q_windows")) < F.size("q_windows")
    ordered = F.when(repeats, F.array_sort(F.transform("q_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    found = F.array_sort(
        F.transform(
            F.filter(
                "q_ordered",
                lambda x, i: F.coalesce((i > 0) & (F.get("q_ordered", i - 1)["h"] == x["h"]), F.lit(False))
                | F.coalesce(F.get("q_ordered", i + 1)["h"] == x["h"], F.lit(False)),
            ),
            lambda x: x["i"],
        )
    )
    covered = F.aggregate(
        F.transform("q_places", lambda p, i: F.least(F.lit(window), F.coalesce(F.get("q_places", i + 1) - p, F.lit(window)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return (
        docs.withColumn("q_hashes", hashes)
        .withColumn("q_windows", windows)
        .withColumn("q_ordered", ordered)
        .withColumn("q_places", found)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("q_hashes", "q_windows", "q_ordered", "q_places")
    )


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add counts, distances and verdicts to every row; names starting with ``q_`` are used inside.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``char_distance``, ``word_distance`` and ``kept``.
    Columns of these names in ``docs`` are replaced. ``base_failed`` marks texts of fewer
    than 10 words or with over a fifth of repeated words, null and empty texts among them.
    ``kept`` also asks that the text is near some language's usual histograms, unless its
    own language is not stated or has none. Distances are null for short texts.
    """
    references = language_references(docs, text_col, lang_col)
    told = _repeat_words(_histograms(_with_words(docs.withColumn("q_lang", F.col(lang_col)), text_col)))
    lines = F.filter(F.split("q_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    told = told.withColumn("q_lines", lines).withColumns(
        {
            "n_words": F.size("q_words").cast("long"),
            # All characters but the spaces, the second class taken out.
            "word_chars": (F.get("q_left", F.lit(0)) - F.get("q_left", F.lit(1)) + F.get("q_left", F.lit(2))).cast("long"),
            "n_symbols": (F.get("q_left", F.lit(4)) - F.get("q_left", F.lit(5))).cast("long"),
            "n_dup_lines": (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long"),
        }
    )
    chars = [F.get("q_chars", F.lit(i)) for i in range(len(CLASSES) + 1)]

    def word_distance(r: Column) -> Column:
        shares = [F.get(F.get("q_common", r["group"]), F.lit(g)) for g in range(2)]
        return _divergence([*shares, 1 - shares[0] - shares[1]], [F.get(r["words"], F.lit(g)) for g in range(3)])

    def nearest(kind: str, distance: Callable[[Column], Column]) -> Column:
        known = [r for r in references if r[kind]]
        table = F.array(*[F.struct(F.lit(r["group"]).alias("group"), F.lit(r[kind]).alias(kind)) for r in known])
        return F.array_min(F.transform(table, distance))

    def usual(kind: str, limit: float) -> Column:
        """Near enough, or in a language whose usual text is not known."""
        told_apart = F.coalesce(F.col("q_lang").isin([r["lang"] for r in references if r[kind]]), F.lit(False))
        return ~told_apart | (F.coalesce(f"{kind[:-1]}_distance", F.lit(0.0)) <= limit)

    char_distance = nearest("chars", lambda r: _divergence(chars, [F.get(r["chars"], F.lit(i)) for i in range(len(chars))]))
    told = told.withColumns(
        {
            "char_distance": F.when(F.get("q_left", F.lit(0)) >= MIN_CHARS, char_distance),
            "word_distance": F.when(F.col("n_words") >= MIN_WORDS, nearest("words", word_distance)),
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        }
    )
    told = told.withColumn("kept", ~F.col("base_failed") & usual("chars", MAX_CHAR_DISTANCE) & usual("words", MAX_WORD_DISTANCE))
    # Generated columns keep a later filter on them from computing all steps again per word.
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ADDED]
    return told.select(*kept, F.inline_outer(F.array(F.struct(*ADDED))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(documents(spark, data_dir).select("doc_id", "text", "lang")).drop("text", "lang")
