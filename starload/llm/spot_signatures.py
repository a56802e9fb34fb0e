"""Document fingerprints from spot signatures: chains of content words behind common words.

Common words stand in running text and hardly in menus or lists, so chains that
start at them describe what a text says. All steps are built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.corpus import documents, overlapping_sets, ranked_sets
from starload.llm.quality import COMMON_WORDS, SPACE
from starload.session import join_small, run_folder, write_and_read

CHAIN_WORDS = 3
# One word in this many is an anchor by its hash, for texts without common words.
HASHED_ANCHORS = 16
# Documents that one window of neighbours holds.
BUCKET_DOCUMENTS = 4000
# Documents with an id divisible by this are searched for among all documents.
ASKED_IDS = 100


def with_signatures(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the set ``name`` of a text's signatures as hashes; null and blank texts have none.

    A signature is an anchor word and the next content words behind it. A text with
    words but no anchor has one signature, made of all its words.
    """
    common = sorted({w for groups in COMMON_WORDS.values() for g in groups for w in g})
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), SPACE), "")

    told = docs.withColumn(
        "g_words",
        F.transform(
            words,
            lambda w: F.struct(
                F.xxhash64(w).alias("h"), (w.isin(common) | (F.pmod(F.xxhash64(w), F.lit(HASHED_ANCHORS)) == 0)).alias("anchor")
            ),
        ),
    )
    told = told.withColumns(
        {
            "g_anchors": F.filter(
                F.transform("g_words", lambda w, i: F.struct(w["h"].alias("h"), w["anchor"].alias("anchor"), i.alias("i"))),
                lambda w: w["anchor"],
            ),
            "g_content": F.transform(F.filter("g_words", lambda w: ~w["anchor"]), lambda w: w["h"]),
        }
    )
    # The k-th anchor has as many content words before it as its place less k.
    chains = F.transform(
        "g_anchors", lambda a, k: F.xxhash64(a["h"], *[F.get("g_content", a["i"] - k + n) for n in range(CHAIN_WORDS)])
    )
    whole = F.when(F.size("g_words") > 0, F.array(F.xxhash64("g_content"))).otherwise(F.array().cast("array<bigint>"))
    return told.withColumn(name, F.when(F.size("g_anchors") > 0, F.array_distinct(chains)).otherwise(whole)).drop(
        "g_words", "g_anchors", "g_content"
    )


def fingerprint(signatures: Column) -> Column:
    """A short text that stands for a set of signatures: its size and a hash of its sorted members."""
    return F.concat_ws("-", F.size(signatures), F.lpad(F.lower(F.hex(F.xxhash64(F.array_sort(signatures)))), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures, 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def near_sets(
    docs: DataFrame, asked: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find all documents whose signatures are like those of the documents in ``asked``.

    ``asked`` has the ids to search for in its column ``id_col``. Returns the members
    ``(id_col, set_id)``, one row per row of ``docs``, and the pairs ``(set_id, near_id,
    likeness)`` of different sets with a Jaccard similarity of at least ``least``, where
    a document of ``set_id`` was asked for. Documents with equal signatures share a set
    and are compared once. Texts without words share one set that is like no other.
    """
    folder = run_folder(docs.sparkSession, "spot-signatures")
    told = with_signatures(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "own")
    told = write_and_read(told.select("id", set_id("own").alias("set_id"), "own"), f"{folder}/members")
    wanted = told.join(asked.select(F.col(id_col).alias("id")), "id", "left_semi")
    return told.select(F.col("id").alias(id_col), "set_id"), like_sets(told, wanted, least)


def set_id(signatures: str) -> Column:
    """One number for a set of signatures, whatever their order."""
    return F.xxhash64(F.array_sort(signatures))


def like_sets(told: DataFrame, wanted: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``(set_id, near_id, likeness)`` of the sets in ``wanted`` and all different ones in ``told`` like them.

    Both have columns ``set_id`` and ``own`` (the signatures), with any number of rows per
    set; ``wanted`` holds rows of ``told``.

    A pair is compared if it shares one of the rarest signatures of both sets, of which so many
    are taken as like sets cannot lack all. Only signatures of wanted sets are gathered, and
    repeats of a set once.
    """
    folder = run_folder(told.sparkSession, "like-sets")
    member = F.explode("own").alias("member")
    wanted = write_and_read(wanted.groupBy("set_id").agg(F.first("own").alias("own")), f"{folder}/wanted")
    shared = told.select(F.col("set_id").alias("node"), F.size("own").alias("size"), member)
    shared = write_and_read(join_small(shared, wanted.select(member).distinct(), "member").distinct(), f"{folder}/shared")
    sets = write_and_read(ranked_sets(shared).withColumn("group", F.col("node")), f"{folder}/sets")
    asked = sets.join(wanted.select(F.col("set_id").alias("node")), "node", "left_semi")

    both = F.size(F.array_intersect("own", "near"))
    return (
        overlapping_sets(asked, sets, least)
        .toDF("set_id", "near_id")
        .join(asked.select(F.col("node").alias("set_id"), F.col("size").alias("own_size"), F.col("ranked").alias("own")), "set_id")
        .join(sets.select(F.col("node").alias("near_id"), "size", F.col("ranked").alias("near")), "near_id")
        .select("set_id", "near_id", (both / (F.col("own_size") + F.col("size") - both)).alias("likeness"))
        .where(F.col("likeness") >= least)
    )


def _bucket(key: Column, starts: list[int]) -> Column:
    """Index of the last start that is not above ``key``, by binary search; 0 for a null key."""
    table = F.array(*[F.lit(s).cast("long") for s in starts])

    def half(state: Column, _: Column) -> Column:
        middle = F.ceil((state["lo"] + state["hi"]) / 2).cast("int")
        right = F.coalesce(F.get(table, middle) <= key, F.lit(False))
        return F.struct(
            F.when(right, middle).otherwise(state["lo"]).alias("lo"),
            F.when(right, state["hi"]).otherwise(F.greatest(middle - 1, state["lo"])).alias("hi"),
        )

    first = F.struct(F.lit(0).alias("lo"), F.lit(len(starts) - 1).alias("hi"))
    steps = max(1, math.ceil(math.log2(len(starts))) + 1)
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first, half)["lo"]


def with_next(docs: DataFrame, id_col: str, build: list) -> DataFrame:
    """Apply ``build`` steps to documents dealt into buckets of neighbouring ids.

    Each step takes the frame and the window in which ``lead`` sees the next document.
    The first document of a bucket is also a guest at the end of the bucket before,
    and the very first one a guest behind the last, so text is shuffled once.
    """
    count = docs.count()
    buckets = max(1, min(100_000, count // BUCKET_DOCUMENTS))
    ranks = [i / buckets for i in range(buckets)]
    told = docs.agg(F.percentile_approx(id_col, ranks, 20 * buckets + 1000).alias("cuts"), F.min(id_col).alias("low")).first()
    if told["low"] is None:
        starts = [0]
    else:
        cuts = sorted({told["low"], *told["cuts"]})
        # Start every bucket at an id that exists.
        firsts = docs.groupBy(_bucket(F.col(id_col), cuts).alias("b")).agg(F.min(id_col).alias("low")).collect()
        starts = sorted(r["low"] for r in firsts if r["low"] is not None)
    own = _bucket(F.col(id_col), starts)

    def seat(bucket: Column, guest: bool, wraps: bool) -> Column:
        return F.struct(bucket.cast("int").alias("n_bucket"), F.lit(guest).alias("n_guest"), F.lit(wraps).alias("n_wraps"))

    seats = F.array(
        seat(F.col("n_own"), False, False),
        F.when((F.col("n_own") > 0) & F.col("n_first"), seat(F.col("n_own") - 1, True, False)),
        F.when((F.col("n_own") == 0) & (F.col("n_first") | F.col(id_col).isNull()), seat(F.lit(len(starts) - 1), True, True)),
    )
    table = F.array(*[F.lit(s).cast("long") for s in starts])
    dealt = (
        docs.withColumn("n_own", own)
        .withColumn("n_first", F.coalesce(F.get(table, F.col("n_own")) == F.col(id_col), F.lit(False)))
        .withColumn("n_seat", F.explode(F.array_compact(seats)))
        .select(*docs.columns, "n_seat.*")
    )
    window = Window.partitionBy("n_bucket").orderBy("n_wraps", id_col, "text")
    for step in build:
        dealt = step(dealt, window)
    return dealt.where("not n_guest").drop("n_bucket", "n_guest", "n_wraps")


def edit_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay when half a text is replaced.

    The edited text keeps the first half and goes on with the start of the next document
    (ascending id; the first follows the last). ``near_edited`` compares it with the
    original, ``near_next`` compares the document with the next one.

    All documents are then searched for those like one whose id ends in 00: ``n_near_sets`` is
    the number of different sets of signatures with a similarity of 0.8 or more to the
    document's, null where no document with the same signatures was asked for.

    A null text counts as empty. Empty and blank texts have no signatures; two of them are
    alike, and near no other. A single document is its own next one; no documents give no rows.
    """

    def edited(docs: DataFrame, window) -> DataFrame:
        docs = docs.withColumn("next_text", F.lead("text").over(window))
        half = F.floor(F.length("text") / 2).cast("int")
        text = F.concat(
            F.substring(F.col("text"), F.lit(1), F.length("text") - half),
            F.substring(F.coalesce("next_text", "text"), F.lit(1), half),
        )
        docs = docs.withColumn("edited", text).drop("next_text")
        docs = with_signatures(with_signatures(docs, "text", "own"), "edited", "changed")
        return docs.withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)})

    def following(docs: DataFrame, window) -> DataFrame:
        return docs.withColumn("next", F.coalesce(F.lead("own").over(window), "own"))

    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    told = with_next(docs, "doc_id", [edited, following]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.size("own").alias("n_signatures"),
        set_id("own").alias("set_id"),
        "own",
    )
    told = write_and_read(told, run_folder(spark, "signed"))
    wanted = told.where(F.col("doc_id") % ASKED_IDS == 0)
    near = like_sets(told, wanted).groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
    near = wanted.select("set_id").distinct().join(near, "set_id", "left").select("set_id", F.coalesce("n", F.lit(0)).alias("n_near_sets"))
    return join_small(told.drop("own"), near, "set_id", "left").drop("set_id")
