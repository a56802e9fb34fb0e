"""Corpus operators against brute force, round trips and hand-made rows; all texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm import (
    line_chunks,
    packing,
    pieces,
    quality,
    sentence_spans,
    simhash,
    spot_signatures,
    token_files,
    toxicity,
    url_filter,
)
from starload.llm.corpus import connected_components, overlapping_sets, ranked_sets
from starload.llm.tokenization import tokenizer_file
from starload.session import run_folder

WORDS = "the of and to in river stone garden window market letter bridge summer winter copper silver".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") * rng.randint(0, 2) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, nulls, blanks, repeated rows and one very long text."""
    rng = random.Random(7)
    texts = ["\n".join(sentence(rng, rng.randint(3, 15)) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    texts += [texts[3], texts[3] + " more", texts[5].replace(" ", "  ", 3), None, "", " \n ", "one", "\t two  words\n\n", "é 😀 ß", "x" * 3000]
    texts.append(" ".join(texts[10] for _ in range(60)))
    found = [(i * 3, text) for i, text in enumerate(texts)]
    return found + [found[3], found[63]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def print_of(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, docs, rows):
    got = {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [(i, print_of(t)) for i, t in rows]
    group = {i: i for i, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert got == {(i, p, group[i]) for i, p in prints}
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_dense_groups_are_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 20)
    rng = random.Random(1)
    centre = rng.getrandbits(62)
    points = {centre ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(300)} | {rng.getrandbits(62) for _ in range(300)}
    table = list(enumerate(sorted(points)))
    links = simhash.links(spark.createDataFrame(table, "id long, fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    group = {i: i for i, _ in table}
    changed = True
    while changed:
        changed = False
        for a, x in table:
            for b, y in table:
                if a < b and (x ^ y).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    sizes = collections.Counter(group.values())
    assert got == {i: g for i, g in group.items() if sizes[g] > 1}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (61, 60)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in range(41)} | {60: 60, 61: 60}


def test_token_files_round_trip(spark, docs, rows):
    path = f"{run_folder(spark, 'test')}/ids"
    file = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_ids(docs, path, file)
    plain = Tokenizer.from_file(file)
    start, want = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_ids(spark, path).collect())) == sorted(want)
    assert [r.doc_id for r in token_files.read_token_ids(spark, path, [12]).collect()] == [12]


def test_packing_fills_sequences_without_gaps(spark, docs, rows):
    file = tokenizer_file("word_bpe_49k.json")
    got = packing.pack(packing.token_pieces(docs, file, capacity=256), capacity=256).collect()
    plain, want = Tokenizer.from_file(file), []
    for i, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 256):
            part = ids[at : at + 256]
            want.append((i, at // 256, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= sum(r.length for r in got) / 256 * 1.05 + 1


def test_underfull_sequences_meet_in_later_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 50)
    sizes = [(i, 1 + i * 37 % 60) for i in range(200)]
    got = packing.pack(spark.createDataFrame(sizes, "name long, length long"), capacity=100, spare=0)
    filled = [r[1] for r in got.groupBy("sequence_id").sum("length").collect()]
    assert got.count() == 200 and max(filled) <= 100 and len(filled) <= sum(n for _, n in sizes) / 100 * 1.1 + 1


def test_rounds_go_on_until_one_task_has_seen_the_rest(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 51)
    # Two fit in a sequence, which is then far from full; most tasks have one left over.
    sizes = [(i, 36 + i % 3) for i in range(400)]
    got = packing.pack(spark.createDataFrame(sizes, "name long, length long"), capacity=100, spare=0)
    filled = [r[1] for r in got.groupBy("sequence_id").sum("length").collect()]
    assert got.count() == 400 and max(filled) <= 100 and len(filled) == 200


def test_pieces_equal_the_library_and_decode(spark, docs, rows):
    model = tokenizer_file("piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    got = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    want = collections.Counter((i, tuple(plain.encode(t or "")), t or "") for i, t in rows)
    assert collections.Counter((r.doc_id, tuple(r.ids), r.text) for r in got) == want


def test_quality_counts_equal_brute_force(spark, docs, rows):
    def count(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


    got = quality.judge(docs.withColumns({"lang": F.lit("en"), "n_words": F.lit("clash")})).where("n_words >= 0").collect()
    told = collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert told == collections.Counter((i, *count(t)) for i, t in rows)
    assert quality.judge(empty(spark)).count() == 0


def test_quality_keeps_clean_text_of_rare_languages(spark):
    rng = random.Random(6)

    def prose(common: list[str], share: float = 0.24) -> str:
        return " ".join(rng.choice(common) if rng.random() < share else "".join(rng.choices("abdeilmnorstu", k=6)) for _ in range(300))

    english, german = ([w for g in quality.COMMON_WORDS[lang] for w in g[:4]] for lang in ("en", "de"))
    made = [(i, prose(english), "en") for i in range(150)]
    # One clean and one odd text of a rare language, and texts of languages without common words here.
    made += [(200, prose(german), "de"), (201, prose(german, 0), "de"), (202, prose(["il", "che"]), "it"), (203, prose(["il", "che"]), None)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(made, "doc_id long, text string, lang string")).collect()}
    assert kept[200] and not kept[201] and kept[202] and kept[203] and sum(kept[i] for i in range(150)) > 140


def test_repeated_passages_go_and_first_ones_stay(spark):
    rng = random.Random(3)
    passage = " ".join(sentence(rng, 12) for _ in range(6))
    own = [sentence(rng, 9) for _ in range(8)]
    made = [(5, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}"), (9, own[4]), (9, own[4]), (11, None), (12, "")]
    got = sentence_spans.remove_repeated_spans(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted(
        [(5, f"{own[0]} {own[1]}"), (2, made[1][1]), (9, own[4]), (9, own[4]), (11, ""), (12, "")]
    )


def test_repeated_passages_of_short_sentences_go(spark):
    rng = random.Random(9)
    passage = " ".join(sentence(rng, words) for words in (3, 2, 4, 3, 2, 12, 1, 2, 9, 4, 2))
    own = [sentence(rng, 9) for _ in range(4)]
    made = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}")]
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got == {1: made[0][1], 2: f"{own[2]} {own[3]}"}


def test_repeated_line_chunks_go_wherever_they_stand(spark):
    rng = random.Random(4)
    block = [sentence(rng, 6) for _ in range(30)]
    own = [sentence(rng, 7) for _ in range(4)]
    made = [(1, "\n".join([own[0], *block, own[1]])), (2, "\n".join([own[2], own[3], *block])), (3, "\n\n\n\n"), (4, "\n\n\n\n"), (5, None)]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got[1].text == made[0][1] and got[3].text == got[4].text == "\n\n\n\n" and got[5].text is None
    left = got[2].text.split("\n")
    assert own[2] in left and own[3] in left and len(left) < 15


def test_short_repeated_blocks_go_whole(spark):
    rng = random.Random(8)
    made, want = [], {}
    for n in range(40):
        block, own = [sentence(rng, 6) for _ in range(2 + n % 4)], [sentence(rng, 7) for _ in range(6)]
        made += [(n, "\n".join([*own[:2], *block, "", own[2]])), (100 + n, "\n".join([own[3], "", *block, *own[4:]]))]
        want |= {n: (made[-2][1], 0), 100 + n: ("\n".join([own[3], "", *own[4:]]), 1)}
    # One line alone is no block, with blank lines around it or without.
    made += [(200, f"{own[0]}\n\nlast"), (201, f"\n{own[0]}\n\nend")]
    want |= {i: (text, 0) for i, text in made[-2:]}
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_chunks) for r in got} == want


def test_lines_that_code_shares_stay(spark):
    # Made-up functions; only their closing lines are the same.
    python = ["def area(a):\n    b = a * a\n    if b:\n        return b\n    return None\n", "def load(x):\n    print(x)\n    if x:\n        return b\n    return None\n"]
    c = ["int f() {\n  for (;;) {\n    a();\n    }\n  }\n}\n", "int g() {\n  while (1) {\n    b();\n    }\n  }\n}\n"]
    made = [(i, text, 7) for i, text in enumerate(python + c)]
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(made, "doc_id long, text string, n_removed_chunks int"))
    assert got.columns == ["doc_id", "text", "n_removed_chunks"]
    assert sorted(map(tuple, got.collect())) == [(i, text, 0) for i, text, _ in made]


def test_line_blocks_equal_a_plain_search(spark):
    rng = random.Random(12)
    pool = [" ".join(rng.choices(WORDS, k=k % 7 + 1)) for k in range(30)]
    made = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 25)))) for i in range(60)]
    seen, want = set(), {}
    for i, text in made:
        lines, gone = text.split("\n"), set()
        repeated = []
        for k, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen:
                repeated.append(k)
            seen.add(pair)
        while repeated:
            end = next(n for n, k in enumerate([*repeated, -9]) if k != repeated[0] + n)
            block = range(repeated[0], repeated[end - 1] + 2)
            if sum(len(lines[k].split()) for k in block) >= 12:
                gone |= set(block)
            repeated = repeated[end:]
        want[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want and any(want[i] != text for i, text in made)


def test_passages_go_whatever_stands_around_them(spark):
    rng = random.Random(10)
    short = [sentence(rng, words) for words in (3, 2, 4, 3, 2, 4)]
    chinese = "".join("".join(rng.choices("河石花园窗市信桥夏冬铜银", k=14)) + "。" for _ in range(6))
    own = [sentence(rng, 9) for _ in range(8)]
    made = [
        (1, f"{own[0]} {' '.join(short)} {own[1]}"), (2, f"{own[2]} {' '.join(short)}"), (3, f"{own[3]}\n" + "\n".join(short)),
        (4, f"{own[4]} {chinese}{own[5]}"), (5, f"{own[6]} {chinese}{own[7]}"),
    ]
    table = spark.createDataFrame([(*row, 3) for row in made], "doc_id long, text string, n_removed_sentences int")
    got = sentence_spans.remove_repeated_spans(table)
    assert got.columns == ["doc_id", "text", "n_removed_sentences"]
    assert {r.doc_id: r.text.strip() for r in got.collect()} == {
        1: made[0][1], 2: own[2], 3: own[3], 4: made[3][1], 5: f"{own[6]} {own[7]}"
    }
    # Without any marks the inside of the passage goes; its edges are cut by what is around.
    plain = lambda words: " ".join(sentence(rng, 9).lower().rstrip(".") for _ in range(words // 9))
    passage, around = plain(180), [plain(90) for _ in range(4)]
    made = [(1, f"{around[0]} {passage} {around[1]}"), (2, f"{around[2]} {passage} {around[3]}")]
    left = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert left[1] == made[0][1] and len(left[2].split()) < 180 + 45
    assert left[2].startswith(around[2]) and left[2].endswith(around[3])


def test_dedup_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_chunks.remove_repeated_chunks(empty).collect() == sentence_spans.remove_repeated_spans(empty).collect() == []


def test_urls(spark):
    urls = {
        "HTTP://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://telecom/de/1": ("telecom", "/de/1", None, "allow"),
        "http://casino-win.example.net/en/3": ("casino-win.example.net", "/en/3", None, "block"),
        "http://y.org": ("y.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
    }
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in [*urls, None]], "url string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls | {None: ("", "", None, "allow")}


def test_url_model_knows_unseen_names(spark):
    # Made-up names, none of them in the training table.
    bad = (
        "casino-win free-bets ads-track cheap-pills spam-farm adult-x royal-casino mega-jackpots luckyslots sportbets-live pokerstars-bonus "
        "online-roulette-777 lottowinners buycheapmeds canadian-pharmacy-pills seo-link-farm buy-followers spamblaster pornvideos nudecams "
        "hot-escorts adserver7 clicktracker popads bannerads cryptodoubler replica-rolex crack-keygen hookup-tonight bingo-palace fakewatches"
    ).split()
    good = (
        "eveningstandard bread-and-butter traveldiary bookreviews free-recipes best-hikes cheap-flights winchester adult-education "
        "track-cycling betty-crafts sextant-navigation poke-bowl-kitchen slotcar-racing cashew-recipes windows-tips lothian-council "
        "castle-tours cathedral-music dataset-hub"
    ).split()
    assert not any(f"/{name}." in url or f".{name}." in url for name in bad + good for url, _ in url_filter.EXAMPLES)
    urls = spark.createDataFrame([(f"https://{name}.example.com/en/77", name in bad) for name in bad + good], "url string, bad boolean")
    blocked = collections.Counter(r.bad for r in url_filter.judge_urls(urls, rules={"none/": "allow"}).where("verdict = 'block'").collect())
    assert blocked[True] >= 0.8 * len(bad) and blocked[False] <= 0.15 * len(good), blocked


def test_toxic_texts_score_higher(spark):
    rng = random.Random(5)
    made = [(i, " ".join([sentence(rng, 40), *(["You zorgle" + rng.choice("abcdef")] if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(made[:200], "doc_id long, text string, label int")
    lexicon = toxicity.fit_lexicon(table.drop("label"), table.drop("text"))
    test = [*made[200:], (900, None, 0), (901, "", 0), (902, "what an 1di0t, ididot and idіot", 1), (903, "a clown fish and a clown fish", 0)]
    got = toxicity.score(spark.createDataFrame(test, "doc_id long, text string, label int"), lexicon).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in got), [r for r in got if (r.score >= 0.5) != bool(r.label)]


def test_exceptions_hide_only_what_they_cover():
    lexicon = toxicity.Lexicon({"trash": 2.0, "clown": 1.0, "can": 0.5})
    automaton = lexicon.automaton()
    rng = random.Random(8)
    for _ in range(200):
        text = " ".join(rng.choices(["trash", "can", "canned", "clown", "fish", "bin", "clownfish"], k=12))
        padded = toxicity.fold(text)
        starts: dict[int, float] = {}
        for term, weight in lexicon.weights.items():
            for m in re.finditer(f"(?= {term})", padded):
                whole = set(range(m.start(), m.start() + len(term) + 1))
                if not any(whole <= set(range(e.start(), e.start() + len(p) + 1)) for p in lexicon.exceptions for e in re.finditer(f"(?= {p})", padded)):
                    starts[m.start()] = max(starts.get(m.start(), 0), weight)
        assert toxicity.strength(automaton, text) == pytest.approx(sum(starts.values()) / np.log(np.e + padded.count(" ") / 100))
    started = time.monotonic()
    toxicity.strength(automaton, "trash can clown fish " * 50000)
    assert time.monotonic() - started < 10


def test_toxicity_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, t_text string")
    lexicon = toxicity.fit_lexicon(empty, spark.createDataFrame([(1, 1)], "doc_id long, label int"))
    assert lexicon.weights == {term: 3.0 for term in toxicity.TERMS}
    assert toxicity.score(empty, lexicon).columns == ["doc_id", "t_text", "score"]
    assert toxicity.score(empty, lexicon).collect() == []
    clash = spark.createDataFrame([(1, "you idiot", "kept")], "doc_id long, text string, t_text string")
    assert [(r.doc_id, r.t_text) for r in toxicity.score(clash, lexicon).collect()] == [(1, "kept")]


def test_neighbours_and_signatures(spark, rows, monkeypatch):
    monkeypatch.setattr(spot_signatures, "BUCKET_DOCUMENTS", 7)

    known = sorted({i: t or "" for i, t in rows}.items())
    frame = spark.createDataFrame(known, "doc_id long, text string").repartition(4)
    step = [lambda d, w: d.withColumn("next", F.lead("text").over(w))]
    got = {r.doc_id: r.next for r in spot_signatures.with_next(frame, "doc_id", step).collect()}
    assert got == {i: known[(n + 1) % len(known)][1] for n, (i, _) in enumerate(known)}
    signed = {r.doc_id: r.s for r in spot_signatures.with_signatures(frame, "text", "s").collect()}
    assert set(signed[3 * 3]) == set(signed[60 * 3]) and not signed[64 * 3] and signed[66 * 3]


def test_edited_and_next_texts_are_compared(spark, tmp_path):
    rng = random.Random(8)
    base = " ".join(sentence(rng, 12) for _ in range(9))
    texts = [base, base + " and the quiet harbour keeps boats", None, "", base, "one", *[" ".join(sentence(rng, 12) for _ in range(n)) for n in range(1, 9)]]
    docs = spark.createDataFrame([(100 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in spot_signatures.edit_resistance(spark, str(tmp_path)).collect()}
    texts = [t or "" for t in texts]
    edited = []
    for n, text in enumerate(texts):
        half = len(text) // 2
        edited.append(text[: len(text) - half] + texts[(n + 1) % len(texts)][:half])
    signed = spark.createDataFrame(list(enumerate(texts + edited)), "id long, text string")
    own = {r.id: set(r.s) for r in spot_signatures.with_signatures(signed, "text", "s").collect()}

    def like(a, b):
        return len(own[a] & own[b]) / len(own[a] | own[b]) if own[a] | own[b] else 1.0

    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        r, following = got[100 * n], (n + 1) % len(texts)
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited[n].encode()).hexdigest())
        assert (r.near_edited, r.near_next) == pytest.approx((like(n, len(texts) + n), like(n, following)))
        others = {frozenset(own[i]) for i in range(len(texts)) if own[i] != own[n] and own[n] and like(n, i) >= 0.8}
        assert r.n_near_sets == len(others)
    assert got[0].fingerprint == got[400].fingerprint and got[0].n_near_sets == 1
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert spot_signatures.edit_resistance(spark, f"{tmp_path}/none").collect() == []


def test_near_signature_sets_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = " ".join(sentence(rng, 12) for _ in range(8)).split()
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("own", F.lit("clash"))
    asked = docs.where("doc_id % 3 = 0").select("doc_id")
    members, pairs = spot_signatures.near_sets(docs, asked)
    member = {r.doc_id: r.set_id for r in members.collect()}
    signed = spot_signatures.with_signatures(docs.drop("own"), "text", "own").collect()
    own = {member[r.doc_id]: set(r.own) for r in signed}
    assert len(member) == len(texts) and all(own[member[r.doc_id]] == set(r.own) for r in signed)
    want = {
        (a, b): len(own[a] & own[b]) / len(own[a] | own[b])
        for a in {member[i] for i in range(0, len(texts), 3)}
        for b in own
        if a != b and own[a] and len(own[a] & own[b]) >= 0.8 * len(own[a] | own[b])
    }
    assert len(want) > 20
    assert {(r.set_id, r.near_id): r.likeness for r in pairs.collect()} == pytest.approx(want)
    empty, none = spot_signatures.near_sets(docs.limit(0), asked)
    assert empty.count() == none.count() == 0


def test_overlapping_sets_lose_no_pair_and_skip_near_misses(spark):
    rng = random.Random(3)
    base = list(range(100))
    sets = [set(rng.sample(range(40), rng.randint(1, 12))) for _ in range(150)]
    # Copies of one set, some with so many members of their own that they are like few others.
    for n in range(150):
        own = rng.choice((1, 2, 4, 14, 16))
        sets.append(set(rng.sample(base, 100 - own)) | {1000 * (n + 1) + k for k in range(own)})
    members = [(n, len(s), m) for n, s in enumerate(sets) for m in s]
    ranked = ranked_sets(spark.createDataFrame(members, "node long, size long, member long"))
    ranked = ranked.withColumn("group", F.col("node"))
    found = {tuple(r) for r in overlapping_sets(ranked, ranked, 0.8).collect()}
    like = {
        (a, b)
        for a, s in enumerate(sets)
        for b, t in enumerate(sets)
        if a != b and 100 * len(s & t) >= 80 * len(s | t)
    }
    assert len(like) > 1000 and like <= found
    far = {n for n, s in enumerate(sets) if n >= 150 and len(s & set(base)) <= 86}
    assert not [(a, b) for a, b in found if a in far and b in far]
