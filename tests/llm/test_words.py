"""Languages, phrases and word search against plain versions, over small rows made up for the test."""

import heapq
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradepost.llm import languages, phrases, search

SCHEMA = "doc_id long, text string, lang string, score int, rank string, key int, item int"


def rows_of(spark, rows):
    """Documents with columns whose names also occur in results."""
    return spark.createDataFrame([(d, t, l, 1, "x", 2, 3) for d, t, l in rows], SCHEMA)


def text_like(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)) + "."


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": ["the", "ing", "on", "sh"], "bb": ["ß", "sch", "ein", "ung"], "cc": ["の", "日", "本", "は"]}
    rows = [(i, text_like(rng, kinds[k], rng.choice([2, 5, 80])), k) for i, k in enumerate(rng.choices(list(kinds), k=600))]
    known = rows_of(spark, [*rows[:450], (None, None, "aa"), (5, "the shing", None)])
    odd = [(900, None, None), (901, "", None), (902, " 12 ½ — !?", None), (903, "the " * 400_000, "bb"), (None, "schein", None), rows[0], rows[0]]
    found = languages.predict(rows_of(spark, rows[450:] + odd), languages.learn(known)).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 150 + len(odd) and all(0 <= r.score <= 1 for r in found)
    assert sum(by_id[d].lang_pred == k for d, _, k in rows[450:]) >= 148
    assert [by_id[d].lang_pred for d in (900, 901, 902, 903, None)] == ["und", "und", "und", "aa", "bb"]
    nothing = languages.learn(rows_of(spark, []))
    assert {(r.lang_pred, r.score) for r in languages.predict(rows_of(spark, rows[:3]), nothing).collect()} == {("und", 0.0)}
    assert languages.predict(rows_of(spark, []), nothing).count() == 0


def test_filters_know_how_many_strange_grams_they_let_through():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 32, 5_000).astype(np.uint64)
    language = np.arange(5_000) % 100  # more languages than one mask holds
    filters = languages.Filters.build([f"l{i:02d}" for i in range(100)], grams, language)
    masks = filters.languages_of(grams)
    assert all(masks[i, k // 64] >> np.uint64(k % 64) & np.uint64(1) for i, k in enumerate(language))
    strange = filters.languages_of(rng.integers(1 << 33, 1 << 40, 20_000).astype(np.uint64))
    passed = np.array([(strange[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean() for k in range(100)])
    assert np.abs(passed - filters.slips).max() < 0.01 and passed.mean() < 0.03


def plain_phrases(rows, top, least):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = [w for w in re.split("[ \t]+", piece) if w]
            words[lang or "und"] += len(found)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        hidden = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if c[p[i:i + k]] <= a}
        ranked = []
        for p, a in often.items():
            if p not in hidden:
                score, k = min((1000 * a * words[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(8)
    words = ["ab", "Cd", "é", "fg", "x\u001cy", "zz", "İ", "9"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.choice([0, 1, 3, 30, 300]))), rng.choice(["p", "q", None]))
            for i in range(80)]
    return [*rows, rows[9], rows[9], (500, None, "p"), (501, "", "q"), (502, " \t.\r", None), (503, "ab " * 30_000, "q"), (504, rows[20][1], "p"), (None, "ab Cd ab", "p")]


def test_phrases_equal_plain_counts(spark, prose):
    docs = rows_of(spark, prose).repartition(5)
    for top, least in ((2_000, 20), (7, 3)):
        got = sorted(tuple(r) for r in phrases.collocations(docs, top=top, least=least).collect())
        assert got == plain_phrases(prose, top, least) and got
    assert phrases.collocations(rows_of(spark, [])).count() == 0


def test_chunks_cover_every_run_once(prose):
    texts = [(t or "").encode() for _, t, _ in prose]
    runs = Counter()
    for chunk, tail in phrases.chunks(texts):
        words = chunk.split()
        runs.update(tuple(words[i:i + 5]) for i in range(len(words) - tail) if i + 5 <= len(words))
    plain = Counter()
    for t in texts:
        words = t.lower().translate(phrases._BREAKS).split()
        plain.update(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    assert runs == plain


def test_search_ranks_like_scoring_every_document(spark, prose):
    docs = [*prose, *[(600 + i, "ab cd tie", None) for i in range(30)], (700, "x" * 50_000 + " rare", None)]
    items = [(1, "ab CD é"), (2, "tie tie zz"), (3, "nowhere"), (4, None), (5, "rare! 9 _ fg"), (5, "rare! 9 _ fg"), (None, "é")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    counts = [(d, Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))) for d, t, _ in docs]
    counts = [(d, c) for d, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    want = []
    for item, text in set(items):
        terms = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").replace("CD", "cd"))
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in terms}
        scored = []
        for d, c in counts:
            m = 75 + 25 * c.total() * n // total
            score = sum(weights[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms)
            if score:
                scored.append((-score, math.inf if d is None else d))
        want += [(item, i, None if d == math.inf else d, -s) for i, (s, d) in enumerate(heapq.nsmallest(20, scored), 1)]
    frame = rows_of(spark, docs).repartition(4)
    got = [tuple(r) for r in search.search(frame, queries).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert search.search(rows_of(spark, []), queries).count() == 0
    assert search.search(frame, queries.filter(F.lit(False))).count() == 0
