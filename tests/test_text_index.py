"""Listing search through the word index, over small tables made up for the test."""

import re
import unicodedata

import pytest

from tradepost.plans import text_index

TEXTS = [
    (1, "Red bicycle", "Great café bike"), (2, "Blue bicycle", None), (3, "Red lamp", "bicycle lamp holder"),
    (4, "Old lamp", "holder of second-hand candles"), (5, "Élan vital_2", "café CAFÉ caf"), (6, "", "!?"),
    (7, "Ψυχή ΟΔΟΣ", "<b>lamp</b> lamp lamp holder"), (8, "Red lamp", "sold to nobody"), (9, "Second hand red", "hand-second"),
]


@pytest.fixture(scope="module")
def market(spark):
    """Listing 8 is not active; listing 1 is stored twice."""
    listings = spark.createDataFrame(
        [(i, t, d, "sold" if i == 8 else "active", 1, 5) for i, t, d in [*TEXTS, TEXTS[0]]],
        "id long, title string, description string, status string, category_id long, seller_id long")
    categories = spark.createDataFrame([(1, "Tools", "tools")], "id long, name string, slug string")
    members = spark.createDataFrame([(5, "active")], "id long, status string")
    shops = spark.createDataFrame([(1, 5, "Shop", "verified", 1.0, 1, 1)],
                                  "id long, user_id long, shop_name string, verification_status string, rating_avg double, rating_count int, total_sales int")
    return listings, categories, members, shops


def plain_words(value):
    folded = "".join(c for c in unicodedata.normalize("NFD", (value or "").lower()) if not unicodedata.combining(c))
    return re.findall(r"[^\W_]+", folded.replace("ς", "σ"))


def test_index_has_every_word_at_its_place(spark, market):
    got = {(r.word, r.listing_id, r.field): r.positions for r in text_index.search_index(market[0]).collect()}
    want = {}
    for i, title, description in TEXTS:
        for field, value in (("title", title), ("description", description)):
            for at, word in enumerate(plain_words(value), 1):
                want.setdefault((word, i, field), []).append(at)
    assert got == want
    assert text_index.search_index(market[0].limit(0)).count() == 0


@pytest.mark.parametrize("query,ids", [
    ("+red -lamp", {1, 9}), ("CAFE", {1, 5}), ("caf", {1, 5}), ('"caf"', {5}), ('"lamp holder"', {3, 7}), ("bicy", {1, 2, 3}),
    ("+blue bic", {2}), ("+red +bic", {1, 3}), ("second-ha", {4, 9}), ("-second-ha red", {1, 3, 9}), ('"second ha"', set()),
    ("hand-second", {9}), ("οδος", {7}), ("ψυχη !!", {7}), ("-lamp", set()), ("", set()), ("+ - !", set()), ('"lamp lamp"', {7}), ('"lamp lamp lamp"', set()),
    ('blue "lamp hol', {2}), ("vital", {5}), ("b lamp", {3, 4, 7}),
])
def test_search(spark, market, query, ids):
    found = text_index.listing_search(text_index.search_index(market[0].dropDuplicates(["id"])), market[0].dropDuplicates(["id"]), *market[1:], query)
    assert {r.id for r in found.collect()} == ids


def test_a_stored_index_answers_alike_and_is_read_in_part(spark, small_root):
    stored = text_index.listing_search_index_job(spark, small_root)
    folder = stored.inputFiles()[0].rsplit("/", 1)[0]
    for query in ("vintage", "+vintage -lea"):
        found = text_index.listing_search_job(spark, small_root, query, index=folder)
        assert sorted(found.collect()) == sorted(text_index.listing_search_job(spark, small_root, query).collect())
    lookup = stored.filter(stored.word.startswith("vin"))
    assert "StringStartsWith(word,vin)" in lookup._jdf.queryExecution().toString()
    ends = [(min(words), max(words)) for words in
            (sorted(r.word for r in spark.read.parquet(f).select("word").collect()) for f in sorted(stored.inputFiles())) if words]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
