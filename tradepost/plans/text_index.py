"""Full-text search over listings through an index of word positions.

The index has one row per word, listing and field, sorted by word: a word or a
prefix then lies in few files and few pages of them, and no text is read to
answer a query.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions import text
from tradepost.plans.common import browsable
from tradepost.session import Stored
from tradepost.sources.tables import tables

FIELDS = ("title", "description")

# An item ends at a blank outside double quotes; a quote left open runs to the end.
_ITEM = re.compile(r'(?:"[^"]*(?:"|$)|[^\s"])+')


def search_index(listings: DataFrame) -> DataFrame:
    """(word, listing_id, field, positions): where each word stands among the words of a field, counted from 1.

    Rows that repeat a listing add nothing; a null text has no words.
    """
    fields = F.array(*[F.struct(F.lit(name).alias("field"), text.words(F.col(name)).alias("words")) for name in FIELDS])
    words = listings.select(F.col("id").alias("listing_id"), F.inline(fields)).select("listing_id", "field", F.posexplode("words").alias("before", "word"))
    return words.groupBy("word", "listing_id", "field").agg(F.sort_array(F.collect_set(F.col("before") + 1)).alias("positions"))


def by_word(index: DataFrame) -> DataFrame:
    """The index in the order in which it is stored; a word of many listings spreads over several files."""
    return index.repartitionByRange("word", "listing_id").sortWithinPartitions("word", "listing_id", "field")


def listing_search_index_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored index of all listings, in every status."""
    return Stored(spark, "listing-words").keep(by_word(search_index(tables(spark, root).listings)), "index")


LISTING_SEARCH_INDEX_SQL = r"""
WITH texts AS (SELECT id, 'title' AS field, title AS t FROM listings
               UNION ALL SELECT id, 'description', description FROM listings),
split AS (SELECT id, field, regexp_extract_all(strip_accents(lower(t)), '[\p{L}\p{N}]+') AS ws FROM texts),
placed AS (SELECT id, field, unnest(ws) AS word, generate_subscripts(ws, 1) AS place FROM split)
SELECT word, id AS listing_id, field, list(DISTINCT place ORDER BY place) AS positions FROM placed GROUP BY ALL
"""


@dataclass(frozen=True)
class Item:
    """Words that must follow one another in one field; with ``prefix``, the last one may go on."""

    sign: str
    words: tuple[str, ...]
    prefix: bool = False


def parse_search(query: str) -> list[Item]:
    """The items of a search text: +required, -excluded or optional words and "phrases".

    The last item, unless quoted, matches by prefix. Items without letters or digits are ignored.
    """
    found = []
    for raw in _ITEM.findall(query or ""):
        sign = raw[0] if raw[0] in "+-" else ""
        words = text.words_of(raw)
        if words:
            found.append((sign, tuple(words), raw[len(sign):].startswith('"')))
    last = len(found) - 1
    return [Item(sign, words, i == last and not quoted) for i, (sign, words, quoted) in enumerate(found)]


def _word_matches(item: Item, part: int) -> Column:
    word = F.col("word")
    return word.startswith(item.words[part]) if item.prefix and part == len(item.words) - 1 else word == item.words[part]


def found_items(index: DataFrame, items: list[Item]) -> DataFrame:
    """(listing_id, items): the numbers of the items that occur in each listing with at least one."""
    parts = [(number, part, _word_matches(item, part), len(item.words)) for number, item in enumerate(items) for part in range(len(item.words))]
    # Where the item would start if this word were its part; a single word only has to occur.
    hits = F.array(*[F.when(same, F.struct(
        F.lit(number).alias("item"), F.lit(part).alias("part"), F.lit(length).alias("length"),
        (F.transform("positions", lambda p: p - part) if length > 1 else F.array(F.lit(0))).alias("starts")))
        for number, part, same, length in parts])
    rows = index.filter(reduce(or_, [same for _, _, same, _ in parts])).select("listing_id", "field", F.inline(F.array_compact(hits)))
    starts = rows.select("listing_id", "field", "item", "part", "length", F.explode("starts").alias("start"))
    whole = starts.groupBy("listing_id", "field", "item", "length", "start").agg(F.size(F.collect_set("part")).alias("parts")).filter("parts = length")
    return whole.groupBy("listing_id").agg(F.collect_set("item").alias("items"))


def listing_search(index, listings, categories, members, shops, query: str) -> DataFrame:
    """(id, title) of the browsable listings that match a boolean search text.

    All required items must occur and no excluded one; if none is required, at
    least one optional item must occur.
    """
    items = parse_search(query)
    required = [i for i in items if i.sign == "+"]
    wanted = required or [i for i in items if not i.sign]
    candidates = browsable(listings, categories, members, shops).select("id", "title")
    if not wanted:
        return candidates.limit(0)
    excluded = [i for i in items if i.sign == "-"]
    found = found_items(index, wanted + excluded)
    numbers = [F.array_contains("items", i) for i in range(len(wanted) + len(excluded))]
    for number in numbers[len(wanted):]:
        found = found.filter(~number)
    for condition in numbers[:len(wanted)] if required else [reduce(or_, numbers[:len(wanted)])]:
        found = found.filter(condition)
    return candidates.join(found.select(F.col("listing_id").alias("id")), "id", "left_semi")


def listing_search_job(spark: SparkSession, root: str, query: str = "vintage", index: str | None = None) -> DataFrame:
    """Search the listings through the index stored in the folder ``index``; without one, it is worked out for the words of the query."""
    t = tables(spark, root)
    words = spark.read.parquet(index) if index else search_index(t.listings)
    return listing_search(words, t.listings, t.categories, t.members, t.shops, query)
