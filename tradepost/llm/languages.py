"""The language of a text, from filters that tell which languages have an n-gram.

Learning counts the letter n-grams of example texts. A language has an n-gram
that makes up at least MIN_RATE of its own, unless the n-gram is far more
common in another language. All languages share one Bloom filter that is sliced
by bits: each cell is a mask with one bit per language, and the cells of an
n-gram, taken together with "and", name every language that has it in one look.

A text's score for a language is the share of its n-grams that the language
has, less the share that the filter lets through by mistake. MIN_RATE bounds
the n-grams of a language and so the size of the filter, however long the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepost.llm.batches import as_text, limit_batches, text_slices

MAX_EXAMPLES = 3_000
MAX_LANGUAGES = 1_000
LENGTHS = (3, 4)
MIN_RATE = 1e-5
LEAN = 0.5
CELLS_PER_GRAM = 8
LOOKS = 3
UNKNOWN = "und"
_BLOCK = 1 << 20
_LETTER = regex.compile(r"\p{L}")
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def letters(text: str) -> bytes:
    """The words of a text in lower case, each between blanks."""
    return b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "


def grams(data: np.ndarray, length: int) -> np.ndarray:
    """Every run of ``length`` bytes as a number of its own, at most 7 bytes."""
    n = max(0, len(data) - length + 1)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = out << np.uint64(8) | data[i:i + n]
    return out


@dataclass
class Filters:
    """``cells`` holds one mask per 64 languages; ``slips`` is how often a strange n-gram passes as each language's."""

    names: list[str]
    cells: np.ndarray
    slips: np.ndarray

    @classmethod
    def build(cls, names: list[str], found: np.ndarray, language: np.ndarray) -> Filters:
        """From pairs of an n-gram and the number of a language that has it."""
        most = int(np.bincount(language, minlength=1).max()) if len(language) else 1
        cells = np.zeros((1 << (CELLS_PER_GRAM * most).bit_length(), -(-len(names) // 64)), np.uint64)
        bits = np.uint64(1) << (language % 64).astype(np.uint64)
        for places in cls._places(found, len(cells)):
            np.bitwise_or.at(cells, (places, language // 64), bits)
        filled = [float((cells[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()) for i in range(len(names))]
        return cls(names, cells, np.array(filled) ** LOOKS)

    @staticmethod
    def _places(found: np.ndarray, cells: int) -> Iterator[np.ndarray]:
        for multiplier in _MULTIPLIERS[:LOOKS]:
            mixed = (found ^ found >> np.uint64(15)) * multiplier
            yield (mixed >> np.uint64(65 - cells.bit_length())).astype(np.int64)

    def languages_of(self, found: np.ndarray) -> np.ndarray:
        """For each n-gram the masks of the languages that have it."""
        masks = np.full((len(found), self.cells.shape[1]), ~np.uint64(0))
        for places in self._places(found, len(self.cells)):
            masks &= self.cells[places]
        return masks

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language the share of the text's n-grams that the language has."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        stops = np.cumsum(sizes)
        hits, totals = np.zeros((len(texts), len(self.names))), np.zeros(len(texts))
        data = np.frombuffer(b"".join(texts), np.uint8)
        for length in LENGTHS:
            # An n-gram counts for the text that holds all of it.
            starts, ends = stops - sizes, np.maximum(stops - length + 1, stops - sizes)
            totals += ends - starts
            for at in range(0, len(data), _BLOCK):
                masks = self.languages_of(grams(data[at:at + _BLOCK + length - 1], length))
                a, b = np.clip(starts - at, 0, len(masks)), np.clip(ends - at, 0, len(masks))
                for i in range(len(self.names)):
                    sums = np.append(0, np.cumsum(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64))
                    hits[:, i] += sums[b] - sums[a]
        shares = hits / np.maximum(1, totals)[:, None]
        return np.clip((shares - self.slips) / np.maximum(1e-9, 1 - self.slips), 0.0, 1.0)


def _count_grams(texts: DataFrame) -> DataFrame:
    """(lang, length, gram, n) of each slice of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            by_language: dict[str, list[bytes]] = {}
            for lang, x in zip(part.column("lang").to_pylist(), as_text(part, "text"), strict=True):
                by_language.setdefault(lang, []).append(letters(x))
            for lang, found in by_language.items():
                data = np.frombuffer(b"".join(found), np.uint8)
                for length in LENGTHS:
                    kinds, n = np.unique(grams(data, length), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(kinds), pa.string()), pa.array(np.full(len(kinds), length, np.int32)), pa.array(kinds.view(np.int64)), pa.array(n)],
                        ["lang", "length", "gram", "n"])

    return texts.mapInArrow(run, "lang string, length int, gram long, n long")


def learn(examples: DataFrame, text: str = "text", lang: str = "lang", max_examples: int = MAX_EXAMPLES) -> Filters:
    """Filters from texts whose language is known; rows without one are ignored.

    Of each language about ``max_examples`` rows are read, chosen by a hash of
    the text, all of them if there are fewer. At most MAX_LANGUAGES are learned,
    the ones with most texts. Their order is that of their names.
    """
    limit_batches(examples.sparkSession)
    known = examples.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows")).orderBy(F.col("rows").desc(), "lang").limit(MAX_LANGUAGES)
    draw = F.pmod(F.xxhash64("text"), F.col("rows")) < max_examples
    counts = _count_grams(known.join(F.broadcast(sizes), "lang").filter(draw).select("lang", "text")).groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang", "length"))
    kept = counts.withColumn("rate", rate).filter(F.col("rate") >= MIN_RATE) \
        .withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).filter(F.col("rate") >= LEAN * F.col("most"))
    table = kept.select("lang", "gram").toArrow()
    names = sorted(set(table.column("lang").to_pylist()))
    number = {name: i for i, name in enumerate(names)}
    language = np.array([number[x] for x in table.column("lang").to_pylist()], np.int64)
    return Filters.build(names, table.column("gram").to_numpy().view(np.uint64), language)


def predict(docs: DataFrame, filters: Filters, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with lang_pred and score, the share of n-grams that the language has.

    A text that is null or has no letter is UNKNOWN with score 0, and so is
    every text if no language was learned. Ties, such as a text in a script that
    no example has, go to the first name. Repeated rows get equal results.
    Columns named lang_pred or score are replaced.
    """
    limit_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in text_slices(batches, text):
            texts = as_text(part, text)
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            readable = [i for i, x in enumerate(texts) if known.names and _LETTER.search(x)]
            if readable:
                shares = known.shares([letters(texts[i]) for i in readable])
                scores[readable] = shares.max(axis=1)
                for i, best in zip(readable, shares.argmax(axis=1).tolist(), strict=True):
                    names[i] = known.names[best]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)], [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def held_out(key: str | Column) -> Column:
    """A fifth of the documents, by a checksum of their key, from which nothing is learned; those without a key too."""
    value = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(value.cast("string")) % 5 == 0, F.lit(True))
