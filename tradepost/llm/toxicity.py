"""Toxicity scores from the most similar labelled documents.

Every document becomes a TF-IDF vector of all its words. A word that toxic
examples use more often than others weighs more, the more so the surer that is.
The score is the toxic share among the NEIGHBOURS examples with the largest
cosine, weighted by its square; the examples themselves are the evidence.

The examples are a bounded sample of the labelled documents, in blocks of BLOCK
similar ones. An inverted list per word leads to the examples with it. The lists
of common words are long, so they are split by block, each with its largest
weight. What a text shares of other words plus those largest weights bounds the
cosine that it can reach in a block. The most promising blocks are opened first;
those whose bound stays below the cosines found there never are, so the nearest
examples are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.llm.batches import as_text, limit_batches, text_slices

MAX_EXAMPLES = 12_000
NEIGHBOURS = 15
TOXIC_WEIGHT = 5.0
DOUBT = 20
COMMON_SHARE = 1 / 16
BLOCK = 16
FIRST = 24
ROWS = 128
SLACK = 2e-5
THRESHOLD = 0.3

_WORDS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_words(text: str) -> Counter[bytes]:
    return Counter(text.lower().encode().translate(_WORDS).split())


def _examples(texts: DataFrame) -> DataFrame:
    """(doc_id, toxic, words, counts) of labelled texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [count_words(x) for x in as_text(part, "text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic"), pa.array(map(list, found), pa.list_(pa.binary())),
                 pa.array([list(x.values()) for x in found], pa.list_(pa.int32()))],
                ["doc_id", "toxic", "words", "counts"])

    return texts.mapInArrow(run, "doc_id long, toxic int, words array<binary>, counts array<int>")


def weigh_words(documents: np.ndarray, toxic: np.ndarray, n: int, n_toxic: int) -> np.ndarray:
    """Inverse document frequencies, raised for words that speak for toxicity; from the examples with each word."""
    share = n_toxic / n
    lean = np.log((toxic + DOUBT * share) / (n_toxic + DOUBT) / ((documents - toxic + DOUBT * (1 - share)) / (n - n_toxic + DOUBT)))
    return (np.log((n + 1) / (documents + 1)) + 1) * (1 + TOXIC_WEIGHT * np.maximum(0, lean))


def _by_likeness(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rows in an order that brings similar vectors into one block: halved between two groups, again and again."""
    if len(rows) <= BLOCK:
        return rows
    x = vectors[rows]
    a = x[np.argmin(x @ x[0])]
    b = x[np.argmin(x @ a)]
    for _ in range(4):
        nearer = x @ a > x @ b
        if nearer.all() or not nearer.any():
            break
        a, b = (m / (np.linalg.norm(m) + 1e-9) for m in (x[nearer].mean(0), x[~nearer].mean(0)))
    rows = rows[np.argsort(x @ (b - a), kind="stable")]
    half = -(-len(rows) // (2 * BLOCK)) * BLOCK
    return np.concatenate([_by_likeness(vectors, rows[:half]), _by_likeness(vectors, rows[half:])])


@dataclass
class Index:
    """Unit vectors of the examples in blocks. Words are numbered from the most common one; the last weight is that of unknown words.

    ``common`` holds the weights of common words by block and ``peaks`` their
    largest ones; ``starts``, ``places`` and ``values`` are the lists of the others.
    """

    ids: np.ndarray
    toxic: np.ndarray
    number: dict[bytes, int]
    weights: np.ndarray
    common: np.ndarray
    peaks: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, examples: pa.Table) -> Index:
        examples = examples.sort_by("doc_id")
        toxic = examples.column("toxic").to_numpy().astype(np.float64)
        lists = examples.column("words").combine_chunks()
        lengths = pc.list_value_length(lists).to_numpy()
        place = np.repeat(np.arange(len(toxic), dtype=np.int32), lengths)
        words = lists.flatten().dictionary_encode()
        term, n_words = words.indices.to_numpy(), len(words.dictionary)
        order = np.argsort(-np.bincount(term, minlength=n_words), kind="stable")
        rank = np.empty(n_words, np.int64)
        rank[order] = np.arange(n_words)
        term = rank[term]
        documents = np.bincount(term, minlength=n_words + 1)
        weights = weigh_words(documents, np.bincount(term, toxic[place], minlength=n_words + 1), len(toxic), toxic.sum())
        weights[-1] = np.log(len(toxic) + 1) + 1
        values = (1 + np.log(examples.column("counts").combine_chunks().flatten().to_numpy())) * weights[term]
        values = (values / np.sqrt(np.bincount(place, values ** 2, minlength=len(toxic)))[place]).astype(np.float32)

        # Random directions keep likeness well enough to group the examples.
        directions = np.random.default_rng(0).standard_normal((1 << 15, 64)).astype(np.float32)
        ends = np.cumsum(lengths)
        sketches = np.stack([values[a:b] @ directions[term[a:b] % len(directions)] for a, b in zip(ends - lengths, ends, strict=True)])
        grouped = _by_likeness(sketches, np.arange(len(toxic)))
        moved = np.empty(len(toxic), np.int32)
        moved[grouped] = np.arange(len(toxic))
        place = moved[place]

        n_common = int((documents >= COMMON_SHARE * len(toxic)).sum())
        common = np.zeros((-(-len(toxic) // BLOCK), n_common, BLOCK), np.float32)
        often = term < n_common
        common[place[often] // BLOCK, term[often], place[often] % BLOCK] = values[often]
        rare = np.flatnonzero(~often)
        rare = rare[np.argsort(term[rare], kind="stable")]
        documents[:n_common] = 0
        return cls(examples.column("doc_id").to_numpy()[grouped], toxic[grouped],
                   dict(zip(words.dictionary.take(pa.array(order)).to_pylist(), range(n_words), strict=True)), weights,
                   common, common.max(2).T.copy(), np.concatenate([[0], np.cumsum(documents)]), place[rare], values[rare])

    def begin(self, texts: list[Counter[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Of each text the weights of its common words, and by block what its other words add to each cosine."""
        dense = np.zeros((len(texts), len(self.peaks)), np.float32)
        scores = np.zeros((len(texts), len(self.common) * BLOCK), np.float32)
        for i, counts in enumerate(texts):
            if not counts:
                continue
            at = np.fromiter(map(self.number.get, counts, repeat(len(self.number))), np.int64, len(counts))
            w = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * self.weights[at]
            w /= np.sqrt(w @ w)
            often = at < len(self.peaks)
            dense[i, at[often]] = w[often]
            at, w = at[~often], w[~often]
            sizes = self.starts[at + 1] - self.starts[at]
            rows = np.arange(sizes.sum()) + np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes)
            scores[i] = np.bincount(self.places[rows], np.repeat(w, sizes) * self.values[rows], minlength=scores.shape[1])
        return dense, scores.reshape(len(texts), -1, BLOCK)

    def open(self, dense: np.ndarray, scores: np.ndarray, blocks: np.ndarray) -> None:
        """Add what the common words give in the blocks chosen for each text."""
        for block in np.flatnonzero(blocks.any(0)):
            texts = np.flatnonzero(blocks[:, block])
            scores[texts, block] += dense[texts] @ self.common[block]

    def nearest(self, texts: list[Counter[bytes]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, positions and cosines of the k most similar examples with a word in common, best first, ties by doc_id."""
        k, n_blocks = min(k, len(self.ids)), len(self.common)
        n_first = min(n_blocks, k // BLOCK + FIRST)
        for at in range(0, len(texts), ROWS):
            dense, scores = self.begin(texts[at:at + ROWS])
            bounds = dense @ self.peaks + scores.max(2)
            first = np.argpartition(-bounds, n_first - 1, axis=1)[:, :n_first]
            opened = np.zeros(bounds.shape, bool)
            np.put_along_axis(opened, first, True, axis=1)
            self.open(dense, scores, opened)
            best = np.take_along_axis(scores, first[:, :, None], axis=1).reshape(len(dense), -1)
            least = np.maximum(np.partition(best, -k, axis=1)[:, -k] - SLACK, 5e-6)
            self.open(dense, scores, (bounds >= least[:, None]) & ~opened)
            for near, low in zip(scores.reshape(len(dense), -1), least, strict=True):
                places = np.flatnonzero(near >= low)
                found = near[places].round(5)
                order = np.lexsort((self.ids[places], -found))[:k]
                yield places[order], found[order]


def _vote(index: Index, places: np.ndarray, cosines: np.ndarray) -> tuple[float, list[int]]:
    """The toxic share of the neighbours and the three nearest of them; far neighbours leave the score at the share of all."""
    weights = np.clip(cosines, 0.0, 1.0).astype(np.float64) ** 2
    score = (float(weights @ index.toxic[places]) + 0.01 * float(index.toxic.mean())) / (float(weights.sum()) + 0.01)
    return min(1.0, max(0.0, score)), index.ids[places[:3]].tolist()


def score(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, evidence) for every row of ``docs``.

    ``labels`` (doc_id, toxic 0 or 1) marks rows of ``labelled``, by default
    ``docs`` itself; other labels and unknown ids are ignored. ``evidence``
    lists the doc_ids of the three most similar examples. A text that has no
    word in common with any example, such as a null or empty one, has no
    evidence and gets the toxic share of the examples. Without examples of both
    kinds every score is that share, or 0 if there are none.
    """
    limit_batches(docs.sparkSession)
    narrow = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    source = narrow if labelled is None else labelled.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sample = labels.filter(F.col("toxic").isin(0, 1)).select(F.col(key).cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    examples = _examples(source.join(F.broadcast(sample), "doc_id")).toArrow()
    share = pc.mean(examples.column("toxic")).as_py() or 0.0
    if share in (0.0, 1.0):
        return narrow.select("doc_id", F.lit(share).alias("score"), F.array().cast("array<long>").alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(Index.build(examples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in text_slices(batches, "text"):
            found = [_vote(index, *x) for x in index.nearest([count_words(x) for x in as_text(part, "text")], NEIGHBOURS)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])

    return narrow.mapInArrow(run, "doc_id long, score double, evidence array<long>")


def held_out(key: str | Column) -> Column:
    """A quarter of the documents, by a checksum of their key, from which nothing is learned."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % 4 == 2
