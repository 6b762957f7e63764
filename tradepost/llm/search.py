"""Ranked word search over all documents, with bit-sliced signatures to rule most of them out.

Every document gets a Bloom signature of its terms, and of its terms with "at
least 2, 3, ... occurrences". The signatures of up to ROWS documents are stored
by slices: one bitmap over the documents for each bit. The slices of a query
term, taken together with "and", mark every document that may hold it and at
most how often, so weighted sums of them are upper bounds of the scores.

A search scores the documents with the best bounds from their texts. The k-th
best of these scores is a floor: only a document whose bound reaches it can be
among the results. All such documents are then scored from their texts.
Documents with equal texts are looked up once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepost.llm.batches import as_bytes, limit_batches, text_slices
from tradepost.llm.memo import Memo
from tradepost.session import Stored

ROWS = 512
BITS_PER_KEY = 12
LOOKS = 4
MAX_WIDTH = 1 << 22
TIMES = (1, 2, 3, 4, 6, 8, 11, 16, 23, 32, 45, 64, 91, 128, 256, 512)
BLOCK_BYTES = 1 << 20
BROADCAST_ROWS = 200_000
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def terms(text: bytes) -> list[bytes]:
    """Letters and digits between anything else of ASCII, A-Z lower-cased."""
    return text.translate(_TERMS).split()


def weight(documents: int, holders: int) -> int:
    """A term's weight from the number of documents and of those that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def _hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def _places(hashes: np.ndarray, level: int, width: int) -> Iterator[np.ndarray]:
    """The slices of each term at a level of occurrences."""
    mixed = (hashes + np.uint64(level)) * _ODD
    step = (mixed ^ mixed >> np.uint64(29)) * _ODD | np.uint64(1)
    for look in range(LOOKS):
        yield ((mixed + np.uint64(look) * step) >> np.uint64(32) & np.uint64(width - 1)).astype(np.int64)


def _signatures(hashes: np.ndarray, times: np.ndarray, owner: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, int, int, bytes]]:
    """(documents, width, levels, slices) for n documents, from each one's distinct terms and their occurrences.

    Documents with about as many keys share a width, so short ones take little room.
    """
    levels = np.searchsorted(TIMES, times, side="right")
    keys = np.bincount(owner, levels, minlength=n)
    widths = np.minimum(MAX_WIDTH, 1 << np.ceil(np.log2(np.maximum(64, BITS_PER_KEY * keys))).astype(np.int64))
    for width in np.unique(widths).tolist():
        members = np.nonzero(widths == width)[0]
        per_row = max(8, min(ROWS, (64 << 20) // width))
        for at in range(0, len(members), per_row):
            group = members[at:at + per_row]
            column = np.full(n, -1)
            column[group] = np.arange(len(group))
            mine = column[owner] >= 0
            h, lv, col = hashes[mine], levels[mine], column[owner[mine]]
            bits = np.zeros((width, len(group)), bool)
            top = int(lv.max()) if len(lv) else 0
            for level in range(top):
                often = lv > level
                for places in _places(h[often], level, width):
                    bits[places, col[often]] = True
            yield group, width, top, np.packbits(bits, axis=1).tobytes()


@dataclass
class Queries:
    """Search texts as term numbers: ``term`` and ``repeats`` of text i stand at starts[i]:starts[i + 1]."""

    names: list[bytes]
    term: np.ndarray
    repeats: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, texts: list[str]) -> Queries:
        counts = [Counter(terms((x or "").encode())) for x in texts]
        names = sorted(set().union(*counts))
        number = {name: i for i, name in enumerate(names)}
        return cls(names, np.array([number[t] for c in counts for t in c], np.int64), np.array([v for c in counts for v in c.values()], np.int64),
                   np.cumsum([0, *map(len, counts)]))


@dataclass
class Scorer:
    """What a score needs besides the document: number of documents, of all terms, and each query term's weight."""

    queries: Queries
    documents: int
    all_terms: int
    weights: np.ndarray

    def lengths(self, n: np.ndarray) -> np.ndarray:
        return 75 + 25 * n * self.documents // self.all_terms

    def bounds(self, slices: np.ndarray, levels: int, hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """For each search text and document a number that its score cannot exceed."""
        here = np.full((len(hashes), slices.shape[1]), 255, np.uint8)
        level = np.zeros((len(hashes), len(n)), np.int64)
        for i in range(levels):
            for places in _places(hashes, i, len(slices)):
                here &= slices[places]
            level += np.unpackbits(here, axis=1, count=len(n))
        most = np.array([0, *(np.array(TIMES[1:]) - 1), 1 << 30])[:, None]
        gain = 1_000_000_000 * most // np.maximum(1, 1000 * most + 12 * self.lengths(n))
        part = np.take_along_axis(gain, level, 0) * self.weights[:, None]
        q = self.queries
        total = np.zeros((len(q.starts) - 1, len(n)), np.int64)
        full = np.diff(q.starts) > 0
        if full.any():
            total[full] = np.add.reduceat(part[q.term] * q.repeats[:, None], q.starts[:-1][full], axis=0)
        return total

    def score(self, counts: Counter[bytes], n: int, which: int) -> int:
        q, m = self.queries, int(self.lengths(np.int64(n)))
        total = 0
        for i in range(q.starts[which], q.starts[which + 1]):
            times = counts.get(q.names[q.term[i]], 0)
            if times:
                total += int(q.repeats[i]) * int(self.weights[q.term[i]]) * (1_000_000_000 * times // (1000 * times + 12 * m))
        return total


def index(docs: DataFrame, names: list[bytes], text: str = "text") -> DataFrame:
    """Signatures of all documents with a term, and how many documents hold each of ``names``.

    A row with ``holders`` sums up a task: for each name the documents with it.
    The other rows are signatures: keys are hashes of the texts, sizes their
    numbers of terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: i for i, name in enumerate(names)}
        holders = np.zeros(len(names), np.int64)

        def row(keys: np.ndarray, sizes: np.ndarray, width: int, levels: int, slices: bytes, held: np.ndarray | None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([keys], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([width], pa.int32()), pa.array([levels], pa.int32()),
                 pa.array([slices], pa.binary()), pa.array([held], pa.list_(pa.int64()))], ["keys", "sizes", "width", "levels", "slices", "holders"])

        for part in text_slices(batches, "text"):
            found = [Counter(terms(x)) for x in as_bytes(part, "text")]
            sizes = np.array([c.total() for c in found], np.int64)
            keys = part.column("key").to_numpy()[sizes > 0]
            found, sizes = [c for c in found if c], sizes[sizes > 0]
            if not found:
                continue
            held = [number[t] for c in found for t in c.keys() & number.keys()]
            holders += np.bincount(np.array(held, np.int64), minlength=len(names))
            hashes = np.concatenate([_hashes(list(c)) for c in found])
            times = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in found])
            owner = np.repeat(np.arange(len(found)), [len(c) for c in found])
            for group, width, levels, slices in _signatures(hashes, times, owner, len(found)):
                yield row(keys[group], sizes[group], width, levels, slices, None)
        if holders.any():
            yield row(keys[:0], sizes[:0], 0, 0, b"", holders)

    limit_batches(docs.sparkSession)
    return docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, "keys array<long>, sizes array<long>, width int, levels int, slices binary, holders array<long>")


def _promising(signatures: DataFrame, scorer: Scorer, k: int, floors: np.ndarray | None) -> DataFrame:
    """(key, item): the k best bounds of each item in a task or, given floors, every document that reaches its item's."""
    shared = signatures.sparkSession.sparkContext.broadcast((scorer, _hashes(scorer.queries.names), floors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, hashes, floors = shared.value
        n_items = len(scorer.queries.starts) - 1
        best, at = np.zeros((n_items, k), np.int64), np.zeros((n_items, k), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                keys, first = np.unique(np.array(row["keys"], np.int64), return_index=True)
                slices = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
                bounds = scorer.bounds(slices, row["levels"], hashes, np.array(row["sizes"], np.int64))[:, first]
                if floors is None:
                    bounds[(keys[None, :, None] == at[:, None, :]).any(axis=2)] = 0
                    both, where = np.hstack([best, bounds]), np.hstack([at, np.broadcast_to(keys, bounds.shape)])
                    top = np.argpartition(-both, k - 1, axis=1)[:, :k]
                    best, at = np.take_along_axis(both, top, 1), np.take_along_axis(where, top, 1)
                else:
                    items, places = np.nonzero(bounds >= floors[:, None])
                    yield pa.RecordBatch.from_arrays([pa.array(keys[places]), pa.array(items), pa.array(bounds[items, places])], ["key", "item", "bound"])
        if floors is None:
            items, places = np.nonzero(best)
            yield pa.RecordBatch.from_arrays([pa.array(at[items, places]), pa.array(items), pa.array(best[items, places])], ["key", "item", "bound"])

    return signatures.mapInArrow(run, "key long, item long, bound long").groupBy("key", "item").agg(F.max("bound").alias("bound"))


def _scores(docs: DataFrame, pairs: DataFrame, scorer: Scorer, k: int, key: str, text: str) -> DataFrame:
    """(item, doc_id, score) of the k best documents for each item, scored from their texts."""
    wanted = pairs.groupBy("key").agg(F.collect_list("item").alias("items"))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    if pairs.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, best = shared.value, {}

        def measure(x: bytes) -> tuple[Counter[bytes], int]:
            found = terms(x)
            return Counter(found), len(found)

        for part in text_slices(batches, "text"):
            known = Memo(measure)
            for doc, x, items in zip(part.column("doc_id").to_pylist(), as_bytes(part, "text"), part.column("items").to_pylist(), strict=True):
                counts, n = known[x]
                for item in items:
                    score = scorer.score(counts, n, item)
                    if score:
                        best.setdefault(item, []).append((-score, math.inf if doc is None else doc))
            for item, found in best.items():
                best[item] = sorted(found)[:k]
        rows = [(item, None if doc == math.inf else doc, -score) for item, found in best.items() for score, doc in found]
        kinds = [pa.int64()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 3, kinds, strict=True)], ["item", "doc_id", "score"])

    texts = docs.select(F.xxhash64(text).alias("key"), F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return texts.join(wanted, "key").select("doc_id", "text", "items").mapInArrow(run, "item long, doc_id long, score long") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, asked: list[tuple], k: int, key: str, text: str, item: str, item_type: str) -> DataFrame:
    spark = docs.sparkSession
    store = Stored(spark, "search")
    queries = Queries.read([x for _, x in asked])
    found = store.keep(index(docs, queries.names, text), "index")
    signatures = found.filter("holders is null")
    sizes = signatures.agg(F.sum(F.size("keys")).alias("documents"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + x)).alias("terms")).first()
    held = {r["pos"]: r["n"] for r in found.filter("holders is not null").select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col").alias("n")).collect()}
    documents = sizes["documents"] or 0
    scorer = Scorer(queries, documents, sizes["terms"] or 1, np.array([weight(documents, held.get(i, 0)) for i in range(len(queries.names))], np.int64))

    by_bound = Window.partitionBy("item").orderBy(F.col("bound").desc(), "key")
    first = store.keep(_promising(signatures, scorer, k, None).withColumn("place", F.row_number().over(by_bound)).filter(F.col("place") <= k), "first")
    floors = np.ones(len(asked), np.int64)
    for r in _scores(docs, first, scorer, k, key, text).filter(F.col("rank") == k).collect():
        floors[r["item"]] = r["score"]
    rest = store.keep(_promising(signatures, scorer, k, floors), "rest")
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(asked)], f"item long, item_id {item_type}")
    return _scores(docs, rest, scorer, k, key, text).join(F.broadcast(names), "item").select(F.col("item_id").alias(item), "rank", F.col("doc_id").alias(key), "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """(item_id, rank, doc_id, score): for each search text the k best documents with a score above 0.

    Equal scores go to the smaller doc_id, a null one last. A null text has no
    terms: such a document is not counted, such a search finds nothing. Each row
    of ``docs`` is a document of its own, even if it repeats another. Search
    texts that repeat with the same id are searched once; different texts with
    one id each get ranks of their own.

    ``queries`` are read in blocks of about BLOCK_BYTES of text, each of which
    reads the documents once to index and twice to score them.
    """
    asked = queries.select(item, F.col(text).cast("string").alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    item_type = dict(queries.dtypes)[item]
    found = None
    for block in range(blocks):
        rows = [tuple(r) for r in asked.filter(F.pmod(F.xxhash64(item, "text"), F.lit(blocks)) == block).orderBy(item, "text").collect()]
        part = _search_block(docs, rows, k, key, text, item, item_type)
        found = part if found is None else found.unionByName(part)
    return found
