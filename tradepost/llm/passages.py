"""Removal of passages that an earlier document already has, word for word.

A window is ``window`` consecutive words. A word goes if a window over it also
stands in a document with a smaller key. Hashing every window of a corpus and
moving the hashes would cost more than the corpus; anchors cut that:

1. Positions whose remainder modulo PERIOD lies in COVER are anchor places.
   COVER is a difference cover: for any two positions some common shift below
   PERIOD takes both to anchor places. So two equal windows always share an
   equal, shorter anchor at an anchor place of both.
2. Anchors found in two documents are looked up in their texts and extended:
   only windows around them are hashed in full and compared.

Hashes are moved as packed columns, one row per batch and range of hashes. Of a
hash that many documents of a batch share, only one is sent on; the others are
already known to repeat. A passage in a third of all documents thus reaches
its task once per batch. Windows are compared by 64-bit hashes: among a
billion compared windows the chance of any false match is about 3 percent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.llm.batches import as_bytes, limit_batches, text_slices, unused_name

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
BATCH_HASHES = 1_000_000
RANGE_BYTES = 4 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKED = "bucket int, known boolean, hashes binary, docs binary"


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbours in an array of word hashes."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _MULTIPLIER + words[i:i + n]
    total ^= total >> np.uint64(31)
    return total * _MULTIPLIER


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _anchor_places(n: int) -> np.ndarray:
    """Which of n positions are anchor places."""
    return np.isin(np.arange(n) % PERIOD, COVER)


def anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The distinct anchor hashes of a document that has at least one window."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    found = run_hashes(words, window - PERIOD + 1)
    return np.unique(found[_anchor_places(len(found))])


def windows_near(words: np.ndarray, shared: np.ndarray, window: int) -> np.ndarray:
    """The distinct hashes of all windows that hold one of the ``shared`` anchors at an anchor place."""
    found = run_hashes(words, window - PERIOD + 1)
    hit = _anchor_places(len(found)) & np.isin(found, shared)
    n = len(words) - window + 1
    near = np.zeros(n, bool)
    for shift in range(PERIOD):
        near |= hit[shift:shift + n]
    return np.unique(run_hashes(words, window)[near])


def repeated_words(words: np.ndarray, repeated: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window whose hash is in ``repeated``."""
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.nonzero(np.isin(run_hashes(words, window), repeated))[0]
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change[:-1]) > 0


def _judge(hashes: np.ndarray, docs: np.ndarray, both: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by (hash, document), which entries repeat another document's, and which are their hash's first.

    With ``both`` the first document of a repeated hash counts as repeating too.
    """
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    first = np.ones(len(h), bool)
    first[1:] = h[1:] != h[:-1]
    group = np.cumsum(first) - 1
    least = d[first][group]
    repeats = d > least
    if both:
        repeats = np.bincount(group[repeats], minlength=int(group[-1]) + 1 if len(group) else 0)[group] > 0
    return order, repeats, first


def _packed_rows(hashes: np.ndarray, docs: np.ndarray, both: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket with a first entry for every hash to be compared, and one row of all entries known to repeat."""
    order, repeats, first = _judge(hashes, docs, both)
    hashes, docs = hashes[order], docs[order]
    place = (hashes % np.uint64(buckets)).astype(np.int32)
    columns: list[list] = [[], [], [], []]
    for known, mask in ((False, first), (True, repeats)):
        h, d, p = hashes[mask], docs[mask], place[mask]
        if known:  # nothing is left to compare, so any task can pass them on
            p = np.full_like(p, int(np.bitwise_xor.reduce(h) % np.uint64(buckets)))
        by = np.lexsort((d, p))
        h, d, p = h[by], d[by], p[by]
        edges = [0, *(np.nonzero(p[1:] != p[:-1])[0] + 1).tolist(), len(p)] if len(p) else [0]
        for a, b in zip(edges, edges[1:]):
            # Planes of equal bytes compress well: keys that stand side by side differ in few bytes.
            planes = d[a:b].view(np.uint8).reshape(-1, 8).T
            for column, value in zip(columns, (int(p[a]), known, h[a:b].tobytes(), planes.tobytes()), strict=True):
                column.append(value)
    kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["bucket", "known", "hashes", "docs"])


def _rows(docs: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(hashes.view(np.int64))], ["doc_id", "hash"])


def _shared(packed: DataFrame, both: bool, key: str, hashes: str) -> DataFrame:
    """Of each document (``key``) the hashes that repeat another's, gathered over all batches."""
    def read(hashes: list[bytes], docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        keys = [np.ascontiguousarray(np.frombuffer(d, np.uint8).reshape(8, -1).T).view(np.int64).ravel() for d in docs]
        return np.frombuffer(b"".join(hashes), np.uint64), np.concatenate([np.zeros(0, np.int64), *keys])

    def compare(hashes: list[bytes], docs: list[bytes]) -> Iterator[pa.RecordBatch]:
        if hashes:
            h, d = read(hashes, docs)
            order, repeats, _ = _judge(h, d, both)
            yield _rows(d[order][repeats], h[order][repeats])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, hashes, docs = None, [], []
        for batch in batches:
            for b, known, h, d in zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True):
                if b != bucket:
                    yield from compare(hashes, docs)
                    bucket, hashes, docs = b, [], []
                if known:
                    values, keys = read([h], [d])
                    yield _rows(keys, values)
                else:
                    hashes.append(h)
                    docs.append(d)
        yield from compare(hashes, docs)

    found = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "doc_id long, hash long")
    return found.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list("hash").alias(hashes))


def _pack(texts: DataFrame, both: bool, buckets: int, window: int, key: str, text: str, hashes: str | None = None) -> DataFrame:
    """The anchors of all texts or, given the shared anchors of each (``hashes``), the windows around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, keys, total = [], [], 0
        for part in text_slices(batches, text):
            shared = part.column(hashes).to_pylist() if hashes else [None] * part.num_rows
            for doc, x, known in zip(part.column(key).to_pylist(), as_bytes(part, text), shared, strict=True):
                words = _word_hashes(x.split())
                some = windows_near(words, np.array(known, np.int64).view(np.uint64), window) if hashes else anchors(words, window)
                found.append(some)
                keys.append(np.full(len(some), doc, np.int64))
                total += len(some)
            if total >= BATCH_HASHES:
                yield from _packed_rows(np.concatenate(found), np.concatenate(keys), both, buckets)
                found, keys, total = [], [], 0
        if total:
            yield from _packed_rows(np.concatenate(found), np.concatenate(keys), both, buckets)

    return texts.mapInArrow(run, _PACKED)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut from the text, and n_words and n_removed.

    Repeats are judged on the texts as given, not on what is left of them. A
    text from which words were cut has its other words joined by blanks; any
    other text, a null or empty one included, stays as it is. Rows with a null
    key are left alone and hold nothing against others. Rows that repeat a key
    do not count against each other. Columns named n_words or n_removed are
    replaced.
    """
    if window < PERIOD + 1:
        raise ValueError(f"window must have more than {PERIOD} words")
    limit_batches(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    own_key, found_key, hashes = (unused_name(names, n) for n in ("own_key", "found_key", "hashes"))
    docs = docs.withColumn(own_key, F.col(key).cast("long"))
    own = docs.filter(F.col(own_key).isNotNull())
    # Ranges of hashes that a task can hold however large the corpus is; a text has at most half as many words as bytes.
    size = own.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, -(-size // RANGE_BYTES))
    places = _shared(_pack(own.select(own_key, text), True, buckets, window, own_key, text), True, found_key, hashes)
    # Both joins take the same rows and columns, so that the texts are shuffled once and read twice.
    near = own.join(places, F.col(own_key) == F.col(found_key))
    found = _shared(_pack(near, False, buckets, window, own_key, text, hashes), False, found_key, hashes)
    joined = own.join(found, F.col(own_key) == F.col(found_key), "left").select(*names, hashes).unionByName(
        docs.filter(F.col(own_key).isNull()).select(*names), allowMissingColumns=True)
    schema = joined.select(*names, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            texts, counts, cuts = part.column(text).to_pylist(), [], []
            for i, known in enumerate(part.column(hashes).to_pylist()):
                words = (texts[i] or "").encode().split()
                gone = 0
                if known:
                    lost = repeated_words(_word_hashes(words), np.array(known, np.int64).view(np.uint64), window)
                    gone = int(lost.sum())
                    texts[i] = b" ".join(w for w, cut in zip(words, lost.tolist(), strict=True) if not cut).decode()
                counts.append(len(words))
                cuts.append(gone)
            columns = [pa.array(texts, pa.string()) if n == text else part.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(cuts, pa.int64())], [*names, "n_words", "n_removed"])

    return joined.mapInArrow(run, schema)
