"""Phrases whose words stand together more often than chance, for each language.

Counting every run of words of a corpus where it stands would count its copies
again and again. Texts are parsed into overlapping chunks first: a chunk ends
wherever the hash of OVERLAP words in a row says so, and the next one begins
with those same words. Equal passages so fall into equal chunks, wherever they
stand. The chunks form a dictionary with their frequencies, and runs of words
are counted once per distinct chunk, times its frequency. A run belongs to the
chunk in which it starts before the closing OVERLAP words, so none is counted
twice.

A phrase can only be frequent if all shorter phrases within it are. Single words,
then pairs of frequent words and triples of frequent pairs are counted by their
64-bit hashes; the frequent ones are kept as bitmaps of BITMAP_BITS. Only they and
longer phrases made of them are then counted together, each with one chunk that
has it. That chunk is where the wording of a frequent phrase is read afterwards,
so no wording is shuffled more than about once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepost.llm.batches import as_bytes, limit_batches, text_slices
from tradepost.session import Stored

LONGEST = 5
OVERLAP = LONGEST - 1
CHUNK_WORDS = 64
LEAST = 100
UNKNOWN = "und"
BITMAP_BITS = 1 << 27
SLICE = 4_000_000
KEEP_COUNTS = 1_000_000
RANGE_BYTES = 4 << 20
_BREAKS = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_KINDS = {"run": np.uint64, "n": np.int64, "source": np.int64}


class Words:
    """The words of texts that are joined by line ends: where they stand, their hashes and their pieces."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        raw = np.frombuffer(data, np.uint8)
        inside = np.concatenate([[False], (raw != 32) & (raw != 10), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.names = data.split()
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.names), np.uint64, len(self.names))
        self.piece = np.searchsorted(np.flatnonzero(raw == 10), self.starts)

    def runs(self, length: int) -> np.ndarray:
        """A hash of each run of ``length`` words, whatever pieces they lie in."""
        n = max(0, len(self.hashes) - length + 1)
        out = np.zeros(n, np.uint64)
        for i in range(length):
            out = (out ^ out >> np.uint64(29)) * _ODD + self.hashes[i:i + n]
        return out

    def together(self, length: int) -> np.ndarray:
        """Which runs of ``length`` words lie within one piece."""
        n = max(0, len(self.hashes) - length + 1)
        return self.piece[:n] == self.piece[length - 1:length - 1 + n]


def _salted(runs: np.ndarray, lang: str) -> np.ndarray:
    """Hashes of runs that differ between languages."""
    return (runs ^ np.uint64(xxhash.xxh3_64_intdigest(lang))) * _ODD


def chunks(texts: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """The chunks of texts, and how many closing words of each belong to the next one."""
    texts = [t.lower().translate(_BREAKS) for t in texts]
    words = Words(b"\n".join(texts))
    if not len(words.starts):
        return
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(bounds, words.starts, side="right")
    last = np.searchsorted(owner, owner, side="right")
    mixed = words.runs(OVERLAP)
    mixed = (mixed ^ mixed >> np.uint64(32)) * _ODD >> np.uint64(40)
    triggers = np.flatnonzero(mixed % np.uint64(CHUNK_WORDS) == 0)
    triggers = triggers[triggers + OVERLAP <= last[triggers]]
    cuts = np.union1d(triggers, np.flatnonzero(np.diff(owner, prepend=-1)))
    stops = np.append(cuts[1:], len(owner))
    shared = np.where(stops < last[cuts], OVERLAP, 0)
    for a, b, tail in zip(words.starts[cuts].tolist(), words.ends[stops + shared - 1].tolist(), shared.tolist(), strict=True):
        yield words.data[a:b], tail


def dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, tail, n, words): every distinct chunk of the texts with its frequency and the number of words that it adds to its language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE):
            by_language: dict[str, list[bytes]] = {}
            for lang, x in zip(part.column("lang").to_pylist(), as_bytes(part, "text"), strict=True):
                by_language.setdefault(lang, []).append(x)
            for lang, texts in by_language.items():
                counts = Counter(chunks(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array([c for c, _ in counts], pa.string()),
                     pa.array([t for _, t in counts], pa.int32()), pa.array(counts.values(), pa.int64()),
                     pa.array([n * (len(c.split()) - t) for (c, t), n in counts.items()], pa.int64())], ["lang", "chunk", "tail", "n", "words"])

    return docs.mapInArrow(run, "lang string, chunk string, tail int, n long, words long").groupBy("lang", "chunk", "tail").agg(
        F.sum("n").alias("n"), F.sum("words").alias("words"))


def _read(part: pa.RecordBatch) -> Iterator[tuple[str, Words, np.ndarray, np.ndarray]]:
    """Of each language the words of its chunks, which of them a run may start with, and the row of each word's chunk."""
    langs, texts = np.array(part.column("lang").to_pylist(), object), as_bytes(part, "chunk")
    tails = part.column("tail").to_numpy()
    for lang in set(langs):
        rows = np.flatnonzero(langs == lang)
        words = Words(b"\n".join([texts[i] for i in rows]))
        firsts = np.searchsorted(words.starts, np.cumsum([0, *(len(texts[i]) + 1 for i in rows)]))
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, firsts[:-1], 1)
        np.add.at(change, firsts[1:] - tails[rows], -1)
        yield lang, words, np.cumsum(change[:-1]) > 0, np.repeat(rows, np.diff(firsts))


def _sums(runs: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct run stands first, and its total weight."""
    _, first, group = np.unique(runs, return_index=True, return_inverse=True)
    return first, np.bincount(group, weight, minlength=len(first)).astype(np.int64)


def _packed(bits: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each range of hashes, told by their first ``bits``. Sorted numbers compress well if equal bytes stand together."""
    runs = columns["run"]
    place = (runs >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(runs), np.int64)
    edges = np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(runs))
    parts = [slice(a, b) for a, b in zip(edges.tolist(), edges[1:].tolist())]
    planes = [[x[p].view(np.uint8).reshape(-1, 8).T.tobytes() for p in parts] for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(place[edges[:-1]].astype(np.int32)), *[pa.array(x, pa.binary()) for x in planes]], ["place", *columns])


def _often(packed: DataFrame, least: int) -> DataFrame:
    """All hashes whose numbers add up to at least ``least``, with their sums and a source if there is one; one range is in memory at a time."""
    names = packed.columns[1:]

    def add(parts: list[tuple[bytes, ...]]) -> pa.RecordBatch:
        found = {name: np.concatenate([np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view(_KINDS[name]).ravel() for x in column])
                 for name, column in zip(names, zip(*parts, strict=True), strict=True)}
        first, sums = _sums(found["run"], found["n"])
        found = {name: x[first[sums >= least]].view(np.int64) for name, x in found.items()} | {"n": sums[sums >= least]}
        return pa.RecordBatch.from_pydict(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for place, *row in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                if place != current and parts:
                    yield add(parts)
                    parts = []
                current = place
                parts.append(row)
        if parts:
            yield add(parts)

    return packed.repartition("place").sortWithinPartitions("place").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the hashes in the column ``run``. It has BITMAP_BITS however many there are, so some others may pass too."""
    place = F.shiftrightunsigned("run", 65 - BITMAP_BITS.bit_length())
    table = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return bitmap.view(np.uint8)


def _frequent(parsed: DataFrame, length: int, least: int, bits: int, shorter: np.ndarray | None = None) -> np.ndarray:
    """A bitmap of the runs of ``length`` words that occur at least ``least`` times.

    Only runs whose two parts of one word less are in the bitmap ``shorter`` are counted.
    """
    shared = parsed.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "chunk", SLICE):
            found, weights, times = [], [], part.column("n").to_numpy()
            for lang, words, owned, row in _read(part):
                runs = _salted(words.runs(length), lang)
                wanted = owned[:len(runs)] & words.together(length)
                if length > 1:
                    known = _seen(shared.value, _salted(words.runs(length - 1), lang))
                    wanted &= known[:len(runs)] & known[1:len(runs) + 1]
                at = np.flatnonzero(wanted)
                found.append(runs[at])
                weights.append(times[row[at]])
            runs = np.concatenate(found)
            first, n = _sums(runs, np.concatenate(weights))
            if len(first):
                yield _packed(bits, run=runs[first], n=n)

    return _bitmap(_often(parsed.mapInArrow(run, "place int, run binary, n binary"), least))


def _seen(bitmap: np.ndarray, runs: np.ndarray) -> np.ndarray:
    places = (runs >> np.uint64(65 - BITMAP_BITS.bit_length())).astype(np.int64)
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _likely(words: Words, lang: str, owned: np.ndarray, frequent: tuple[np.ndarray, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where a run starts whose words, pairs and triples are all in the bitmaps, and its hash."""
    known = [_seen(bitmap, _salted(words.runs(i), lang)) & words.together(i) for i, bitmap in enumerate(frequent, 1)]
    for length in range(1, LONGEST + 1):
        runs, part = words.runs(length), min(length, len(known))
        wanted = owned[:len(runs)].copy()
        for i in range(length - part + 1):
            wanted &= known[part - 1][i:i + len(runs)]
        at = np.flatnonzero(wanted)
        yield length, at, _salted(runs[at], lang)


def _count(parsed: DataFrame, frequent: tuple[np.ndarray, ...], least: int, bits: int) -> DataFrame:
    """(run, n, source) of all frequent words and phrases by their hashes; ``source`` is the id of a chunk that has the phrase."""
    shared = parsed.sparkSession.sparkContext.broadcast(frequent)

    def merged(kept: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        runs, n, sources = map(np.concatenate, zip(*kept, strict=True))
        first, sums = _sums(runs, n)
        return runs[first], sums, sources[first]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []
        for part in text_slices(batches, "chunk", SLICE):
            times, ids = part.column("n").to_numpy(), part.column("id").to_numpy()
            for lang, words, owned, row in _read(part):
                for _, at, runs in _likely(words, lang, owned, shared.value):
                    first, n = _sums(runs, times[row[at]])
                    kept.append((runs[first], n, ids[row[at[first]]]))
            if sum(len(runs) for runs, _, _ in kept) >= KEEP_COUNTS:
                kept = [merged(kept)]
                if len(kept[0][0]) >= KEEP_COUNTS // 2:
                    yield _packed(bits, **dict(zip(_KINDS, kept.pop(), strict=True)))
        if kept:
            yield _packed(bits, **dict(zip(_KINDS, merged(kept), strict=True)))

    return _often(parsed.mapInArrow(run, "place int, run binary, n binary, source binary"), least)


def _worded(parsed: DataFrame, counts: DataFrame, frequent: tuple[np.ndarray, ...]) -> DataFrame:
    """(lang, phrase, length, a) of counted phrases, read from the chunks that their counts name."""
    wanted = _bitmap(counts.select(F.explode(F.array("source", F.expr("run ^ source"))).alias("run")))
    shared = parsed.sparkSession.sparkContext.broadcast((wanted, frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, frequent = shared.value
        for batch in batches:
            named = batch.filter(pa.array(_seen(wanted, batch.column("id").to_numpy().view(np.uint64))))
            for part in text_slices([named], "chunk", SLICE):
                ids = part.column("id").to_numpy().view(np.uint64)
                for lang, words, owned, row in _read(part):
                    for length, at, runs in _likely(words, lang, owned, frequent):
                        here = np.flatnonzero(_seen(wanted, runs ^ ids[row[at]]))
                        here = here[np.unique(runs[here], return_index=True)[1]]
                        found = [b" ".join(words.names[i:i + length]) for i in at[here].tolist()]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(runs[here].view(np.int64)), pa.array([lang] * len(found), pa.string()), pa.array(found, pa.string()),
                             pa.array([length] * len(found), pa.int32())], ["run", "lang", "phrase", "length"])

    wordings = parsed.mapInArrow(run, "run long, lang string, phrase string, length int").dropDuplicates(["run"])
    return wordings.join(counts.select("run", F.col("n").alias("a")), "run").drop("run")


def collocations(docs: DataFrame, top: int = 2_000, text: str = "text", lang: str = "lang", least: int = LEAST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of each language.

    A phrase has 2 to 5 words within one piece of a text and occurs ``a`` times,
    at least ``least``; n counts all words of its language. It is cut in two
    where that leaves it the lowest score 1000 * a * n / (l * r), rounded down,
    from the frequencies of both parts; the shorter first part wins a tie. A
    phrase that never occurs outside a longer one is dropped.

    A null text has no words and a null language is UNKNOWN. Repeated rows
    count as often as they occur. Equal scores are ranked by a, then by phrase.
    """
    limit_batches(docs.sparkSession)
    store = Stored(docs.sparkSession, "phrases")
    source = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).filter("text is not null")
    parsed = store.keep(dictionary(source), "dictionary")
    size = parsed.agg(F.sum(F.octet_length("chunk"))).first()[0] or 0
    bits = max(0, size // RANGE_BYTES).bit_length()
    words = _frequent(parsed, 1, least, bits)
    pairs = _frequent(parsed, 2, least, bits, words)
    triples = _frequent(parsed, 3, least, bits, pairs)
    frequent = words, pairs, triples
    named = parsed.withColumn("id", F.xxhash64("lang", "chunk", "tail"))
    counts = store.keep(_count(named, frequent, least, bits), "counts")
    phrases = store.keep(_worded(named, counts, frequent), "phrases")
    totals = parsed.groupBy("lang").agg(F.sum("words").alias("n"))
    return _rank(phrases, totals, top)


def _rank(frequent: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best phrases from the frequencies ``a`` of all frequent phrases and words."""
    candidates = frequent.filter("length > 1").withColumn("words", F.split("phrase", " "))

    def part(first: int | str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {first}, {length}), ' ')")

    inner = candidates.select("lang", "a", "words", "length", F.explode(F.expr("sequence(1, length)")).alias("at")).select(
        "lang", "a", "words", "length", "at", F.explode(F.expr("sequence(1, length - at + 1)")).alias("size")).filter("size > 1 and size < length")
    hidden = inner.select("lang", part("at", "size").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    cuts = candidates.select("lang", "phrase", "a", "words", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, "k").alias("left"), part("k + 1", "length - k").alias("right"))
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    # Products of counts pass 64 bits; 38 digits hold them exactly.
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = lowest.join(hidden, ["lang", "phrase"], "left").filter("within is null or within < a")
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
