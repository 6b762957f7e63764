"""SimHash near-duplicates: one 64-bit fingerprint per document, close fingerprints linked.

A fingerprint bit is 1 if more than half of the document's word shingles have
that bit in their XXH64. Fingerprints that differ in at most ``max_distance``
bits are linked. They are cut into ``max_distance + 2`` blocks; the differing
bits spoil at most ``max_distance`` of them, so any close pair agrees on two
whole blocks, and only fingerprints that share two blocks are compared.

Work is done on distinct fingerprints, so copies cost nothing. A pair of
blocks shared by more than CROWD fingerprints (a large group of near copies)
is not joined with itself: each of its members is filed under itself and every
fingerprint half the distance away. Members filed together are close, and
every close pair is filed together at least once, so the links stay whole
while the rows grow with the members and not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.llm.batches import as_bytes, limit_batches, text_slices
from tradepost.operators.components import components
from tradepost.session import Stored

SEED = 42
CROWD = 64
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words between ASCII white space, repeats count."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    if n == 1:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *stops[: n - 1].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (stops[shingle - 1:] - 1).tolist(), strict=True)]
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        part = np.array(hashes[at:at + _CHUNK], "<u8")
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values = np.array([fingerprint(x, shingle) for x in as_bytes(part, "text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values)], ["doc_id", "fingerprint"])

    limit_batches(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _blocks(max_distance: int) -> list[int]:
    """Masks of two blocks each, as signed longs."""
    n = max_distance + 2
    cuts = [64 * i // n for i in range(n + 1)]
    single = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    return [_signed(a | b) for a, b in combinations(single, 2)]


def _flips(value: Column, flips: int) -> Column:
    """An array of the value and all values with up to ``flips`` bits changed."""
    masks = [_signed(sum(1 << b for b in bits)) for k in range(flips + 1) for bits in combinations(range(64), k)]
    return F.transform(F.array(*[F.lit(m) for m in masks]), lambda m: value.bitwiseXOR(m))


def close_links(groups: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between the ``rep`` of fingerprints at most ``max_distance`` bits apart.

    Of a crowded pair of blocks it returns links through which all its close
    members are connected; every link returned joins close fingerprints.
    """
    masks = F.array(*[F.lit(m) for m in _blocks(max_distance)])
    filed = groups.select("fingerprint", "rep", F.posexplode(masks).alias("slot", "mask")).select(
        "fingerprint", "rep", "slot", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block"), "mask")
    sizes = filed.groupBy("slot", "block").agg(F.count("*").alias("members")).filter("members > 1")
    shared = filed.join(sizes, ["slot", "block"])
    few, crowd = shared.filter(F.col("members") <= CROWD), shared.filter(F.col("members") > CROWD)
    other = few.select("slot", "block", F.col("fingerprint").alias("other"), F.col("rep").alias("b"))
    pairs = (few.join(other, ["slot", "block"]).filter("fingerprint < other")
             .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance)
             .select(F.col("rep").alias("a"), "b"))
    near = F.explode(_flips(F.col("fingerprint"), max_distance // 2)).alias("middle")
    middles = (crowd.select("rep", "slot", "block", "mask", near)
               .filter(F.col("middle").bitwiseAND(F.col("mask")) == F.col("block"))
               .groupBy("slot", "block", "middle").agg(F.collect_list("rep").alias("reps")).filter(F.size("reps") > 1)
               .select(F.explode("reps").alias("a"), F.array_min("reps").alias("b")).filter("a <> b"))
    return pairs.unionByName(middles)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id.

    component_id is the smallest doc_id reachable over links, the document's
    own included. A null or empty text has fingerprint zero and links like any
    other. Rows with a null key, and repeated rows, stay as they are; a null
    key is never a component's id unless all of its documents have none.
    ``max_distance`` must be even.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    spark: SparkSession = docs.sparkSession
    store = Stored(spark, "simhash")
    found = store.keep(fingerprints(docs, key, text, shingle), "fingerprints")
    groups = store.keep(found.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "groups")
    linked = components(spark, close_links(groups.filter("rep is not null"), max_distance), "a", "b")
    named = groups.join(linked, groups["rep"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
               max_distance: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest key.

    All columns stay. Documents with a null key cannot be compared and stay.
    """
    groups = near_duplicates(docs.filter(F.col(key).isNotNull()), key, text, shingle, max_distance)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(dropped, key, "left_anti").select(*docs.columns)
