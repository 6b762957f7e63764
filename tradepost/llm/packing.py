"""Packing tokenized documents into training sequences of one length.

A document's ids, followed by an end id, are cut into pieces of at most the
sequence length. Pieces are dealt at random into groups of about GROUP_PIECES,
and each group is packed on its own by first-fit decreasing: the longest piece
first, each into the first sequence with room for it, found in a tournament
tree whose inner nodes hold the most room below them. Only lengths and
checksums are moved between machines, not tokens.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradepost.llm.batches import as_text, limit_batches, text_slices
from tradepost.llm.bpe import byte_letters, read_file
from tradepost.session import Stored

GROUP_PIECES = 16_384
END_ID = 0
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Byte-level BPE ids of a text, as little-endian unsigned 32-bit numbers."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        of_letter = {c: b for b, c in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(of_letter[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

        self.content, self.patient = content, None

    def encode(self, text: str) -> bytes:
        try:
            ids = self.bpe.encode(text, allowed_special="all")
        except ValueError:  # its pattern fails on runs of about a million blanks; a slower encoder with equal ids does not
            self.patient = self.patient or Tokenizer.from_str(self.content)
            ids = self.patient.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def byte_encoder(content: str) -> ByteEncoder:
    return ByteEncoder(content)


def pieces(docs: DataFrame, vocabulary: str, length: int, key: str = "doc_id", text: str = "text",
           with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens and, if asked for, ids (binary)."""
    content = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    names = [x.split(" ")[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_encoder(content.value)
        end = END_ID.to_bytes(4, "little")
        for part in text_slices(batches, "text"):
            rows: list[tuple] = []
            for doc, x in zip(part.column("doc_id").to_pylist(), as_text(part, "text"), strict=True):
                ids = bpe.encode(x) + end
                for at in range(0, len(ids), 4 * length):
                    cut = ids[at:at + 4 * length]
                    rows.append((doc, at // 4, len(cut) // 4, zlib.crc32(cut), len(ids) // 4, cut)[:len(names)])
            kinds = [pa.int64()] * 5 + [pa.binary()] * with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    limit_batches(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size and its offset there; ties keep the given order."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(docs: DataFrame, vocabulary: str, length: int = 1024, key: str = "doc_id", text: str = "text",
         with_ids: bool = False) -> DataFrame:
    """Every piece with its place: the columns of ``pieces``, sequence_id and offset.

    Offsets within a sequence have no gaps. A null or empty text is one piece
    that holds only the end id. Repeated rows are packed as often as they occur.
    """
    # The number is drawn per row, as rows may repeat in every column, and stored, as a second draw could differ.
    drawn = pieces(docs, vocabulary, length, key, text, with_ids).withColumn("part", (F.rand(0) * (1 << 31)).cast("int"))
    found = Stored(docs.sparkSession, "packing").keep(drawn, "pieces")
    groups = max(1, -(-found.count() // GROUP_PIECES))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), length)
        first = table.column("part")[0].as_py() << 32
        return table.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets)).drop_columns("part")

    schema = ", ".join(f"{n} {'long' if t == 'bigint' else t}" for n, t in found.drop("part").dtypes) + ", sequence_id long, offset long"
    return found.withColumn("part", F.col("part") % groups).groupBy("part").applyInArrow(place, schema)


def sequences(packed: DataFrame, length: int = 1024) -> DataFrame:
    """(sequence_id, n_tokens, ids) from pieces packed with their ids, ready for training.

    ids holds little-endian unsigned 32-bit numbers, padded with the end id to
    ``length`` unless their number is a power of two.
    """
    whole = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.unhex(F.concat_ws("", F.transform("parts", lambda p: F.hex(p["ids"]))))
    padded = F.when(F.bit_count("n_tokens") == 1, joined).otherwise(
        F.unhex(F.rpad(F.hex(joined), 8 * length, END_ID.to_bytes(4, "little").hex())))
    return whole.select("sequence_id", "n_tokens", padded.alias("ids"))
