"""Byte-pair encoding with word ends, and decoding, from a tokenizer file.

The file is the JSON form of the ``tokenizers`` library: a vocabulary, ranked
merges and an end-of-word suffix, over lower-cased NFC text whose white space
is dropped. Each short word is merged in one contiguous array of parts beside
an array of the ranks of neighbouring parts: find the least rank, delete that
boundary, refresh the two ranks next to it. Long words use a heap, as repeated
scans grow with the square of a word's length.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tradepost.llm.batches import as_text, limit_batches, text_slices
from tradepost.llm.memo import Memo

SHORT_WORD = 96
LATIN_END = "\u0250"
_NEVER = 1 << 60
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to Unicode


def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Encoder:
    """Encodes texts to ids and ids to text with one tokenizer file's content."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model, letters = spec["model"], byte_letters()
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + end] for c in letters]
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            self.rank[vocab[a], vocab[b]] = rank
            self.merged.append(vocab[a + b])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in chain(vocab.items(), self.special.items())}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern)
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.words = Memo(self.merge, longest=64)
        self.chunks = Memo(self._chunk, 500_000, longest=64)

    def merge(self, word: str) -> tuple[int, ...]:
        """The ids of one word."""
        data = word.encode()
        parts = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank = self.rank.get
        ranks = [rank(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == _NEVER:
                break
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), _NEVER)
        return tuple(parts)

    def _merge_long(self, parts: list[int]) -> tuple[int, ...]:
        """The same merges in the same order, with the ranks in a heap."""
        n = len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(self.rank[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.rank]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i] if parts[i] >= 0 else n
            if j >= n or self.rank.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := self.rank.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a))
        return tuple(p for p in parts if p >= 0)

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        """The ids of text without white space."""
        if max(chunk) < LATIN_END:
            words = self.pieces.findall(chunk.lower())
        else:  # case, composition and what counts as a letter depend on the Unicode version, so the library decides
            words = [w for w, _ in self.split.pre_tokenize_str(self.normal.normalize_str(chunk))]
        return tuple(chain.from_iterable(map(self.words.__getitem__, words)))

    def _plain(self, text: str) -> Iterable[int]:
        chunks = filter(None, regex.split(r"\s+", text)) if any(c in text for c in _SEPARATORS) else text.split()
        return chain.from_iterable(map(self.chunks.__getitem__, chunks))

    def encode(self, text: str) -> list[int]:
        if self.specials and self.specials.search(text):
            return [i for part in self.specials.split(text)
                    for i in ([self.special[part]] if part in self.special else self._plain(part))]
        return list(self._plain(text))

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens joined by blanks, special ones included; these files name no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder(content: str) -> Encoder:
    """One encoder per worker process, so that its memory of words serves all of its tasks."""
    return Encoder(content)


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) for every row; a null text is encoded as an empty one."""
    content = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(content.value)
        for part in text_slices(batches, "text"):
            ids = [bpe.encode(x) for x in as_text(part, "text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array([bpe.decode(x) for x in ids], pa.string())],
                ["doc_id", "ids", "decoded"])

    limit_batches(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): proof of an encoding without moving its tokens.

    ids_sha256 is of the decimal ids joined by blanks, decoded_sha256 of the
    decoded text in UTF-8, both in lowercase hex.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(content.value)
        decimal = Memo(str, 1 << 20)
        sha = hashlib.sha256
        for part in text_slices(batches, "text"):
            rows: list[tuple[int, str, str]] = []
            for x in as_text(part, "text"):
                ids = bpe.encode(x)
                rows.append((len(ids), sha(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             sha(bpe.decode(ids).encode()).hexdigest()))
            n, ids_hash, text_hash = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_hash), pa.array(text_hash)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    limit_batches(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
