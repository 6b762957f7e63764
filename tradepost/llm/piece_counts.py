"""Token counts of greedy word pieces, in one pass over each word.

A trie of the vocabulary has, at every node, a failure link to the node of the
longest text that is still open after popping the longest tokens before it,
and the number of tokens popped on the way. Following links and adding counts
gives the length of the longest-match-first split without ever going back in
the word or building its pieces. A word is split together with the mark before
it, which is a token of its own where no longer piece begins with it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.llm.batches import as_text, limit_batches, text_slices
from tradepost.llm.memo import Memo

WORD_START = "▁"


class PieceCounter:
    """Greedy splits of marked words; a character that no piece has counts as its UTF-8 bytes."""

    def __init__(self, pieces: Iterable[str]) -> None:
        pieces = set(pieces)
        # Every character of a longer piece can stand alone, if need be as bytes.
        size = {c: len(c.encode()) for p in pieces for c in p} | dict.fromkeys(pieces, 1)
        self.next: list[dict[str, int]] = [{}]
        self.size = [0]
        for piece, tokens in size.items():
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.size.append(0)
                node = self.next[node][c]
            self.size[node] = tokens
        self.fail = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for c, child in self.next[node].items():
                queue.append(child)
                if self.size[child]:
                    self.popped[child] = self.size[child]
                    continue
                link, count = self.fail[node], self.popped[node]
                while c not in self.next[link]:
                    count += self.popped[link]
                    link = self.fail[link]
                self.fail[child], self.popped[child] = self.next[link][c], count

    def count(self, word: str) -> int:
        """The number of tokens of a word with its mark."""
        node, total = 0, 0
        for c in WORD_START + word:
            while node and c not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
            if c in self.next[node]:
                node = self.next[node][c]
            else:
                total += len(c.encode())
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


def read_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece model that stand for text, the lone word mark included."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row; words are separated by white space, a null text has none."""
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Memo(PieceCounter(pieces.value).count, longest=64)
        for part in text_slices(batches, "text"):
            words = [x.split() for x in as_text(part, "text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(lengths.__getitem__, w)) for w in words], pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    limit_batches(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")
