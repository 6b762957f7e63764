"""Licence wording found by template markup.

A template is licence text in which ``<<beginOptional>> ... <<endOptional>>``
encloses words that may be missing and ``<<var;words=N>>`` stands for up to N
words that may be anything, such as names. Templates are compiled together into
one automaton over words; a place matches only if all mandatory words stand
there in order. A word is a run of letters and digits, A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.llm.batches import as_bytes, limit_batches, text_slices

#: Phrases that name a licence or reserve rights, and the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices and licence texts with their markup, by label.
TEMPLATES = {
    "apache-notice": "licensed under <<beginOptional>>the terms of<<endOptional>> the apache license "
                     "<<beginOptional>>version 2 0<<endOptional>>",
    "mit-notice": "<<beginOptional>>is<<endOptional>> released under <<beginOptional>>the terms of<<endOptional>> the mit license",
    "gpl-notice": "licensed under the <<beginOptional>>terms of the<<endOptional>> <<beginOptional>>gnu<<endOptional>> "
                  "<<beginOptional>>lesser<<endOptional>> general public license <<beginOptional>>version <<var;words=1>><<endOptional>>",
    "cc-notice": "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>creative commons<<endOptional>> cc by "
                 "<<beginOptional>>nc<<endOptional>> <<beginOptional>>sa<<endOptional>> <<beginOptional>>nd<<endOptional>> "
                 "<<var;words=2>>",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction including without limitation the "
           "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
           "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
           "and this permission notice <<beginOptional>>including the next paragraph<<endOptional>> shall be included in all "
           "copies or substantial portions of the software",
    "isc": "permission to use copy modify and <<beginOptional>>or<<endOptional>> distribute this software for any purpose with "
           "or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met <<beginOptional>>1<<endOptional>> redistributions of source code must retain the above "
           "copyright notice this list of conditions and the following disclaimer <<beginOptional>>2<<endOptional>> "
           "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
           "disclaimer in the documentation and or other materials provided with the distribution",
}
#: How sure a finding makes us that the text states its terms: a phrase alone, a notice, a licence's own text.
PHRASE_SCORE, NOTICE_SCORE, TEXT_SCORE = 0.6, 0.9, 1.0

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+))>>|([^\s<]+)")
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass
class Automaton:
    """States with word edges, edges for any word, and free moves; ``accepts`` names the template that ends there."""

    edges: list[dict[bytes, list[int]]] = field(default_factory=lambda: [{}])
    any_word: list[list[int]] = field(default_factory=lambda: [[]])
    free: list[list[int]] = field(default_factory=lambda: [[]])
    accepts: dict[int, str] = field(default_factory=dict)

    def _state(self) -> int:
        self.edges.append({})
        self.any_word.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, label: str, template: str) -> None:
        at, opened = self._state(), []
        self.free[0].append(at)
        for mark, words, word in _MARKUP.findall(template):
            if word:
                after = self._state()
                self.edges[at].setdefault(word.encode(), []).append(after)
                at = after
            elif mark == "beginOptional":
                opened.append(at)
            elif mark == "endOptional":
                after = self._state()
                self.free[at].append(after)
                self.free[opened.pop()].append(after)
                at = after
            else:
                end = self._state()
                for _ in range(int(words)):
                    self.free[at].append(end)
                    after = self._state()
                    self.any_word[at].append(after)
                    at = after
                self.free[at].append(end)
                at = end
        self.accepts[at] = label

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def first_words(self) -> frozenset[bytes]:
        return frozenset(w for s in self._reach({0}) for w in self.edges[s])

    def labels_at(self, words: list[bytes], start: int) -> set[str]:
        """The templates whose wording stands at this place."""
        found, states = set(), self._reach({0})
        for at in range(start, len(words) + 1):
            found.update(self.accepts[s] for s in states if s in self.accepts)
            if at == len(words):
                break
            states = self._reach({t for s in states for t in (*self.edges[s].get(words[at], ()), *self.any_word[s])})
            if not states:
                break
        return found


def compile_templates(templates: dict[str, str]) -> Automaton:
    automaton = Automaton()
    for label, template in templates.items():
        automaton.add(label, template)
    return automaton


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
         templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row per document: what it says about licences, and where.

    doc_id; n_words; places: the starts, in words from 0, at which a phrase of
    ``phrases`` stands, ascending; phrase_labels and template_labels: sorted
    labels found; score. A null text has no words. A place where two phrases
    start counts twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = compile_templates({f"phrase:{p}": p for p in phrases} | templates)
        starts = both.first_words()
        for part in text_slices(batches, "text"):
            rows = []
            for x in as_bytes(part, "text"):
                words = x.translate(_WORDS).split()
                places, named, matched = [], set(), set()
                for i in [i for i, w in enumerate(words) if w in starts]:
                    for label in both.labels_at(words, i):
                        if label.startswith("phrase:"):
                            places.append(i)
                            named.add(phrases[label[7:]])
                        else:
                            matched.add(label)
                score = max([0.0, PHRASE_SCORE * bool(named),
                             *(NOTICE_SCORE if t.endswith("-notice") else TEXT_SCORE for t in matched)])
                rows.append((len(words), places, sorted(named), sorted(matched), score))
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns],
                                             ["doc_id", "n_words", "places", "phrase_labels", "template_labels", "score"])

    limit_batches(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, n_words long, places array<long>, phrase_labels array<string>, template_labels array<string>, score double")
