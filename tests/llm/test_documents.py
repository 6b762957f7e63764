"""Operators on documents against brute force, over small rows made up for the test."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradepost.llm import bpe, licenses, packing, passages, piece_counts, simhash, toxicity

SCHEMA = "doc_id long, text string, n_words string, fingerprint int"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé ,.", k=rng.randint(1, 7))).strip() or "x" for _ in range(400)]
    out = [" ".join(rng.choices(words, k=rng.choice([1, 2, 12, 13, 14, 60, 200]))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=30))
    out += [f"{a} {shared}\n{b}" for a, b in zip(out[:8], out[8:16])]
    out += [out[3], out[3], out[20] + " end", "", None, " \n\t ", "one", "Σίσυφος İstanbul ½ 日本語 \x1c <|endoftext|> it'll", "z" * 20_000, "All rights reserved. " * 300]
    for i in range(90):  # near copies of one text
        changed = out[30].split()
        changed[i % len(changed)] = f"w{i}"
        out.append(" ".join(changed))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The clashing column names must not matter."""
    rows = [(10 * i, t, "other", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[3], None, None)], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_simhash_groups_equal_brute_force(spark, docs, texts):
    prints = {10 * i: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[b], changed = group[a], True
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows if r.doc_id is not None}
    assert got == {d: (prints[d], group[d]) for d in prints}
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*group.values(), None}
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    rng = random.Random(1)
    base = rng.getrandbits(63)
    prints = sorted({base ^ (1 << a) ^ (1 << b) ^ (1 << c) for a, b, c in (rng.sample(range(40), 3) for _ in range(150))})
    frame = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, rep long")

    def groups():
        root = list(range(len(prints)))
        for r in simhash.close_links(frame, 2).collect():
            assert (prints[r.a] ^ prints[r.b]).bit_count() <= 2
            low, high = sorted((root[r.a], root[r.b]))
            root = [low if x == high else x for x in root]
        return root

    whole = groups()
    monkeypatch.setattr(simhash, "CROWD", 3)
    assert groups() == whole


def test_passages_equal_brute_force(spark, docs, texts):
    words = {10 * i: (t or "").encode().split() for i, t in enumerate(texts)}
    first = {}
    for d, w in words.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), d)
    want = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < d for j in range(i, i + 13)}
        want[d] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    rows = passages.remove_repeats(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in rows if r.doc_id is not None} == want
    assert any(r.n_removed for r in rows) and all(r.text == texts[r.doc_id // 10] for r in rows if r.doc_id and not r.n_removed)
    assert passages.remove_repeats(empty(spark)).count() == 0


def test_encoding_equals_the_library(spark, docs, texts):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    want = {10 * i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    rows = [r for r in bpe.encode_documents(docs, vocabulary("word_bpe_49k.json")).collect() if r.doc_id is not None]
    assert {r.doc_id: r.ids for r in rows} == want
    assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in rows)
    digests = bpe.encoding_digests(docs, vocabulary("word_bpe_49k.json")).filter("doc_id is not null").collect()
    assert {r.doc_id: r.ids_sha256 for r in digests} == {
        d: hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest() for d, ids in want.items()}


def test_piece_counts_equal_a_plain_greedy_split(spark, docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    longest = max(map(len, pieces))

    def split(word):
        out, at = [], 0
        while at < len(word):
            end = next((e for e in range(min(len(word), at + longest), at, -1) if word[at:e] in pieces), None)
            out += [word[at:end]] if end else [f"<0x{b:02X}>" for b in word[at].encode()]
            at = end or at + 1
        return out

    assert split("▁1990") == ["▁", "1", "9", "9", "0"]
    more = ["1990", "2024-05-01", "北京大学出版社", "Ωμέγα édition", "a▁b ▁▁▁ 🜚x\U0001f9ff"]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame([(-i, t) for i, t in enumerate(more, 1)], "doc_id long, text string"))
    rows = piece_counts.count_tokens(frame, vocabulary("piece_bpe_32k.model")).filter("doc_id is not null").collect()
    want = {10 * i: t for i, t in enumerate(texts)} | {-i: t for i, t in enumerate(more, 1)}
    got = {r.doc_id: r.n_tokens for r in rows}
    assert got == {i: sum(len(split("▁" + w)) for w in (t or "").split()) for i, t in want.items()}
    assert [got[-1], got[-2], got[-3]] == [5, 11, 8]


def test_packing_holds_every_id_once(spark, docs, texts):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    packed = packing.pack(docs, vocabulary("byte_bpe_50k.json"), length=64, with_ids=True)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids))
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        got = b"".join(bytes(r.ids) for r in sorted(pieces[10 * i], key=lambda r: r.start))
        assert got == (ids if i != 5 else got) and len(got) == len(ids) * (2 if i == 5 else 1)
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 64
    for r in packing.sequences(packed, 64).collect():
        assert len(r.ids) == 4 * (r.n_tokens if r.n_tokens.bit_count() == 1 else 64)
    assert packing.pack(empty(spark), vocabulary("byte_bpe_50k.json")).count() == 0


def test_repeated_rows_are_packed_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    docs = spark.range(600).select(F.lit(None).cast("long").alias("doc_id"), F.lit("").alias("text"))
    rows = packing.pack(docs, vocabulary("byte_bpe_50k.json"), length=64).collect()
    assert len(rows) == 600 and max(Counter(r.sequence_id >> 32 for r in rows).values()) <= 100


def test_licence_templates(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, "licensed under the terms of the apache license"),
            (3, "licensed under the blue apache license"), (4, "CC-BY cc by; ALL rights\nreserved"), (5, None), (6, ""),
            (7, "all rights all rights reserved")]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].template_labels for i in (1, 2, 3)] == [["apache-notice"], ["apache-notice"], []]
    assert (found[4].places, found[4].phrase_labels, found[4].n_words) == ([0, 2, 4], ["cc-by", "reserved"], 7)
    assert found[5].n_words == found[6].n_words == 0 and found[7].places == [2]
    gap = licenses.compile_templates({"x": "by <<var;words=2>> for all"})
    said = [s.encode().split() for s in ("by for all", "by a b for all", "by a b c for all")]
    assert [gap.labels_at(w, 0) for w in said] == [{"x"}, {"x"}, set()]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    plain, rude = [f"word{i}" for i in range(300)], ["grubling", "snorkish", "blatherer"]  # invented insults
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        words = rng.choices(plain, k=rng.randint(5, 80)) + (rng.choices(rude, k=3) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "y " * 50_000)], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score(docs, known.filter(~toxicity.held_out("doc_id"))).withColumn("held_out", toxicity.held_out("doc_id")).collect()
    assert len(scored) == 603 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= toxicity.THRESHOLD) == (r.doc_id % 6 == 0) for r in scored if r.held_out and r.doc_id < 600)
    assert {r.score for r in toxicity.score(docs, known.limit(0)).collect()} == {0.0}


def test_neighbours_are_the_nearest_by_all_words(monkeypatch):
    rng = random.Random(3)
    words = [f"{a}{b}".encode() for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    topics = [words[100 * i:] + words[:100 * i] for i in range(4)]
    texts = [Counter(rng.choices(topics[j % 4], [1 / (i + 1) for i in range(400)], k=rng.randint(1, 60))) for j in range(700)]
    examples = pa.table({"doc_id": range(700), "toxic": pa.array([i % 2 for i in range(700)], pa.int32()),
                         "words": pa.array(map(list, texts), pa.list_(pa.binary())), "counts": pa.array([list(t.values()) for t in texts], pa.list_(pa.int32()))})
    index = toxicity.Index.build(examples)
    assert 0 < len(index.peaks) < len(index.number)
    opened = []
    add = toxicity.Index.open
    monkeypatch.setattr(toxicity, "FIRST", 2)
    monkeypatch.setattr(toxicity.Index, "open", lambda self, dense, scores, blocks: opened.append(blocks.mean()) or add(self, dense, scores, blocks))

    def unit(text):
        v = {w: (1 + math.log(n)) * index.weights[index.number.get(w, -1)] for w, n in text.items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        return {w: x / norm for w, x in v.items()}

    units = [unit(t) for t in texts]
    queries = [*texts[:80], texts[3] + Counter([b"unheard"])]
    *found, nothing = index.nearest([*queries, Counter()], 15)
    assert not len(nothing[0]) and sum(opened) < 0.9
    for text, (places, near) in zip(queries, found, strict=True):
        v = unit(text)
        every = [sum(x * u.get(w, 0) for w, x in v.items()) for u in units]
        assert np.allclose(near, sorted(every, reverse=True)[:15], atol=2e-5)
        assert np.allclose(near, [every[i] for i in index.ids[places]], atol=2e-5)


def test_evidence_of_harmless_documents_follows_their_words(spark):
    topics = [[f"{name}{c}" for c in "abcdefghij"] for name in ("garden", "engine", "violin")]
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(topics[i % 3], k=12) + ["snorkish"] * (i % 10 == 9))) for i in range(300)]  # an invented insult
    docs = spark.createDataFrame([*rows, (900, "")], "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 10 == 9)) for i in range(150)], "doc_id long, toxic int")
    found = {r.doc_id: r.evidence for r in toxicity.score(docs, known).collect()}
    assert found.pop(900) == []
    assert all(len(e) == 3 and {x % 3 for x in e} == {i % 3} for i, e in found.items() if i % 10 != 9)


def test_null_ids_do_not_matter_to_the_held_out_quarter(spark):
    rows = spark.range(50).select("id", toxicity.held_out("id").alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in rows)
    assert spark.range(1).select(toxicity.held_out(F.lit(None)).alias("h")).first().h is None
