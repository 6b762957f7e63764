"""Ties, repeated rows, split control strings and very long texts, all made up for the test."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tradepost.llm import chat, neighbours, packing, passages, vector_duplicates
from tradepost.llm.memo import Memo


def test_ties_go_to_the_smaller_id_and_repeated_rows_count_once(spark):
    rng = np.random.default_rng(2)
    rows = [(0, [1.0, 0.0, 0.0, 0.0], "a")] + [(100 + i, [0.5, *rng.normal(size=3).round(3).tolist()], "a") for i in range(59)]
    frame = spark.createDataFrame([*rows, rows[0], rows[5]], "vec_id long, embedding array<double>, label string")
    got = sorted(neighbours.nearest(frame, frame["vec_id"] == 0, k=5).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(i + 1, 100 + i, 0.5) for i in range(5)]
    copies = spark.createDataFrame([rows[0], rows[0], rows[0], (7, rows[0][1], "a")], frame.schema)
    assert {(r["vec_id"], r["n_links"]) for r in vector_duplicates.near_duplicates(copies).collect()} == {(0, 1), (7, 1)}


def test_scattered_vectors_and_groups_are_all_compared():
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(700, 16)), np.repeat(rng.normal(size=(40, 16)), 5, axis=0) + rng.normal(size=(200, 16)) * 0.03])
    points = points[rng.permutation(len(points))]
    table = pa.table({"vec_id": np.arange(900), "vector": pa.array(list(points))})
    found = vector_duplicates._compare(table, table, 0.98).to_pydict()
    units = points / np.linalg.norm(points, axis=1)[:, None]
    counts = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert {i: n for i, n in zip(found["vec_id"], found["n_links"], strict=True) if n} == {i: n for i, n in enumerate(counts.tolist()) if n}


def test_control_strings_split_between_parts_are_escaped(spark):
    parts = [("text", "a <", None, 0), ("smell", "x", None, 0), ("text", "|end|> [IN", None, 0), ("text", "ST]", None, 0), ("image", None, "p", 1), ("text", "<", None, 0)]
    row = chat.format_turns(spark.createDataFrame([("user", parts)], f"role string, content {chat.PARTS}")).first()
    assert row.formatted == "<|turn|>user<|says|>a <\\|end|> [\\INST]<|image:4|><<|end|>"


def test_a_million_blanks_are_encoded():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        content = f.read()
    text = "a" + " " * 1_000_000 + "b"
    ids = np.frombuffer(packing.ByteEncoder(content).encode(text), "<u4")
    assert ids.tolist() == Tokenizer.from_str(content).encode(text, add_special_tokens=False).ids


def test_only_short_keys_are_remembered():
    memo = Memo(len, longest=3)
    assert [memo[x] for x in ("abc", "abcd", "abcd")] == [3, 4, 4] and list(memo) == ["abc"]


def test_passages_allow_any_column_name(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage, 5, 6, 7, 8), (2, f"new {passage}", 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc_key int, hashes int, own_key int, found_key int")
    got = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert got[1].text == passage and got[2].text == "new" and got[2].n_removed == 20
    assert (got[2].doc_key, got[2].hashes, got[2].own_key, got[2].found_key) == (5, 6, 7, 8)
