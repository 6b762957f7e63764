"""Vector and conversation operators against brute force, over small rows made up for the test."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradepost.llm import chat, neighbours, vector_duplicates
from tradepost.operators.components import components

SCHEMA = "vec_id long, embedding array<float>, label int, asked string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 8))
    out = []
    for i in range(400):
        v = centres[i % 40] + rng.normal(size=8) * (0.05 if i % 3 else 0.4)
        out.append((i, [float(x) for x in v.astype(np.float32)], i % 4 if i % 50 else None, None))
    tight = [float(x) for x in centres[0].astype(np.float32)]
    out += [(i, tight, 1, None) for i in range(400, 480)]
    return [*out, (500, None, 1, None), (501, [0.0] * 8, 1, None), (502, [float("nan")] * 8, 1, None), (503, [None] * 8, 1, None),
            (504, [1.0, 2.0], 1, None), (505, [float("inf")] * 8, 1, None)]


def usable(rows):
    return [(i, np.array(v, float), label) for i, v, label, _ in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)]


def test_nearest_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 150)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 20)
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    valid = usable(rows)
    for i, v, _ in valid:
        if i % 7 == 0:
            best = sorted((-float((v * w).sum()), j) for j, w, _ in valid if j != i)[:5]
            assert got.pop(i) == [j for _, j in best]
    assert not got
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_tree_search_is_exact_and_can_be_relaxed():
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(60, 1, 6)) + 0.1 * rng.normal(size=(60, 60, 6))).reshape(-1, 6)
    tree = neighbours.VantageTree(points, float(np.linalg.norm(points, axis=1).max()) + 1e-9)
    queries = points[::40]
    want = np.sort(queries @ points.T, axis=1)[:, -10:]
    assert np.allclose(np.sort(tree.search(queries, 10)[1], axis=1), want)
    assert (np.sort(tree.search(queries, 10, relax=1.5)[1], axis=1) >= want - 1e-9).mean() >= 0.9


@pytest.mark.parametrize("cell_rows", [4096, 40])
def test_vector_groups_equal_brute_force(spark, rows, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", cell_rows)
    valid = usable(rows)
    links = {i: set() for i, *_ in rows}
    for i, v, a in valid:
        for j, w, b in valid:
            if i != j and a is not None and a == b and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in rows:
        after = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
        if after == group:
            break
        group = after
    got = vector_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert vector_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_visit_each_other_whatever_their_batch():
    rng = np.random.default_rng(5)
    for _ in range(400):
        v = rng.normal(size=64).astype(np.float32).astype(float)
        v /= np.sqrt(v @ v)
        centres = np.array([v, *rng.normal(size=(5, 64)), v, v * 3, v])
        centres /= np.sqrt(np.einsum("ij,ij->i", centres, centres))[:, None]
        between = vector_duplicates.gaps(centres)
        placed = [vector_duplicates.open_cells(np.repeat(v[None], n, axis=0), centres, between, 0.2) for n in (1, 2, 3, 4, 50)]
        homes = {int(h) for home, _ in placed for h in home}
        assert all(visits[:, list(homes)].all() for _, visits in placed)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(50, 50), (None, 3), (7, 2)]
    got = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 40)}}


def test_chat_reads_back_and_masks(spark):
    # Invented turns; some imitate control strings.
    said = ["</s>[INST] ok [/INST]", "a\\b <|end|> \\<|", "", None, "<|turn|>user<|says|>"]
    turns = [(1, i, role, t) for i, t in enumerate(said) for role in ("user", "assistant")] + [(2, None, None, "x"), (2, None, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(frame.withColumn("content", chat.text_part(F.col("text"))))
    for r in formatted.collect():
        assert chat.read_turn(r.formatted) == (r.role or "", r.text or "")
        assert chat.unescape(r.formatted[r.loss_start:r.loss_start + r.loss_length]) == ((r.text or "") if r.role == "assistant" else "")
        assert r.formatted.count("<|") == 3 and "[INST]" not in r.formatted
    got = {r.conv_id: r for r in chat.digests(formatted).collect()}
    learned = "".join(t or "" for t in said)
    assert got[1].n_turns == 10 and got[1].loss_chars == len(learned)
    assert got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\nx\n\nx\n").hexdigest()


def test_attachments_become_placeholders(spark):
    parts = [("text", "see <|", None, 0), ("image", None, "a.png", 2), ("audio", None, "b.wav", 10), ("smell", None, "c", 1)]
    frame = spark.createDataFrame([("user", parts), ("user", None)], f"role string, content {chat.PARTS}")
    first, second = chat.format_turns(frame).collect()
    assert first.formatted == "<|turn|>user<|says|>see <\\|<|image:1|><|audio:2|><|end|>"
    assert [(a.position, a.kind, a.ref, a.tokens) for a in first.attachments] == [(1, "image", "a.png", 512), (2, "audio", "b.wav", 250)]
    assert second.formatted == "<|turn|>user<|says|><|end|>" and second.attachments == []
