"""Near-duplicate vectors within a label, by two cover trees walked side by side.

A node of a cover tree has a centre and the distance to its farthest point; its
children cover the same points with half the radius. Where LONELY points in a
row have no other within that radius, splitting stops. Two nodes are compared by
their centres: too far apart, and no pair below them is close; near enough, and
all pairs are; otherwise their children are compared. Every pair of vectors
with a cosine of at least the threshold is found, but a tight group is counted
as a whole and never written out as pairs.

A label with many vectors is cut into cells around a few of its vectors. Each
vector is a member of the cell whose centre is nearest, and visits every cell
that may hold a partner; cells too large for one task are cut into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.operators.components import components
from tradepost.llm.vectors import comparable, matrix
from tradepost.session import Stored

CELL_ROWS = 4_096
MAX_CELLS = 64
MAX_CUT_LABELS = 64
SMALL = 16
BLOCK = 512
LONELY = 32
SLACK = 1e-9


@dataclass
class Node:
    centre: int
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def _units(table: pa.Table) -> np.ndarray:
    points = matrix(table, "vector")
    return points / np.sqrt(np.einsum("ij,ij->i", points, points))[:, None]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def cover_tree(units: np.ndarray, rows: np.ndarray, radius: float = 2.0) -> Node:
    """A tree over unit vectors; all of ``rows`` lie within ``radius`` of the first."""
    away = _distances(units[rows], units[rows[:1]])[:, 0]
    node = Node(int(rows[0]), float(away.max()), rows)
    if len(rows) <= SMALL or node.radius <= SLACK:
        return node
    while radius / 2 >= node.radius:
        radius /= 2
    rest, single, lonely = rows, [], 0
    while len(rest):
        covered = _distances(units[rest], units[rest[:1]])[:, 0] <= radius / 2
        covered[0] = True
        group = rest[covered]
        if len(group) == 1:
            single.append(group)
            lonely += 1
        else:
            node.children.append(cover_tree(units, group, radius / 2))
            lonely = 0
        rest = rest[~covered]
        if lonely == LONELY:
            single.append(rest)
            break
    if single:  # a block comparison of scattered vectors is cheaper than a node for each
        points = np.concatenate(single)
        node.children.append(Node(int(points[0]), float(_distances(units[points], units[points[:1]]).max()), points))
    return node


class Links:
    """What two trees find: for each visitor how many members are close, and links that connect all close vectors."""

    def __init__(self, visitors: np.ndarray, visitor_ids: np.ndarray, members: np.ndarray, member_ids: np.ndarray, cosine: float) -> None:
        self.a, self.b, self.a_ids, self.b_ids = visitors, members, visitor_ids, member_ids
        self.cosine, self.limit = cosine, math.sqrt(max(0.0, 2.0 - 2.0 * cosine))
        self.counts = np.zeros(len(visitors), np.int64)
        self.left: list[np.ndarray] = []
        self.right: list[np.ndarray] = []

    def _link(self, left: np.ndarray, right: np.ndarray) -> None:
        self.left.append(left)
        self.right.append(right)

    def _all(self, a: np.ndarray, b: np.ndarray) -> None:
        ids_a, ids_b = self.a_ids[a], self.b_ids[b]
        self.counts[a] += len(b) - np.isin(ids_a, ids_b)
        both = np.concatenate([ids_a, ids_b])
        self._link(both, np.full(len(both), both.min()))

    def _each(self, a: np.ndarray, b: np.ndarray) -> None:
        ids_a, ids_b = self.a_ids[a], self.b_ids[b]
        close = (self.a[a] @ self.b[b].T >= self.cosine) & (ids_a[:, None] != ids_b)
        self.counts[a] += close.sum(axis=1)
        a, b = close.any(axis=1), close.any(axis=0)
        close, ids_a, ids_b = close[np.ix_(a, b)], ids_a[a], ids_b[b]
        low_a, low_b, none = ids_a.copy(), ids_b.copy(), np.iinfo(np.int64).max
        while len(ids_a):
            new_b = np.minimum(low_b, np.where(close, low_a[:, None], none).min(axis=0))
            new_a = np.minimum(low_a, np.where(close, new_b, none).min(axis=1))
            if (new_a == low_a).all() and (new_b == low_b).all():
                break
            low_a, low_b = new_a, new_b
        self._link(np.concatenate([ids_a, ids_b]), np.concatenate([low_a, low_b]))

    def walk(self, nodes_a: list[Node], nodes_b: list[Node]) -> None:
        todo = [(nodes_a, nodes_b)]
        while todo:
            some, others = todo.pop()
            reach_b = np.array([n.radius for n in others])
            centres_b = self.b[[n.centre for n in others]]
            for at in range(0, len(some), 1024):
                part = some[at:at + 1024]
                between = _distances(self.a[[n.centre for n in part]], centres_b)
                reach = np.array([n.radius for n in part])[:, None] + reach_b
                open_pairs = between <= reach + self.limit + SLACK
                for i, j in np.argwhere(open_pairs).tolist():
                    x, y = part[i], others[j]
                    if between[i, j] + reach[i, j] < self.limit - SLACK:
                        self._all(x.points, y.points)
                    elif len(x.points) * len(y.points) <= SMALL * SMALL or not (x.children or y.children):
                        for block in range(0, len(x.points), BLOCK):
                            self._each(x.points[block:block + BLOCK], y.points)
                    elif x.children and (x.radius >= y.radius or not y.children):
                        todo.append((x.children, [y]))
                    else:
                        todo.append(([x], y.children))


def _compare(members: pa.Table, visitors: pa.Table, cosine: float) -> pa.Table:
    """(vec_id, other, n_links): counts for visitors (other null), and links to connect (n_links 0)."""
    ids, others, counts = [np.zeros(0, np.int64)] * 3
    if len(members) and len(visitors):
        a, b = _units(visitors), _units(members)
        links = Links(a, visitors.column("vec_id").to_numpy(), b, members.column("vec_id").to_numpy(), cosine)
        links.walk([cover_tree(a, np.arange(len(a)))], [cover_tree(b, np.arange(len(b)))])
        left, right = np.concatenate([ids, *links.left]), np.concatenate([ids, *links.right])
        pairs = np.unique(np.stack([left, right])[:, left != right], axis=1)
        linked = links.counts > 0
        ids = np.concatenate([links.a_ids[linked], pairs[0]])
        others = np.concatenate([np.full(linked.sum(), -1), pairs[1]])
        counts = np.concatenate([links.counts[linked], np.zeros(pairs.shape[1], np.int64)])
    return pa.table({"vec_id": pa.array(ids, pa.int64()), "other": pa.array(others, pa.int64(), mask=counts > 0), "n_links": pa.array(counts, pa.int64())})


def gaps(centres: np.ndarray) -> np.ndarray:
    """The distance between each two centres, from their differences, as products lose the digits of small ones."""
    return np.array([np.linalg.norm(centres - c, axis=1) for c in centres])


def open_cells(units: np.ndarray, centres: np.ndarray, between: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector, and for each cell whether it may hold a vector within ``limit``.

    A partner of another cell lies beyond the plane midway between the two
    centres. Products of equal vectors can differ in their last digits from
    batch to batch, so a cell that is as near but for SLACK is open too.
    """
    near = units @ centres.T
    home = near.argmax(axis=1)
    return home, near.max(axis=1)[:, None] - near <= (limit + SLACK) * between[home] + SLACK


def _cells(rows: DataFrame, cosine: float) -> DataFrame:
    """Add home, the cell of each vector, and visits, all cells that may hold a close one."""
    group = ["label", "dims"]
    large = rows.groupBy(*group).agg(F.count("*").alias("n")).filter(F.col("n") > CELL_ROWS).orderBy(F.col("n").desc(), *group).limit(MAX_CUT_LABELS)
    slot = F.pmod(F.xxhash64("vec_id"), F.least(F.lit(MAX_CELLS), F.ceil(F.col("n") / CELL_ROWS)))
    chosen = rows.join(F.broadcast(large), group).groupBy(*group, slot.alias("slot")).agg(F.min_by("vector", "vec_id").alias("vector")).collect()
    centres: dict[tuple, np.ndarray] = {}
    for r in chosen:
        v = np.array(r["vector"], np.float64)
        centres.setdefault((r["label"], r["dims"]), []).append(v / np.sqrt(v @ v))
    centres = {k: np.unique(np.array(v), axis=0) for k, v in centres.items()}
    between = {k: gaps(c) for k, c in centres.items()}
    limit = math.sqrt(max(0.0, 2.0 - 2.0 * cosine))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, home, visits = pa.table(batch), np.zeros(batch.num_rows, np.int32), [[0]] * batch.num_rows
            keys = list(zip(batch.column("label").to_pylist(), batch.column("dims").to_pylist(), strict=True))
            for key in set(keys) & set(centres):
                at = np.array([i for i, k in enumerate(keys) if k == key])
                home[at], visited = open_cells(_units(table.take(at)), centres[key], between[key], limit)
                for i, cells in zip(at.tolist(), visited, strict=True):
                    visits[i] = np.nonzero(cells)[0].tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home), pa.array(visits, pa.list_(pa.int32()))], [*batch.schema.names, "home", "visits"])

    fields = ", ".join(f"{n} {t}" for n, t in rows.dtypes)
    return rows.mapInArrow(run, f"{fields}, home int, visits array<int>")


def near_duplicates(rows: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``cosine``. component_id is the smallest id reachable over links, the
    row's own included, and ``kept`` marks the rows that have it. A null label,
    and a null, zero or non-finite vector, links with nothing; nor do vectors
    of unequal length. Rows that share an id are not linked by it alone. A
    row that repeats another one counts once in n_links and is returned again.
    """
    spark = rows.sparkSession
    store = Stored(spark, "vector-duplicates")
    valid = comparable(rows.filter(F.col(label).isNotNull()), key, vector, label=F.col(label))
    placed = store.keep(_cells(valid, cosine), "cells")
    cell = ["label", "dims", "cell"]
    members = placed.select("label", "dims", F.col("home").alias("cell"), "vec_id", "vector")
    visitors = placed.select("label", "dims", F.explode("visits").alias("cell"), "vec_id", "vector")
    grid = members.groupBy(*cell).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("member_blocks")).join(
        visitors.groupBy(*cell).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("visitor_blocks")), cell)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(grid, cell).select(*cell, "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(own),
                                            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other))

    work = [*cell, "member", "visitor"]
    left, right = dealt(members, "member", "visitor"), dealt(visitors, "visitor", "member")
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from one table
    found = store.keep(left.groupBy(*work).cogroup(right.groupBy(*work)).applyInArrow(
        lambda a, b: _compare(a, b, cosine), "vec_id long, other long, n_links long"), "links")
    counts = found.filter("other is null").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(spark, found.filter("other is not null"), "vec_id", "other").select(F.col("node").alias("vec_id"), F.col("component").alias("component_id"))
    every = rows.select(F.col(key).cast("long").alias("vec_id"))
    return every.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
