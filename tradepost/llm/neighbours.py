"""Nearest neighbours by inner product, with a vantage-point tree for each shard of the vectors.

One more coordinate gives all stored vectors the same length; the largest
inner product is then the smallest distance, and triangle inequalities hold. A
tree node keeps its points by their distance from a vantage point. A side of
the node is skipped if even its closest possible point is farther away than the
worst neighbour found so far. ``relax`` multiplies that bound: 1 gives the exact
result, more skips sides that would rarely have held a neighbour.

Queries are dealt into blocks, and each pair of a block and a shard is one
task's work, so neither the queries nor the vectors need to fit one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepost.llm.vectors import comparable, matrix
from tradepost.session import Stored

SHARD_ROWS = 8_192
QUERY_ROWS = 4_096
LEAF_ROWS = 512
RELAX = 1.0
SLACK = 1e-10
MAX_PAIRS = 1 << 20


class VantageTree:
    """Points (rows) with their common length ``reach``, searched for many queries at once."""

    def __init__(self, points: np.ndarray, reach: float) -> None:
        self.points, self.square = points, reach * reach
        self.extra = np.sqrt(np.maximum(0.0, self.square - np.einsum("ij,ij->i", points, points)))
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF_ROWS:
            return (rows,)
        vantage = int(rows[0])
        inner = self.points[rows] @ self.points[vantage] + self.extra[rows] * self.extra[vantage]
        away = np.sqrt(np.maximum(0.0, 2 * self.square - 2 * inner))
        order, half = np.argsort(away, kind="stable"), len(rows) // 2
        near, far = order[:half], order[half:]
        return vantage, away[near[-1]], away[far[0]], self._build(rows[near]), self._build(rows[far])

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """For each query k rows and their inner products, unordered; -1 where there are fewer points."""
        self.queries, self.relax = queries, relax
        self.lengths = np.einsum("ij,ij->i", queries, queries)
        self.best = np.full((len(queries), k), -np.inf)
        self.at = np.full((len(queries), k), -1, np.int64)
        self._visit(self.root, np.arange(len(queries)))
        return self.at, self.best

    def reaching(self, queries: np.ndarray, floors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a row whose inner product is at least the query's floor, leaf by leaf."""
        lengths = np.einsum("ij,ij->i", queries, queries)
        worst = np.sqrt(np.maximum(0.0, lengths + self.square - 2 * floors))
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            node, who = todo.pop()
            if len(node) == 1:
                at, rows = np.nonzero(queries[who] @ self.points[node[0]].T >= floors[who, None])
                yield who[at], node[0][rows]
                continue
            vantage, inner, outer, near, far = node
            away = np.sqrt(np.maximum(0.0, lengths[who] + self.square - 2 * (queries[who] @ self.points[vantage])))
            for side, gap in ((near, away - inner), (far, outer - away)):
                visits = who[gap * self.relax <= worst[who] + 1e-9]
                if len(visits):
                    todo.append((side, visits))

    def _visit(self, node: tuple, who: np.ndarray) -> None:
        if not len(who):
            return
        if len(node) == 1:
            scores = np.hstack([self.best[who], self.queries[who] @ self.points[node[0]].T])
            places = np.hstack([self.at[who], np.broadcast_to(node[0], (len(who), len(node[0])))])
            k = self.best.shape[1]
            keep = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            self.best[who], self.at[who] = np.take_along_axis(scores, keep, 1), np.take_along_axis(places, keep, 1)
            return
        vantage, inner, outer, near, far = node
        away = np.sqrt(np.maximum(0.0, self.lengths[who] + self.square - 2 * (self.queries[who] @ self.points[vantage])))
        close = away < (inner + outer) / 2
        for side, first in ((near, close), (far, ~close)):
            self._visit(side, who[first])
        for side, late, gap in ((near, ~close, away - inner), (far, close, outer - away)):
            worst = np.sqrt(np.maximum(0.0, self.lengths[who] + self.square - 2 * self.best[who].min(axis=1)))
            self._visit(side, who[late & (gap * self.relax <= worst + 1e-9)])


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best pairs, best first, ties by the smaller id."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    begins = np.flatnonzero(np.diff(sorted_query, prepend=-1))
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[rank < k]


def _search_shard(stored: pa.Table, asked: pa.Table, k: int, relax: float) -> pa.Table:
    """The k best stored rows of every query; copies of a vector are searched once and then told apart by id.

    The tree's products may differ in their last digits from the score of a
    pair. They only say how far the k best can reach; what reaches that far is
    then compared by score and id.
    """
    found: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    if len(stored) and len(asked):
        ids, points = stored.column("vec_id").to_numpy(), matrix(stored, "vector")
        order = np.argsort(ids, kind="stable")
        ids, points = ids[order], points[order]
        distinct, group = np.unique(points, axis=0, return_inverse=True)
        by_group = np.argsort(group.ravel(), kind="stable")
        starts = np.append(0, np.cumsum(np.bincount(group.ravel())))
        least = ids[by_group[starts[:-1]]]
        queries, query_ids = matrix(asked, "vector"), asked.column("vec_id").to_numpy()
        reach = float(stored.column("reach")[0].as_py())
        tree = VantageTree(distinct, reach)
        _, best = tree.search(queries, k + 1, relax)
        slack = SLACK * reach * np.sqrt(np.einsum("ij,ij->i", queries, queries))
        rows, groups, exact = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for who, near in tree.reaching(queries, best.min(axis=1) - slack):
            rows, groups = np.concatenate([rows, who]), np.concatenate([groups, near])
            exact = np.concatenate([exact, np.einsum("ij,ij->i", queries[who], distinct[near])])
            if len(rows) > MAX_PAIRS:
                keep = _best(rows, least[groups], exact, k + 1)
                rows, groups, exact = rows[keep], groups[keep], exact[keep]
        keep = _best(rows, least[groups], exact, k + 1)
        rows, groups, exact = rows[keep], groups[keep], exact[keep]
        copies = np.minimum(starts[groups + 1] - starts[groups], k + 1)
        owner = np.repeat(np.arange(len(groups)), copies)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(copies) - copies, copies)
        vec, query, score = ids[by_group[starts[groups[owner]] + nth]], query_ids[rows[owner]], exact[owner]
        other = np.flatnonzero(vec != query)
        keep = other[_best(query[other], vec[other], score[other], k)]
        found = [query[keep], vec[keep], score[keep]]
    return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})


def nearest(rows: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            relax: float = RELAX) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row where ``is_query`` holds, its k nearest other rows.

    Nearest is the largest inner product, ties go to the smaller id, ranks
    start at 1. Null and all-zero vectors, and those with a null or infinite
    component, take no part; vectors of unequal length are never compared. Rows
    that repeat both id and vector take part once.
    """
    spark = rows.sparkSession
    store = Stored(spark, "neighbours")
    valid = store.keep(comparable(rows, key, vector, asked=F.coalesce(is_query, F.lit(False))), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    seen = valid.agg(F.count("*").alias("n"), F.count_if("asked").alias("q"), F.max(F.sqrt(square)).alias("reach")).first()
    shards, blocks = max(1, -(-seen["n"] // SHARD_ROWS)), max(1, -(-seen["q"] // QUERY_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    deal = F.xxhash64("vec_id")
    stored = valid.select("vec_id", "vector", "dims", F.lit(seen["reach"]).cast("double").alias("reach"),
                          F.pmod(deal, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = valid.filter("asked").select("vec_id", "vector", "dims", F.pmod(deal, F.lit(blocks)).cast("int").alias("block"), every(shards).alias("shard"))
    parts = stored.groupBy("dims", "shard", "block").cogroup(asked.groupBy("dims", "shard", "block")).applyInArrow(
        lambda a, b: _search_shard(a, b, k, relax), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return parts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
