"""Connected components of a graph that is far larger than one machine.

Each pass replaces the links by two kinds of stars: every node hands its
larger neighbours, then its smaller ones, to the smallest node it knows. The
graph never gains links, and a chain of n nodes is flat after about log n
passes. Passes are written to the shared folder, so a lost executor repeats
one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.session import Stored


def _one_pass(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    up = (both.join(least, "node").filter("near > node")
          .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())
    hub = up.groupBy("high").agg(F.min("low").alias("hub"))
    down = (up.join(hub, "high").filter("low > hub")
            .select(F.col("low").alias("high"), F.col("hub").alias("low")))
    return down.unionByName(hub.select("high", F.col("hub").alias("low"))).distinct()


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"]


def components(spark: SparkSession, links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every linked node; component is the smallest node reachable.

    Links to itself, nulls, repeated and reversed links are allowed. Nodes
    without a link to another node do not appear.
    """
    store = Stored(spark, "components")
    current = store.keep(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") > F.col("low"))).distinct(), "links-0")
    seen, step = _mark(current), 0
    while seen[0]:
        step += 1
        after = store.keep(_one_pass(current), f"links-{step}")
        mark = _mark(after)
        store.drop(f"links-{step - 1}")
        current = after
        if mark == seen:
            break
        seen = mark
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
