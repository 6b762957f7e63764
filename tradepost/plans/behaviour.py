"""What buyers do over time: returning buyers, the way from a view to an order,
and listings that share an audience."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepost.plans.orders import NOT_REVENUE
from tradepost.sources import commands as cmd
from tradepost.sources.tables import tables


# ---------------------------------------------------------------- returning buyers
def buyer_retention(purchases: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month who buy again, by months since then.

    Orders shrink to one row per buyer and month before anything else is
    shuffled, so the busiest buyer costs as much as months exist.
    """
    months = (purchases.filter(~F.col("status").isin(*NOT_REVENUE) & F.col("buyer_id").isNotNull())
              .groupBy("buyer_id", F.trunc("created_at", "month").alias("month"))
              .agg(F.sum("amount").alias("spent")))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = (months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
             .groupBy("cohort_month", since.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("buyers"), F.sum("spent").cast("decimal(22,2)").alias("gross")))
    # Every buyer of a cohort orders in its first month, so the largest cell is the cohort.
    size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "buyers", "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"), "gross")


def buyer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_retention(tables(spark, root).purchases)


BUYER_RETENTION_SQL = """
WITH o AS (SELECT buyer_id, amount, CAST(date_trunc('month', created_at) AS DATE) AS m
           FROM purchases WHERE status NOT IN ('cancelled', 'refunded') AND buyer_id IS NOT NULL),
c AS (SELECT buyer_id, min(m) AS cohort_month FROM o GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_since,
       count(DISTINCT buyer_id) AS buyers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT buyer_id) / any_value(cohort_size) AS retention, CAST(sum(amount) AS DECIMAL(22,2)) AS gross
FROM o JOIN c USING (buyer_id) JOIN n USING (cohort_month) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- from view to order
def browse_to_order_funnel(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Members who view a listing, then save it or ask to order it, per category and month.

    Requests become one row per member and listing, and those one row per
    listing and month, before the listings are joined: a listing that most
    requests name brings no more rows to the join than any other.
    """
    def when(verb, time):
        return F.when(F.col("verb") == verb, time)

    requests = cmd.deduplicate(log.select("cmd_id", "received_at", "actor_id", "verb", "target_id"))
    pairs = (requests.filter(F.col("verb").isin("view", "save", "place") & F.col("actor_id").isNotNull() &
                             F.col("target_id").isNotNull())
             .groupBy("actor_id", "target_id")
             .agg(F.min(when("view", F.col("received_at"))).alias("seen_at"),
                  F.max(when("save", F.col("received_at"))).alias("saved_at"),
                  F.max(when("place", F.col("received_at"))).alias("ordered_at"))
             .filter("seen_at IS NOT NULL"))
    per_listing = pairs.groupBy("target_id", F.trunc("seen_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("viewed"), F.count_if(F.col("saved_at") > F.col("seen_at")).alias("saved"),
        F.count_if(F.col("ordered_at") > F.col("seen_at")).alias("ordered"))
    steps = ("viewed", "saved", "ordered")
    return (per_listing.join(listings.select(F.col("id").alias("target_id"), "category_id"), "target_id")
            .groupBy("category_id", "month").agg(*[F.sum(s).alias(s) for s in steps])
            .withColumn("order_rate", F.col("ordered") / F.col("viewed")))


def browse_to_order_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return browse_to_order_funnel(cmd.read_log(spark, root), tables(spark, root).listings)


BROWSE_TO_ORDER_FUNNEL_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cmd_id ORDER BY received_at) AS rn
                          FROM market_commands) WHERE rn = 1 AND actor_id IS NOT NULL),
v AS (SELECT actor_id, target_id, min(received_at) AS t FROM r WHERE verb = 'view' GROUP BY 1, 2),
p AS (SELECT l.category_id, CAST(date_trunc('month', v.t) AS DATE) AS month,
             EXISTS (SELECT 1 FROM r WHERE r.actor_id = v.actor_id AND r.target_id = v.target_id
                     AND verb = 'save' AND received_at > v.t) AS s,
             EXISTS (SELECT 1 FROM r WHERE r.actor_id = v.actor_id AND r.target_id = v.target_id
                     AND verb = 'place' AND received_at > v.t) AS o
      FROM v JOIN listings l ON l.id = v.target_id)
SELECT category_id, month, count(*) AS viewed, count(*) FILTER (s) AS saved, count(*) FILTER (o) AS ordered,
       count(*) FILTER (o) / count(*) AS order_rate
FROM p GROUP BY 1, 2
"""


# ---------------------------------------------------------------- shared audiences
# Listings of one member that meet in one task: a busier member's listings are
# dealt into blocks of about this many, and pairs of blocks go to different tasks.
BLOCK_LISTINGS = 1000


# Pairs of listings, one for each member in common, that one task counts.
PAIRS_PER_TASK = 2_000_000


def _shared_members(audience: DataFrame, block: int) -> DataFrame:
    """(low, high, shared, low_size, high_size): how many members two listings have in common, and each has."""
    listings = audience.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = listings.agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks = max(int(audience.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PAIRS_PER_TASK))
    sizes = audience.groupBy("target_id").agg(F.count(F.lit(1)).alias("size"))
    busy = listings.select("actor_id", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    dealt = audience.join(sizes, "target_id").join(busy, "actor_id").withColumn(
        "own", F.pmod(F.xxhash64("target_id"), "blocks").cast("int"))
    left = dealt.select("actor_id", F.struct("target_id", "size").alias("a"), F.col("own").alias("i"),
                        F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = dealt.select("actor_id", F.struct("target_id", "size").alias("b"), F.col("own").alias("j"),
                         F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    met = left.join(right, ["actor_id", "i", "j"]).filter(
        (F.col("a.target_id") != F.col("b.target_id")) & ((F.col("i") < F.col("j")) | (F.col("a.target_id") < F.col("b.target_id"))))
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return (met.select(low["target_id"].alias("low"), high["target_id"].alias("high"), low["size"].alias("low_size"),
                       high["size"].alias("high_size")).repartition(tasks, "low", "high").groupBy("low", "high")
            .agg(F.count(F.lit(1)).alias("shared"), F.max("low_size").alias("low_size"), F.max("high_size").alias("high_size")))


def related_listings(log: DataFrame, listings: DataFrame, top: int = 10, block: int = BLOCK_LISTINGS) -> DataFrame:
    """For every active listing, the others whose viewers and savers overlap most with its own.

    The score is the share of members in both audiences among those in
    either. It is exact for every pair of listings with a member in common;
    equal shares give equal scores, and different ones differ up to audiences
    of 2**26 members.
    """
    active = listings.filter(F.col("status") == "active").select(F.col("id").alias("target_id"))
    audience = (log.filter(F.col("verb").isin("view", "save") & F.col("actor_id").isNotNull())
                .select("target_id", "actor_id").distinct().join(active, "target_id", "left_semi"))
    scored = _shared_members(audience, block).withColumn(
        "score", F.col("shared") / (F.col("low_size") + F.col("high_size") - F.col("shared")))
    both = scored.select("shared", "score", F.explode(F.array(
        F.struct(F.col("low").alias("listing_id"), F.col("high").alias("related_id")),
        F.struct(F.col("high").alias("listing_id"), F.col("low").alias("related_id")))).alias("p"))
    nearest = Window.partitionBy("listing_id").orderBy(F.desc("score"), "related_id")
    return (both.select("p.listing_id", "p.related_id", "shared", "score")
            .withColumn("position", F.row_number().over(nearest)).filter(F.col("position") <= top)
            .select("listing_id", "position", "related_id", "shared", "score"))


def related_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return related_listings(cmd.read_log(spark, root), tables(spark, root).listings)


RELATED_LISTINGS_SQL = """
WITH a AS (SELECT DISTINCT target_id AS l, actor_id AS m FROM market_commands
           WHERE verb IN ('view', 'save') AND actor_id IS NOT NULL
             AND target_id IN (SELECT id FROM listings WHERE status = 'active')),
n AS (SELECT l, count(*) AS n FROM a GROUP BY l),
s AS (SELECT x.l, y.l AS r, count(*) AS shared FROM a x JOIN a y ON x.m = y.m AND x.l <> y.l GROUP BY 1, 2),
f AS (SELECT s.l, s.r, shared, shared / (p.n + q.n - shared) AS score
      FROM s JOIN n p ON p.l = s.l JOIN n q ON q.l = s.r)
SELECT l AS listing_id, CAST(row_number() OVER (PARTITION BY l ORDER BY score DESC, r) AS INT) AS position,
       r AS related_id, shared, score
FROM f QUALIFY position <= 10
"""
