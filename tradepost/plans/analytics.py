"""Approximate reach and activity figures, and fraud-flag outcome scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.sources import commands as cmd
from tradepost.sources.tables import tables

# Relative standard deviation of the HyperLogLog++ sketches.
REACH_RSD = 0.01


def approx_listing_reach(log: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Approximate distinct signed-in viewers per listing (mergeable HLL++ sketch,
    so copies of a request need no de-duplication)."""
    v = log.filter((F.col("verb") == "view") & F.col("target_id").isNotNull() & F.col("actor_id").isNotNull())
    return v.groupBy(F.col("target_id").alias("listing_id")).agg(
        F.approx_count_distinct("actor_id", rsd).cast("long").alias("viewers"))


def approx_listing_reach_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_listing_reach(cmd.read_log(spark, root))


def approx_daily_active_members(log: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct members issuing any request per UTC day of sent_at.

    By default the count is exact: (day, member) pairs are de-duplicated
    map-side and counted per day, which shuffles no more than the distinct
    pairs. A dense HyperLogLog++ buffer per day and task (about 48 KB at 0.5 %
    error) is costlier than that once days are many and tasks are many, so
    the sketch is used only when ``rsd`` is given.
    """
    a = log.filter(F.col("actor_id").isNotNull()).select(F.to_date("sent_at").alias("day"), "actor_id")
    if rsd is not None:
        return a.groupBy("day").agg(F.approx_count_distinct("actor_id", rsd).cast("long").alias("members"))
    pairs = a.distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("members"))


def approx_daily_active_members_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_members(cmd.read_log(spark, root))


# ---------------------------------------------------------------- flag scoring
CLOSED = {"resolved": 1, "dismissed": 0}
OPEN = ("open", "investigating")
FLAG_FEATURES = ("severity", "reason", "flagged_by", "flagged_type")
SMOOTHING = 1.0
_MISSING = "(none)"


def flag_features(flags: DataFrame, listings: DataFrame, members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Categorical features of each flag: its own fields plus the state of the
    flagged row (listing status, member status or order status)."""
    ls = listings.select(F.col("id").alias("_l"), F.col("status").alias("_ls"))
    ms = members.select(F.col("id").alias("_m"), F.col("status").alias("_ms"))
    ps = purchases.select(F.col("id").alias("_p"), F.col("status").alias("_ps"))
    t = F.col("flagged_type")
    f = (flags.join(ls, (t == "listing") & (F.col("flagged_id") == F.col("_l")), "left")
              .join(ms, (t == "user") & (F.col("flagged_id") == F.col("_m")), "left")
              .join(ps, (t == "order") & (F.col("flagged_id") == F.col("_p")), "left"))
    target = F.concat_ws(":", t, F.coalesce(F.col("_ls"), F.col("_ms"), F.col("_ps"), F.lit(_MISSING)))
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(_MISSING)).alias(c) for c in FLAG_FEATURES]
    return f.select("id", "status", *cols, target.alias("target_state"))


def flag_outcome_scoring(flags, listings, members, purchases) -> DataFrame:
    """Probability that review confirms each open or investigating flag.

    A naive-Bayes model learned from closed flags with add-one smoothing: the
    score is the logistic of the prior log-odds plus, per feature, the log
    ratio of the value's frequency among confirmed and dismissed flags. All
    statistics are group-by aggregates; the per-value tables are as small as
    the features' value sets.
    """
    feats = flag_features(flags, listings, members, purchases)
    names = list(FLAG_FEATURES) + ["target_state"]
    label = F.when(F.col("status") == "resolved", 1).when(F.col("status") == "dismissed", 0)
    closed = feats.withColumn("y", label).filter(F.col("y").isNotNull())
    totals = closed.agg(F.sum("y").alias("P"), F.count(F.lit(1)).alias("T")).withColumn("N", F.col("T") - F.col("P"))
    a = F.lit(SMOOTHING)
    to_score = feats.filter(F.col("status").isin(*OPEN)).crossJoin(F.broadcast(totals))
    logit = F.log((F.col("P") + a) / (F.col("N") + a))
    for n in names:
        stats = closed.groupBy(F.col(n).alias(f"_v_{n}")).agg(
            F.sum("y").alias(f"_p_{n}"), F.sum(1 - F.col("y")).alias(f"_n_{n}"))
        to_score = to_score.join(stats, F.col(n) == F.col(f"_v_{n}"), "left")
        pos = F.coalesce(F.col(f"_p_{n}"), F.lit(0))
        neg = F.coalesce(F.col(f"_n_{n}"), F.lit(0))
        logit = logit + F.log((pos + a) / (F.col("P") + 2 * a)) - F.log((neg + a) / (F.col("N") + 2 * a))
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    return to_score.select(F.col("id").alias("flag_id"), score.cast("double").alias("score"))


def flag_outcome_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return flag_outcome_scoring(t.fraud_flags, t.listings, t.members, t.purchases)
