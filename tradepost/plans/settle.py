"""Settlement of the request log's state-changing commands.

Each ``settle_*`` function takes the raw request log plus the current state
tables and returns one decision row per request: accepted, or the reason it
was rejected, with the values the effect needs. Requests are handled in
(received_at, cmd_id) order; where a decision depends on earlier accepted
requests of the same target, the dependency is resolved with set operations
instead of a loop:

* "only the first eligible request may succeed" -> a min aggregation of
  (received_at, cmd_id) per target, map-side combined, so a hot listing or
  order does not pile up in one task;
* running balances -> the chunked running total of ``operators.ordered``;
* identity-check status -> a look back at the check's previous event;
* truly sequential state (withdrawals against a balance) ->
  ``sequential_fold``, which streams each key's rows in order with bounded
  memory.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepost.functions import checks, money, text
from tradepost.operators.ordered import day_chunk, floored_counter, positions, previous_value, running_total, sequential_fold
from tradepost.plans.common import shop_of_user
from tradepost.plans.members import check_of_user
from tradepost.plans.quality import LISTING_RULES, REGISTER_RULES, with_errors
from tradepost.sources import commands as cmd
from tradepost.sources.commands import field
from tradepost.sources.tables import tables



def _key() -> Column:
    """Handling order of a request as one comparable value."""
    return F.struct(F.col("received_at"), F.col("cmd_id"))


def _first_eligible(df: DataFrame, target: str, eligible: Column) -> DataFrame:
    """Add ``_first``: whether the row is the first eligible request of its target.

    The first key per target is a min aggregation (partial on the map side)
    joined back on the target.
    """
    firsts = (df.filter(eligible).groupBy(F.col(target).alias("_ft"))
                .agg(F.min(_key()).alias("_fk")))
    j = df.join(firsts, F.col(target).eqNullSafe(F.col("_ft")), "left")
    return j.withColumn("_first", F.coalesce(eligible & (_key() == F.col("_fk")), F.lit(False))) \
            .drop("_ft")


def _decide(checks_in_order: list[tuple[Column, str]]) -> Column:
    """The first failing check's reason, or null."""
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks_in_order):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def _role_not(*roles: str) -> Column:
    """True unless a signed-in caller claims one of the roles."""
    return F.col("actor_id").isNull() | _role_only_not(*roles)


def _role_only_not(*roles: str) -> Column:
    """True unless the claimed role is one of these, whoever the caller is."""
    return ~F.coalesce(F.col("actor_role").isin(*roles), F.lit(False))


# ---------------------------------------------------------------- place
def settle_orders(log: DataFrame, listings: DataFrame, members: DataFrame) -> DataFrame:
    """Place-order requests: at most one accepted order per available listing."""
    r = cmd.requests(log, ["place"])
    l = listings.select(F.col("id").alias("l_id"), F.col("status").alias("l_status"),
                        F.col("seller_id").alias("l_seller"), "price")
    sellers = members.select(F.col("id").alias("m_id"))
    j = (r.join(l, F.col("target_id") == F.col("l_id"), "left")
          .join(sellers, F.col("l_seller") == F.col("m_id"), "left"))
    delivery = field("delivery_option")
    unauth = F.col("actor_id").isNull()
    invalid = ~F.coalesce(delivery.isin("courier", "pickup"), F.lit(False))
    unavailable0 = F.col("l_id").isNull() | (F.col("l_status") != "active") | F.col("m_id").isNull()
    own = F.col("actor_id") == F.col("l_seller")
    pre = ~F.coalesce(unauth | invalid, F.lit(False))
    candidate = pre & ~F.coalesce(unavailable0, F.lit(True)) & ~F.coalesce(own, F.lit(False))
    j = _first_eligible(j, "target_id", candidate)
    after_winner = F.col("_fk").isNotNull() & (_key() > F.col("_fk"))
    rejection = _decide([(unauth, "unauthenticated"), (invalid, "invalid"),
                         (unavailable0 | after_winner, "unavailable"), (own, "own_listing")])
    j = j.withColumn("rejection", rejection).withColumn("accepted", F.col("rejection").isNull())
    acc = F.col("accepted")
    amount = F.col("price").cast("decimal(10,2)")
    return j.select(
        "cmd_id", F.col("target_id").alias("listing_id"), F.col("actor_id").alias("buyer_id"), "accepted",
        "rejection", F.when(acc, F.col("l_seller")).alias("seller_id"),
        F.when(acc, delivery).alias("delivery_option"), F.when(acc, amount).alias("amount"),
        F.when(acc, money.fee(amount)).alias("platform_fee"),
        F.when(acc, money.payout(amount)).alias("seller_payout"),
        "received_at", F.col("fields.delivery_address").alias("delivery_address"))


def settle_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_orders(cmd.read_log(spark, root), t.listings, t.members).drop("received_at", "delivery_address")


# ---------------------------------------------------------------- order transitions
def _order_requests(log: DataFrame, verb: str, purchases: DataFrame) -> DataFrame:
    r = cmd.requests(log, [verb])
    o = purchases.select(F.col("id").alias("o_id"), F.col("status").alias("o_status"), "buyer_id",
                         F.col("seller_id").alias("o_seller"), F.col("listing_id").alias("o_listing"),
                         "seller_payout")
    return r.join(o, F.col("target_id") == F.col("o_id"), "left")


def settle_dispatch(log: DataFrame, purchases: DataFrame) -> DataFrame:
    j = _order_requests(log, "dispatch", purchases)
    forbidden = _role_not("seller", "admin")
    not_found = F.col("o_id").isNull() | ((F.col("actor_role") == "seller") & (F.col("o_seller") != F.col("actor_id")))
    eligible = ~F.coalesce(forbidden, F.lit(True)) & ~F.coalesce(not_found, F.lit(True))
    j = _first_eligible(j, "target_id", eligible)
    bad = ~(F.col("_first") & (F.col("o_status") == "paid"))
    j = j.withColumn("rejection", _decide([(forbidden, "forbidden"), (not_found, "not_found"), (bad, "bad_state")]))
    acc = F.col("rejection").isNull()
    return j.select("cmd_id", F.col("target_id").alias("order_id"), acc.alias("accepted"), "rejection",
                    F.when(acc, F.coalesce(field("tracking"), F.lit(""))).alias("courier_tracking"),
                    "received_at", "actor_id")


def settle_dispatch_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_dispatch(cmd.read_log(spark, root), t.purchases).drop("received_at", "actor_id")


def settle_releases(log: DataFrame, purchases: DataFrame, shops: DataFrame) -> DataFrame:
    """Receipt confirmations with the seller's running wallet balance."""
    j = _order_requests(log, "confirm", purchases)
    s = shop_of_user(shops).select(F.col("user_id").alias("s_uid"), "wallet_balance")
    j = j.join(s, F.col("o_seller") == F.col("s_uid"), "left")
    forbidden = _role_not("buyer", "admin")
    not_found = F.col("o_id").isNull()
    not_party = (F.col("actor_role") == "buyer") & (F.col("buyer_id") != F.col("actor_id"))
    eligible = ~F.coalesce(forbidden | not_found | not_party, F.lit(True))
    state_ok = F.col("o_status").isin("dispatched", "delivered")
    has_shop = F.col("s_uid").isNotNull()
    # Without a shop no release is accepted, so the status never moves and
    # every eligible request is judged against the stored status.
    j = _first_eligible(j, "target_id", eligible)
    bad = F.when(has_shop, ~(F.col("_first") & state_ok)).otherwise(~state_ok)
    j = j.withColumn("rejection", _decide([(forbidden, "forbidden"), (not_found, "not_found"),
                                           (not_party, "not_party"), (bad, "bad_state"),
                                           (~has_shop, "no_wallet")]))
    j = j.withColumn("accepted", F.col("rejection").isNull())
    credit = F.when(F.col("accepted"), F.col("seller_payout")).cast("decimal(10,2)")
    j = j.withColumn("credit", credit)
    acc = j.filter(F.col("accepted"))
    ran = running_total(acc.select("cmd_id", "o_seller", "received_at", "credit", "wallet_balance"),
                        ["o_seller"], cmd.order_cols(), F.col("credit"), "_cum", day_chunk("received_at"))
    ran = ran.select(F.col("cmd_id").alias("_rc"),
                     (F.col("wallet_balance") + F.col("_cum")).cast("decimal(22,2)").alias("balance_after"))
    out = j.join(ran, F.col("cmd_id") == F.col("_rc"), "left")
    return out.select("cmd_id", F.col("target_id").alias("order_id"), "accepted", "rejection",
                      F.col("o_seller").alias("seller_id"), "credit", "balance_after", "received_at", "actor_id")


def settle_releases_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_releases(cmd.read_log(spark, root), t.purchases, t.shops).drop("received_at", "actor_id")


def settle_cancels(log: DataFrame, purchases: DataFrame) -> DataFrame:
    j = _order_requests(log, "cancel", purchases)
    unauth = F.col("actor_id").isNull()
    not_found = F.col("o_id").isNull()
    not_party = ~F.coalesce(F.col("actor_role") == "admin", F.lit(False)) & \
        ~F.coalesce((F.col("actor_id") == F.col("buyer_id")) | (F.col("actor_id") == F.col("o_seller")), F.lit(False))
    eligible = ~F.coalesce(unauth | not_found | not_party, F.lit(True))
    j = _first_eligible(j, "target_id", eligible)
    bad = ~(F.col("_first") & F.col("o_status").isin("pending_payment", "paid"))
    j = j.withColumn("rejection", _decide([(unauth, "unauthenticated"), (not_found, "not_found"),
                                           (not_party, "not_party"), (bad, "bad_state")]))
    acc = F.col("rejection").isNull()
    return j.select("cmd_id", F.col("target_id").alias("order_id"), acc.alias("accepted"), "rejection",
                    F.when(acc, F.coalesce(field("reason"), F.lit(""))).alias("cancel_reason"),
                    F.when(acc, F.col("o_listing")).alias("listing_id"),
                    F.when(acc, F.col("o_seller")).alias("seller_id"),
                    F.when(acc, F.col("seller_payout")).cast("decimal(10,2)").alias("pending_release"),
                    "received_at", "actor_id")


def settle_cancels_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_cancels(cmd.read_log(spark, root), t.purchases).drop("received_at", "actor_id")


DISPUTE_REASONS = ("not_delivered", "not_as_described", "fake_item", "seller_unresponsive", "payment_issue", "other")


def settle_disputes(log: DataFrame, purchases: DataFrame) -> DataFrame:
    j = _order_requests(log, "dispute", purchases)
    forbidden = _role_not("buyer", "admin")
    invalid = ~F.coalesce(field("reason").isin(*DISPUTE_REASONS), F.lit(False))
    not_found = F.col("o_id").isNull()
    not_party = (F.col("actor_role") == "buyer") & (F.col("buyer_id") != F.col("actor_id"))
    eligible = ~F.coalesce(forbidden | invalid | not_found | not_party, F.lit(True))
    j = _first_eligible(j, "target_id", eligible)
    already = ~(F.col("_first") & (F.col("o_status") != "disputed"))
    j = j.withColumn("rejection", _decide([(forbidden, "forbidden"), (invalid, "invalid"), (not_found, "not_found"),
                                           (not_party, "not_party"), (already, "already_disputed")]))
    acc = F.col("rejection").isNull()
    return j.select("cmd_id", F.col("target_id").alias("order_id"), acc.alias("accepted"), "rejection",
                    F.when(acc, field("reason")).alias("dispute_reason"),
                    F.when(acc, F.col("o_status")).alias("previous_status"),
                    "received_at", "actor_id", F.col("fields.description").alias("description"))


def settle_disputes_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_disputes(cmd.read_log(spark, root), t.purchases).drop("received_at", "actor_id", "description")


RULED = ("resolved_buyer", "resolved_seller", "closed")


def settle_resolutions(log: DataFrame, disputes: DataFrame, purchases: DataFrame, shops: DataFrame) -> DataFrame:
    r = cmd.requests(log, ["resolve"])
    d = disputes.select(F.col("id").alias("d_id"), F.col("order_id").alias("d_order"), F.col("status").alias("d_status"))
    o = purchases.select(F.col("id").alias("o_id"), F.col("seller_id").alias("o_seller"), "seller_payout")
    s = shop_of_user(shops).select(F.col("user_id").alias("s_uid"))
    j = (r.join(d, F.col("target_id") == F.col("d_id"), "left")
          .join(o, F.col("d_order") == F.col("o_id"), "left")
          .join(s, F.col("o_seller") == F.col("s_uid"), "left"))
    favour = F.when(F.coalesce(field("favour") == "seller", F.lit(False)), "seller").otherwise("buyer")
    j = j.withColumn("_favour", favour)
    forbidden = _role_not("admin")
    not_found = F.col("d_id").isNull() | F.col("o_id").isNull()
    no_wallet = (F.col("_favour") == "seller") & F.col("s_uid").isNull()
    j = j.withColumn("rejection", _decide([(forbidden, "forbidden"), (not_found, "not_found"),
                                           (no_wallet, "no_wallet")]))
    j = j.withColumn("accepted", F.col("rejection").isNull())
    j = _first_eligible(j, "target_id", F.col("accepted"))
    acc = F.col("accepted")
    repeat = F.coalesce(F.col("d_status").isin(*RULED), F.lit(False)) | ~F.col("_first")
    credit = F.when(F.col("_favour") == "seller", F.col("seller_payout")).otherwise(F.lit(0))
    return j.select("cmd_id", F.col("target_id").alias("dispute_id"), F.col("d_order").alias("order_id"),
                    "accepted", "rejection", F.when(acc, F.col("_favour")).alias("favour"),
                    F.when(acc, credit).cast("decimal(10,2)").alias("seller_credit"),
                    F.when(acc, repeat).alias("repeat"), "received_at", "actor_id",
                    F.col("fields.notes").alias("notes"))


def settle_resolutions_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_resolutions(cmd.read_log(spark, root), t.disputes, t.purchases, t.shops) \
        .drop("received_at", "actor_id", "notes")


# ---------------------------------------------------------------- withdrawals
MAX_AMOUNT = Decimal(10) ** 30


def body_amount(name: str = "amount") -> Column:
    """A body number (numeric strings count) rounded half up to cents; 0 if it is none.

    The third decimal alone decides the rounding, so later ones are cut, not
    rounded. A number beyond the type keeps its sign as the largest amount.
    """
    v = F.trim(field(name))
    cut = F.regexp_replace(v, r"^([^eE]*\.\d{3})\d+$", "$1")
    largest = F.when(v.startswith("-"), F.lit(-MAX_AMOUNT)).otherwise(F.lit(MAX_AMOUNT))
    amount = F.coalesce(F.round(cut.try_cast("decimal(38,3)"), 2).cast("decimal(38,2)"), largest.cast("decimal(38,2)"))
    return F.when(checks.is_numeric(v), amount).otherwise(F.lit(0).cast("decimal(38,2)"))


_WITHDRAW_OUT = T.StructType([T.StructField("cmd_id", T.LongType()),
                              T.StructField("accepted", T.BooleanType()),
                              T.StructField("balance_after", T.DecimalType(14, 2))])


def settle_withdrawals(log: DataFrame, shops: DataFrame, credits: DataFrame | None = None) -> DataFrame:
    """Withdrawals one by one against a balance that only accepted ones lower.

    ``credits`` (user_id, received_at, cmd_id, credit) raise it in between.
    """
    # The fold callbacks are local so they travel to executors by value.
    def fold(balance, rows, _key):
        accepted, after = [], []
        for amount in rows["amount"]:
            if amount <= balance or amount < 0:
                balance = balance - amount
                accepted.append(True)
                after.append(balance)
            else:
                accepted.append(False)
                after.append(None)
        out = pd.DataFrame({"cmd_id": rows["cmd_id"].to_numpy(), "accepted": accepted, "balance_after": after})
        return out, balance

    def init(row):
        return Decimal(row["wallet_balance"]) if row["wallet_balance"] is not None else Decimal(0)

    r = cmd.requests(log, ["withdraw"]).withColumn("amount", body_amount())
    s = shop_of_user(shops).select(F.col("user_id").alias("s_uid"), "wallet_balance")
    j = r.join(s, F.col("actor_id") == F.col("s_uid"), "left")
    forbidden = _role_not("seller")
    invalid = F.col("amount") <= 0
    no_wallet = F.col("s_uid").isNull()
    j = j.withColumn("_pre", _decide([(forbidden, "forbidden"), (invalid, "invalid_amount"),
                                      (no_wallet, "no_wallet")]))
    cand = j.filter(F.col("_pre").isNull()).select("cmd_id", "actor_id", "received_at", "amount", "wallet_balance")
    if credits is not None:
        paid = credits.join(s, F.col("user_id") == F.col("s_uid")).select(
            "cmd_id", F.col("user_id").alias("actor_id"), "received_at", (-F.col("credit")).cast("decimal(38,2)").alias("amount"), "wallet_balance")
        cand = cand.unionByName(paid)
    folded = sequential_fold(cand, "actor_id", ["received_at", "cmd_id"], _WITHDRAW_OUT, fold, init).withColumnRenamed("cmd_id", "_fc")
    out = j.join(folded, F.col("cmd_id") == F.col("_fc"), "left")
    rejection = F.coalesce(F.col("_pre"), F.when(~F.col("accepted"), F.lit("insufficient_balance")))
    return out.select("cmd_id", F.col("actor_id").alias("user_id"), F.col("amount").try_cast("decimal(12,2)"),
                      rejection.isNull().alias("accepted"), rejection.alias("rejection"),
                      F.col("balance_after").cast("decimal(14,2)"), "received_at")


def settle_withdrawals_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_withdrawals(cmd.read_log(spark, root), t.shops).drop("received_at")


# ---------------------------------------------------------------- reviews
def body_rating() -> Column:
    """Numeric rating truncated toward zero and clamped to 1..5."""
    v = field("rating")
    x = F.when(checks.is_numeric(v), F.trim(v).try_cast("double"))
    t = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))
    return F.when(t > 5, 5).when(t < 1, 1).otherwise(t).cast("int")


def settle_reviews(log: DataFrame, purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    r = cmd.requests(log, ["review"])
    o = purchases.filter(F.col("status") == "confirmed").select(
        F.col("id").alias("o_id"), F.col("buyer_id").alias("o_buyer"), F.col("seller_id").alias("o_seller"))
    existing = reviews.filter(F.col("order_id").isNotNull()).select(F.col("order_id").alias("rv_order")).distinct() \
                      .withColumn("_reviewed", F.lit(True))
    j = (r.join(o, (F.col("target_id") == F.col("o_id")) & (F.col("actor_id") == F.col("o_buyer")), "left")
          .join(existing, F.col("target_id") == F.col("rv_order"), "left"))
    v = field("rating")
    forbidden = _role_not("buyer")
    invalid = v.isNull() | (v == "") | ~checks.is_numeric(v)
    not_found = F.col("o_id").isNull()
    eligible = ~F.coalesce(forbidden | invalid | not_found, F.lit(True))
    j = _first_eligible(j, "target_id", eligible)
    dup = F.coalesce(F.col("_reviewed"), F.lit(False)) | ~F.col("_first")
    j = j.withColumn("rejection", _decide([(forbidden, "forbidden"), (invalid, "invalid"), (not_found, "not_found"),
                                           (dup, "duplicate")]))
    acc = F.col("rejection").isNull()
    return j.select("cmd_id", F.col("target_id").alias("order_id"), acc.alias("accepted"), "rejection",
                    F.when(acc, F.col("o_seller")).alias("seller_id"), F.when(acc, body_rating()).alias("rating"),
                    "received_at", "actor_id", F.col("fields.comment").alias("comment"))


def settle_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_reviews(cmd.read_log(spark, root), t.purchases, t.reviews) \
        .drop("received_at", "actor_id", "comment")


# ---------------------------------------------------------------- saves and views
def save_toggles(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Effective save toggles: one per cmd_id, signed in, listing present."""
    r = cmd.deduplicate(log).filter((F.col("verb") == "save") & F.col("actor_id").isNotNull())
    ids = listings.select(F.col("id").alias("_lid"))
    return r.join(ids, F.col("target_id") == F.col("_lid"), "left_semi").select(
        F.col("actor_id").alias("user_id"), F.col("target_id").alias("listing_id"), "received_at", "cmd_id")


def wishlist_state(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Saved state of every (member, listing) pair: saved after an odd number of toggles."""
    t = save_toggles(log, listings)
    return (t.groupBy("user_id", "listing_id")
             .agg(F.count(F.lit(1)).alias("toggles"), F.max("received_at").alias("last_at"))
             .select("user_id", "listing_id", "toggles", (F.col("toggles") % 2 == 1).alias("saved"), "last_at"))


def wishlist_state_job(spark: SparkSession, root: str) -> DataFrame:
    return wishlist_state(cmd.read_log(spark, root), tables(spark, root).listings)


WISHLIST_STATE_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cmd_id ORDER BY received_at) AS rn
                          FROM market_commands) WHERE rn = 1),
t AS (SELECT actor_id AS user_id, target_id AS listing_id, received_at FROM d
      WHERE verb = 'save' AND actor_id IS NOT NULL AND target_id IN (SELECT id FROM listings))
SELECT user_id, listing_id, count(*) AS toggles, count(*) % 2 = 1 AS saved, max(received_at) AS last_at
FROM t GROUP BY user_id, listing_id
"""


def wishlist_listings(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Each member's saved listings with details; saved_at is the last toggle."""
    t = save_toggles(log, listings)
    last = (t.groupBy("user_id", "listing_id")
             .agg(F.count(F.lit(1)).alias("toggles"), F.max(_key()).alias("_last"))
             .filter(F.col("toggles") % 2 == 1))
    l = listings.select(F.col("id").alias("_lid"), "title", "price", "status")
    return last.join(l, F.col("listing_id") == F.col("_lid")).select(
        "user_id", "listing_id", F.col("_last.received_at").alias("saved_at"), "title", "price", "status")


def wishlist_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return wishlist_listings(cmd.read_log(spark, root), tables(spark, root).listings)


def browse_saved_flag(listings, categories, members, shops, log: DataFrame, viewer_id: int) -> DataFrame:
    """Browsable listings marked with whether ``viewer_id`` has them saved."""
    from tradepost.plans.listings import active_listings

    a = active_listings(listings, categories, members, shops).select("id", "title", "price")
    toggles = save_toggles(log.filter(F.col("actor_id") == F.lit(viewer_id)), listings)
    saved = (toggles.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") % 2 == 1).select(F.col("listing_id").alias("_sid")))
    j = a.join(saved, F.col("id") == F.col("_sid"), "left")
    return j.select("id", "title", "price", F.col("_sid").isNotNull().alias("saved"))


def browse_saved_flag_job(spark: SparkSession, root: str, viewer_id: int = 2) -> DataFrame:
    t = tables(spark, root)
    return browse_saved_flag(t.listings, t.categories, t.members, t.shops, cmd.read_log(spark, root), viewer_id)


def listing_save_counts(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Replay save toggles on the stored saves counters, never going below zero."""
    t = save_toggles(log, listings)
    order = cmd.order_cols()
    t = positions(t, ["user_id", "listing_id"], order, "_k", day_chunk("received_at"))
    t = t.withColumn("_step", F.when(F.col("_k") % 2 == 1, F.lit(1)).otherwise(F.lit(-1)))
    start = listings.select(F.col("id").alias("listing_id"), F.col("saves").alias("_start"))
    counter = floored_counter(t, ["listing_id"], order, "_step", start, "_start", day_chunk("received_at"))
    kinds = t.groupBy("listing_id").agg(F.count_if(F.col("_step") == 1).alias("adds"),
                                        F.count_if(F.col("_step") == -1).alias("removes"))
    return counter.join(kinds, "listing_id").select("listing_id", "adds", "removes",
                                                    F.col("counter").alias("saves"))


def listing_save_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_save_counts(cmd.read_log(spark, root), tables(spark, root).listings)


def listing_view_counts(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored view counters of active listings plus every recorded view."""
    v = cmd.deduplicate(log).filter(F.col("verb") == "view")
    added = v.groupBy(F.col("target_id").alias("_t")).agg(F.count(F.lit(1)).alias("_added"))
    a = listings.filter(F.col("status") == "active").select(F.col("id").alias("listing_id"), "views")
    j = a.join(added, F.col("listing_id") == F.col("_t"), "left")
    added_c = F.coalesce(F.col("_added"), F.lit(0).cast("long"))
    return j.select("listing_id", added_c.alias("added"), (F.col("views").cast("long") + added_c).alias("views"))


def listing_view_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_view_counts(cmd.read_log(spark, root), tables(spark, root).listings)


LISTING_VIEW_COUNTS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cmd_id ORDER BY received_at) AS rn
                          FROM market_commands) WHERE rn = 1),
v AS (SELECT target_id, count(*) AS n FROM d WHERE verb = 'view' GROUP BY target_id)
SELECT l.id AS listing_id, coalesce(v.n, 0) AS added, l.views + coalesce(v.n, 0) AS views
FROM listings l LEFT JOIN v ON v.target_id = l.id WHERE l.status = 'active'
"""


# ---------------------------------------------------------------- identity checks
KYC_REQUIRED = ("sa_id_number", "date_of_birth", "id_front_path", "selfie_path")
KYC_STORED = (*KYC_REQUIRED, "id_back_path", "reason")
KYC_BLOCKING = ("pending", "approved")


def settle_kyc(log: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Identity-check submissions, approvals and rejections in handling order."""
    r = cmd.requests(log, ["kyc_submit", "kyc_approve", "kyc_reject"])
    main = check_of_user(checks_df).select(F.col("user_id").alias("mc_user"), F.col("id").alias("mc_id"),
                                           F.col("status").alias("mc_status"))
    allc = checks_df.select(F.col("id").alias("c_id"), F.col("user_id").alias("c_user"))
    submit = F.col("verb") == "kyc_submit"
    j = (r.join(allc, ~submit & (F.col("target_id") == F.col("c_id")), "left")
          .withColumn("user_id", F.when(submit, F.col("actor_id")).otherwise(F.col("c_user")))
          .join(main, F.col("user_id") == F.col("mc_user"), "left"))
    missing = F.lit(False)
    for f in KYC_REQUIRED:
        missing = missing | ~text.present(field(f))
    forbidden_s = _role_only_not("seller")
    bad_id = ~checks.id_number_valid(field("sa_id_number"))
    forbidden_a = _role_only_not("admin")
    not_found = F.col("c_id").isNull()
    pre = F.when(submit, _decide([(forbidden_s, "forbidden"), (missing, "invalid"), (bad_id, "bad_id_number")])) \
           .otherwise(_decide([(forbidden_a, "forbidden"), (not_found, "not_found")]))
    j = j.withColumn("_pre", pre)
    # Events that move a user's main check: accepted-so-far submissions, and
    # admin rulings on that very check.
    events = j.filter(F.col("_pre").isNull() & F.col("user_id").isNotNull() &
                      (submit | (F.col("target_id") == F.col("mc_id"))))
    events = events.select("cmd_id", "user_id", "received_at",
                           F.when(submit, F.lit("submit")).otherwise(F.col("verb")).alias("_kind"),
                           F.coalesce(F.col("mc_status"), F.lit("none")).alias("_s0"))
    # A submission is open when the check's last event was a rejection: an
    # approval, or a submission whatever its outcome, leaves the check taken.
    events = previous_value(events, ["user_id"], ["received_at", "cmd_id"], F.col("_kind"), "_before",
                            day_chunk("received_at"))
    free = F.when(F.col("_before").isNull(), ~F.col("_s0").isin(*KYC_BLOCKING)).otherwise(
        F.col("_before") == "kyc_reject")
    status = F.when(F.col("_before") == "submit", "pending").when(F.col("_before") == "kyc_approve", "approved").when(
        F.col("_before") == "kyc_reject", "rejected").otherwise(F.nullif("_s0", F.lit("none")))
    folded = events.select(F.col("cmd_id").alias("_fc"), free.alias("accepted"), status.alias("old_status"))
    out = j.join(folded, F.col("cmd_id") == F.col("_fc"), "left")
    rejection = F.coalesce(F.col("_pre"), F.when(submit & ~F.col("accepted"), F.lit("exists")))
    acc = rejection.isNull()
    new_status = F.when(acc, F.when(submit, "pending").when(F.col("verb") == "kyc_approve", "approved")
                        .otherwise("rejected"))
    check_id = F.when(submit, F.col("mc_id")).otherwise(F.col("c_id"))
    return out.select("cmd_id", "verb", "user_id", check_id.alias("check_id"), acc.alias("accepted"),
                      rejection.alias("rejection"), new_status.alias("new_status"), "received_at", "actor_id",
                      "target_id", "old_status", F.struct(*[field(f).alias(f) for f in KYC_STORED]).alias("fields"))


def settle_kyc_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_kyc(cmd.read_log(spark, root), t.identity_checks).drop(
        "received_at", "actor_id", "target_id", "old_status", "fields")


# ---------------------------------------------------------------- suspensions, flags
def settle_suspensions(log: DataFrame, members: DataFrame, listings: DataFrame) -> DataFrame:
    """Suspend and restore both toggle the status; active listings are paused."""
    r = cmd.requests(log, ["suspend", "restore"])
    m = members.select(F.col("id").alias("m_id"), F.col("status").alias("s0"))
    j = r.join(m, F.col("target_id") == F.col("m_id"), "left")
    j = j.withColumn("rejection", _decide([(_role_only_not("admin"), "forbidden"), (F.col("m_id").isNull(), "not_found")]))
    acc = j.filter(F.col("rejection").isNull())
    acc = positions(acc.select("cmd_id", "target_id", "received_at", "s0"), ["target_id"], cmd.order_cols(), "_k",
                    day_chunk("received_at"))
    k = F.col("_k")
    susp0 = F.col("s0") == "suspended"
    old = (F.when(k == 1, F.col("s0"))
            .when(susp0, F.when(k % 2 == 1, "suspended").otherwise("active"))
            .otherwise(F.when(k % 2 == 0, "suspended").otherwise("active")))
    acc = acc.withColumn("old_status", old).withColumn(
        "new_status", F.when(F.col("old_status") == "suspended", "active").otherwise("suspended"))
    active = listings.filter(F.col("status") == "active").groupBy(F.col("seller_id").alias("_sid")) \
                     .agg(F.count(F.lit(1)).alias("_n"))
    acc = acc.join(active, F.col("target_id") == F.col("_sid"), "left").select(
        F.col("cmd_id").alias("_ac"), "old_status", "new_status",
        F.when(k == 1, F.coalesce(F.col("_n"), F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long"))
        .alias("paused_listings"))
    out = j.join(acc, F.col("cmd_id") == F.col("_ac"), "left")
    return out.select("cmd_id", F.col("target_id").alias("user_id"), F.col("rejection").isNull().alias("accepted"),
                      "rejection", "old_status", "new_status", "paused_listings", "received_at", "actor_id")


def settle_suspensions_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_suspensions(cmd.read_log(spark, root), t.members, t.listings).drop("received_at", "actor_id")


def settle_flags(log: DataFrame, flags: DataFrame) -> DataFrame:
    r = cmd.requests(log, ["flag_resolve"])
    f = flags.select(F.col("id").alias("f_id"), F.col("status").alias("f_status"))
    j = r.join(f, F.col("target_id") == F.col("f_id"), "left")
    rejection = _decide([(_role_only_not("admin"), "forbidden")])
    acc = rejection.isNull()
    new = F.when(F.coalesce(field("action") == "remove", F.lit(False)), "resolved").otherwise("dismissed")
    return j.select("cmd_id", F.col("target_id").alias("flag_id"), acc.alias("accepted"), rejection.alias("rejection"),
                    F.col("f_id").isNotNull().alias("found"), F.when(acc, new).alias("new_status"),
                    "received_at", "actor_id", "f_status")


def settle_flags_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_flags(cmd.read_log(spark, root), t.fraud_flags).drop("received_at", "actor_id", "f_status")


# ---------------------------------------------------------------- listings
EDITABLE = ("title", "description", "price", "condition", "delivery_option", "province", "township",
            "image_1", "image_2", "image_3", "status")
LISTING_STATUSES = ("active", "paused", "sold", "removed", "flagged")


def settle_listings(log: DataFrame, listings: DataFrame, shops: DataFrame, categories: DataFrame) -> DataFrame:
    r = with_errors(cmd.requests(log, ["listing_create", "listing_edit", "listing_remove"])
                    .withColumn("_v", F.col("verb"))
                    .withColumn("verb", F.when(F.col("verb") == "listing_create", "listing_create")))
    r = r.withColumn("verb", F.col("_v")).drop("_v")
    l = listings.select(F.col("id").alias("l_id"), F.col("seller_id").alias("l_seller"), F.col("status").alias("l_status"))
    s = shop_of_user(shops).select(F.col("user_id").alias("s_uid"))
    c = categories.filter(F.col("active")).select(F.col("id").alias("c_id"))
    create = F.col("verb") == "listing_create"
    j = (r.join(l, ~create & (F.col("target_id") == F.col("l_id")), "left")
          .join(s, create & (F.col("actor_id") == F.col("s_uid")), "left")
          .join(c, create & (field("category_id").try_cast("long") == F.col("c_id")), "left"))
    fields = F.coalesce(F.col("fields"), F.create_map().cast("map<string,string>"))
    given = [F.map_contains_key(fields, f) for f in EDITABLE]
    none_given = ~F.greatest(*given)

    def bad(name, allowed):
        return F.map_contains_key(fields, name) & ~F.coalesce(fields[name].isin(*allowed), F.lit(False))

    bad_edit = bad("condition", ("New", "Good", "Fair")) | bad("delivery_option", ("courier", "pickup", "both")) | \
        bad("status", LISTING_STATUSES)
    forbidden = _role_only_not("seller", "admin")
    is_seller = F.col("actor_role") == "seller"
    not_found = F.col("l_id").isNull()
    not_owner = is_seller & (F.col("l_seller") != F.col("actor_id"))
    rejection = F.when(create, _decide([(forbidden, "forbidden"), (~F.col("valid"), "invalid"),
                                        (is_seller & F.col("s_uid").isNull(), "no_shop"),
                                        (F.col("c_id").isNull(), "bad_category")])) \
        .when(F.col("verb") == "listing_edit", _decide([(forbidden, "forbidden"), (not_found, "not_found"),
                                                        (not_owner, "not_owner"), (none_given, "no_fields"),
                                                        (bad_edit, "invalid")])) \
        .otherwise(_decide([(forbidden, "forbidden"), (not_found, "not_found"), (not_owner, "not_owner")]))
    j = j.withColumn("rejection", rejection)
    acc = F.col("rejection").isNull()
    new_status = F.when(acc, F.when(create, "active")
                        .when(F.col("verb") == "listing_edit",
                              F.when(F.map_contains_key(fields, "status"), fields["status"]).otherwise(F.col("l_status")))
                        .otherwise("removed"))
    return j.select("cmd_id", "verb", F.when(~create, F.col("target_id")).alias("listing_id"), acc.alias("accepted"),
                    "rejection", new_status.alias("new_status"), "received_at", "actor_id", "fields")


def settle_listings_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return settle_listings(cmd.read_log(spark, root), t.listings, t.shops, t.categories).drop(
        "received_at", "actor_id", "fields")


# ---------------------------------------------------------------- registration
PASSWORD_ROUNDS = 20_000


@F.pandas_udf(T.StringType())
def password_hash(passwords: pd.Series, salts: pd.Series) -> pd.Series:
    """Salted PBKDF2 hashes; the salt differs for every request and is the same on a replay."""
    def one(password: str | None, salt: int) -> str | None:
        if password is None:
            return None
        key = hashlib.pbkdf2_hmac("sha256", password.encode(), str(salt).encode(), PASSWORD_ROUNDS)
        return f"pbkdf2_sha256${PASSWORD_ROUNDS}${salt}${key.hex()}"

    return pd.Series([one(p, s) for p, s in zip(passwords, salts, strict=True)], dtype=object)


def normalise_email(c: Column) -> Column:
    return F.lower(F.trim(c))


def seller_onboarding(log: DataFrame, members: DataFrame) -> DataFrame:
    """Registrations: rules, e-mail normalisation, first claim of an address wins.

    A password takes some 20 ms to hash and a few bytes to send, so the rows are
    dealt over all partitions first, and only accepted ones are hashed.
    """
    r = with_errors(cmd.requests(log, ["register"]))
    r = r.withColumn("_email", normalise_email(field("email")))
    taken = members.filter(F.col("email").isNotNull()).select(normalise_email(F.col("email")).alias("_te")).distinct() \
                   .withColumn("_taken", F.lit(True))
    j = r.join(taken, F.col("_email") == F.col("_te"), "left")
    eligible = F.col("valid") & ~F.coalesce(F.col("_taken"), F.lit(False))
    j = _first_eligible(j, "_email", eligible)
    rejection = _decide([(~F.col("valid"), "invalid"), (~F.col("_first"), "email_taken")])
    partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    j = j.withColumn("rejection", rejection).repartition(partitions, "cmd_id")
    acc = F.col("rejection").isNull()
    role = field("role")
    shop = F.when(acc & (role == "seller"),
                  F.coalesce(field("shop_name"), F.concat(field("first_name"), F.lit("'s Shop"))))
    return j.select("cmd_id", acc.alias("accepted"), "rejection", F.when(acc, F.col("_email")).alias("email"),
                    F.when(acc, role).alias("role"), F.when(acc, F.lit("pending")).alias("status"),
                    shop.alias("shop_name"), "received_at", field("first_name").alias("first_name"),
                    field("last_name").alias("last_name"),
                    password_hash(F.when(acc, field("password")), F.col("cmd_id")).alias("password_hash"))


def seller_onboarding_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return seller_onboarding(cmd.read_log(spark, root), t.members).drop(
        "received_at", "first_name", "last_name", "password_hash")


# ---------------------------------------------------------------- intake
def command_intake(log: DataFrame) -> DataFrame:
    """Deduplicated requests with a validity verdict: bad_json, unknown_verb, bad_target."""
    d = cmd.with_fields(cmd.deduplicate(log))
    untargeted = F.col("verb").isin(*cmd.UNTARGETED)
    bad_target = F.when(untargeted, F.col("target_id").isNotNull()).otherwise(F.col("target_id").isNull())
    error = _decide([(F.col("fields").isNull(), "bad_json"),
                     (~F.coalesce(F.col("verb").isin(*cmd.VERBS), F.lit(False)), "unknown_verb"),
                     (bad_target, "bad_target")])
    return d.select("cmd_id", "sent_at", "received_at", "actor_id", "actor_role", "verb", "target_id",
                    error.isNull().alias("valid"), error.alias("error"))


def command_intake_job(spark: SparkSession, root: str) -> DataFrame:
    return command_intake(cmd.read_log(spark, root))
