"""Order, dispute and escrow reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions import money, text
from tradepost.operators.ordered import day_chunk, first_per_key, global_positions, positions
from tradepost.plans.common import as_of_lit, shop_of_user
from tradepost.sources.tables import tables

NOT_REVENUE = ("cancelled", "refunded")


def escrow_of_order(escrow: DataFrame) -> DataFrame:
    """An order's escrow: the escrow_holds row with the smallest id."""
    return first_per_key(escrow.filter(F.col("order_id").isNotNull()), ["order_id"], [F.col("id").asc()])


def order_parties(purchases: DataFrame, listings: DataFrame, members: DataFrame,
                  shops: DataFrame | None = None) -> DataFrame:
    """Purchases joined to their listing, buyer and seller (and the seller's shop
    when ``shops`` is given); purchases failing a join are left out."""
    p = purchases.alias("p")
    l = listings.select(F.col("id").alias("l_id"), F.col("title").alias("listing_title"),
                        F.col("image_1").alias("listing_image_1"))
    buyer = members.select(F.col("id").alias("b_id"),
                           text.full_name("first_name", "last_name").alias("buyer_name"),
                           F.col("phone").alias("buyer_phone"))
    seller = members.select(F.col("id").alias("s_id"),
                            text.full_name("first_name", "last_name").alias("seller_name"))
    out = (p.join(l, F.col("p.listing_id") == F.col("l_id"))
            .join(buyer, F.col("p.buyer_id") == F.col("b_id"))
            .join(seller, F.col("p.seller_id") == F.col("s_id")))
    if shops is not None:
        sh = shop_of_user(shops).select(F.col("user_id").alias("sh_user_id"), "shop_name")
        out = out.join(sh, F.col("p.seller_id") == F.col("sh_user_id")).drop("sh_user_id")
    return out.drop("l_id", "b_id", "s_id")


# ---------------------------------------------------------------- revenue
def revenue_summary(purchases: DataFrame) -> DataFrame:
    p = purchases.filter(~F.col("status").isin(*NOT_REVENUE))
    return (p.groupBy(F.to_date("created_at").alias("sale_date"))
             .agg(F.count(F.lit(1)).alias("total_orders"),
                  F.sum("amount").cast("decimal(20,2)").alias("gross_revenue"),
                  F.sum("platform_fee").cast("decimal(20,2)").alias("platform_revenue"),
                  F.sum("seller_payout").cast("decimal(20,2)").alias("seller_payouts")))


def revenue_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_summary(tables(spark, root).purchases)


REVENUE_SUMMARY_SQL = """
SELECT CAST(created_at AS DATE) AS sale_date, count(*) AS total_orders,
       CAST(sum(amount) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(sum(platform_fee) AS DECIMAL(20,2)) AS platform_revenue,
       CAST(sum(seller_payout) AS DECIMAL(20,2)) AS seller_payouts
FROM purchases WHERE status NOT IN ('cancelled', 'refunded') GROUP BY 1
"""


def province_revenue_monthly(purchases: DataFrame, listings: DataFrame) -> DataFrame:
    """Monthly orders, gross and fees per listing province folded for case, accents and blanks."""
    p = purchases.filter(~F.col("status").isin(*NOT_REVENUE)).select("listing_id", "amount",
                                                                      "platform_fee", "created_at")
    l = listings.select(F.col("id").alias("l_id"), text.fold(F.trim(F.col("province"))).alias("province_key"))
    j = p.join(l, F.col("listing_id") == F.col("l_id"))
    return (j.groupBy("province_key", F.trunc(F.to_date("created_at"), "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.sum("amount").cast("decimal(20,2)").alias("gross"),
                  F.sum("platform_fee").cast("decimal(20,2)").alias("fees")))


def province_revenue_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return province_revenue_monthly(t.purchases, t.listings)


# ---------------------------------------------------------------- fees
def fee_split(purchases: DataFrame) -> DataFrame:
    """Fee and payout of every order under each fee plan."""
    plans = F.explode(F.array(*[F.struct(F.lit(n).alias("plan"), F.lit(r).alias("rate"))
                                for n, r in money.FEE_PLANS.items()])).alias("pl")
    p = purchases.select("id", "amount", plans)
    rate = F.col("pl.rate").cast("decimal(4,3)")
    fee = F.round(F.col("amount") * rate, 2).cast("decimal(10,2)")
    return p.select("id", F.col("pl.plan").alias("plan"), "amount", fee.alias("fee"),
                    (F.col("amount") - fee).cast("decimal(10,2)").alias("payout"))


def fee_split_job(spark: SparkSession, root: str) -> DataFrame:
    return fee_split(tables(spark, root).purchases)


FEE_SPLIT_SQL = """
SELECT id, plan, amount, CAST(round(amount * rate, 2) AS DECIMAL(10,2)) AS fee,
       CAST(amount - round(amount * rate, 2) AS DECIMAL(10,2)) AS payout
FROM purchases, (VALUES ('starter', 0.04::DECIMAL(4,3)), ('hustler', 0.025::DECIMAL(4,3)),
                        ('enterprise', 0.02::DECIMAL(4,3))) r(plan, rate)
"""


def recon_fees(purchases: DataFrame) -> DataFrame:
    expected = money.fee(F.col("amount"))
    p = purchases.select("id", "amount", "platform_fee", "seller_payout", expected.alias("expected_fee"))
    p = p.withColumn("fee_ok", F.coalesce(F.col("platform_fee") == F.col("expected_fee"), F.lit(False)))
    p = p.withColumn("split_ok", F.coalesce(
        (F.col("platform_fee") + F.col("seller_payout")) == F.col("amount"), F.lit(False)))
    return p.filter(~F.col("fee_ok") | ~F.col("split_ok"))


def recon_fees_job(spark: SparkSession, root: str) -> DataFrame:
    return recon_fees(tables(spark, root).purchases)


RECON_FEES_SQL = """
SELECT * FROM (
  SELECT id, amount, platform_fee, seller_payout,
         CAST(round(amount * 0.04, 2) AS DECIMAL(10,2)) AS expected_fee,
         coalesce(platform_fee = CAST(round(amount * 0.04, 2) AS DECIMAL(10,2)), false) AS fee_ok,
         coalesce(platform_fee + seller_payout = amount, false) AS split_ok
  FROM purchases) WHERE NOT fee_ok OR NOT split_ok
"""


def order_number_collisions(purchases: DataFrame) -> DataFrame:
    return (purchases.filter(F.col("order_number").isNotNull()).groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("orders"), F.sort_array(F.collect_list("id")).alias("ids"))
            .filter(F.col("orders") > 1))


def order_number_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return order_number_collisions(tables(spark, root).purchases)


ORDER_NUMBER_COLLISIONS_SQL = """
SELECT order_number, count(*) AS orders, list_sort(list(id)) AS ids FROM purchases
WHERE order_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


# ---------------------------------------------------------------- escrow
# Age rules of held escrow: sorted first when older than 48 whole hours,
# 'stalled' when the rounded age exceeds 72 hours, overdue when more than 72
# whole (truncated) hours have passed.
SORT_FIRST_HOURS = 48
STALLED_HOURS = 72
OVERDUE_HOURS = 72


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from start to end, truncated."""
    return F.timestamp_diff("HOUR", start, end)


def escrow_ageing(escrow: DataFrame, as_of=None) -> DataFrame:
    """Held escrow per age band; all four bands always present."""
    h = whole_hours(F.col("held_at"), as_of_lit(as_of))
    band = (F.when(h < 24, "0-24").when(h < 48, "24-48").when(h <= 72, "48-72").otherwise("over_72"))
    held = escrow.filter(F.col("status") == "held").select(band.alias("band"), "amount")
    agg = held.groupBy("band").agg(F.count(F.lit(1)).alias("escrows"), F.sum("amount").alias("amount"))
    bands = escrow.sparkSession.createDataFrame([(b,) for b in ("0-24", "24-48", "48-72", "over_72")], "band string")
    return (F.broadcast(bands).join(agg, "band", "left")
            .select("band", F.coalesce("escrows", F.lit(0)).cast("long").alias("escrows"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("amount")))


def escrow_ageing_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return escrow_ageing(tables(spark, root).escrow_holds, as_of)


ESCROW_AGEING_SQL = """
WITH h AS (SELECT amount, date_sub('hour', held_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS h
           FROM escrow_holds WHERE status = 'held'),
b AS (SELECT CASE WHEN h < 24 THEN '0-24' WHEN h < 48 THEN '24-48' WHEN h <= 72 THEN '48-72'
                  ELSE 'over_72' END AS band, amount FROM h)
SELECT n.band, count(b.band) AS escrows, CAST(coalesce(sum(b.amount), 0) AS DECIMAL(20,2)) AS amount
FROM (VALUES ('0-24'), ('24-48'), ('48-72'), ('over_72')) n(band) LEFT JOIN b ON b.band = n.band
GROUP BY n.band
"""


def escrow_health(escrow: DataFrame, as_of=None) -> DataFrame:
    held = escrow.filter(F.col("status") == "held")
    h = whole_hours(F.col("held_at"), as_of_lit(as_of))
    return held.agg(F.count(F.lit(1)).alias("held_orders"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("total_held"),
                    F.count_if(h > OVERDUE_HOURS).alias("overdue"))


def escrow_health_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return escrow_health(tables(spark, root).escrow_holds, as_of)


ESCROW_HEALTH_SQL = """
SELECT count(*) AS held_orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_held,
       count(*) FILTER (WHERE date_sub('hour', held_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') > 72) AS overdue
FROM escrow_holds WHERE status = 'held'
"""


def escrow_overview(escrow, purchases, listings, members, as_of=None) -> DataFrame:
    """Held escrow with parties, age and stalled mark, long-held first."""
    now = as_of_lit(as_of)
    e = escrow.filter(F.col("status") == "held").select(
        "id", "order_id", "held_at")
    o = order_parties(purchases, listings, members).select(
        F.col("id").alias("o_id"), "order_number", "amount", F.col("status").alias("order_status"),
        "listing_title", "buyer_name", "seller_name")
    j = e.join(o, F.col("order_id") == F.col("o_id")).drop("o_id")
    secs = (F.unix_micros(now) - F.unix_micros(F.col("held_at"))) / F.lit(3_600_000_000)
    j = j.withColumn("age_hours", F.round(secs.cast("decimal(30,10)"), 0).cast("long"))
    j = j.withColumn("state", F.when(F.col("age_hours") > STALLED_HOURS, "stalled").otherwise("active"))
    # Long-held escrow comes first, the oldest of it first: that is the order of held_at.
    out = global_positions(j, [F.col("held_at").asc(), F.col("id").asc()], "position", day_chunk("held_at"))
    return out.select("position", "id", "order_id", "order_number", "amount", "order_status", "held_at",
                      "listing_title", "buyer_name", "seller_name", "age_hours", "state")


def escrow_overview_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return escrow_overview(t.escrow_holds, t.purchases, t.listings, t.members, as_of)


def recon_escrow(purchases: DataFrame, escrow: DataFrame) -> DataFrame:
    """Missing, unexpected, contradicting and orphaned escrow rows."""
    st = F.col("o_status")
    expected = (F.when(st == "confirmed", "released")
                 .when(st.isin("cancelled", "refunded"), "refunded")
                 .when(st.isin("paid", "dispatched", "delivered", "disputed"), "held"))
    o = purchases.select(F.col("id").alias("o_id"), F.col("status").alias("o_status"))
    e = escrow.select(F.col("id").alias("escrow_id"), F.col("order_id").alias("e_order_id"),
                      F.col("status").alias("escrow_status"))
    j = o.join(e, F.col("o_id") == F.col("e_order_id"), "full_outer").withColumn("_exp", expected)
    order_id = F.coalesce(F.col("o_id"), F.col("e_order_id"))
    problem = (F.when(F.col("o_id").isNull(), "orphan_escrow")
                .when(F.col("escrow_id").isNull() & F.col("_exp").isNotNull(), "missing_escrow")
                .when(F.col("escrow_id").isNotNull() & (st == "pending_payment"), "unexpected_escrow")
                .when(F.col("escrow_id").isNotNull() & ~F.col("escrow_status").eqNullSafe(F.col("_exp")),
                      "status_mismatch"))
    out = j.select(order_id.alias("order_id"), "escrow_id", problem.alias("problem"),
                   F.col("o_status").alias("order_status"), "escrow_status",
                   F.when(F.col("o_id").isNull() | (st == "pending_payment"), F.lit(None).cast("string"))
                    .otherwise(F.col("_exp")).alias("expected"))
    return out.filter(F.col("problem").isNotNull())


def recon_escrow_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return recon_escrow(t.purchases, t.escrow_holds)


RECON_ESCROW_SQL = """
WITH j AS (
  SELECT o.id AS o_id, o.status AS o_status, e.id AS escrow_id, e.order_id AS e_order_id,
         e.status AS escrow_status,
         CASE WHEN o.status = 'confirmed' THEN 'released'
              WHEN o.status IN ('cancelled', 'refunded') THEN 'refunded'
              WHEN o.status IN ('paid', 'dispatched', 'delivered', 'disputed') THEN 'held' END AS exp
  FROM purchases o FULL OUTER JOIN escrow_holds e ON o.id = e.order_id),
p AS (
  SELECT coalesce(o_id, e_order_id) AS order_id, escrow_id,
         CASE WHEN o_id IS NULL THEN 'orphan_escrow'
              WHEN escrow_id IS NULL AND exp IS NOT NULL THEN 'missing_escrow'
              WHEN escrow_id IS NOT NULL AND o_status = 'pending_payment' THEN 'unexpected_escrow'
              WHEN escrow_id IS NOT NULL AND escrow_status IS DISTINCT FROM exp THEN 'status_mismatch'
         END AS problem,
         o_status AS order_status, escrow_status,
         CASE WHEN o_id IS NULL OR o_status = 'pending_payment' THEN NULL ELSE exp END AS expected
  FROM j)
SELECT * FROM p WHERE problem IS NOT NULL
"""


# ---------------------------------------------------------------- disputes
OPEN_DESK = ("open", "in_review")


def dispute_rows(disputes, purchases, listings, members, shops) -> DataFrame:
    """Disputes joined to order, listing, parties and shop (inner joins)."""
    o = order_parties(purchases, listings, members, shops).select(
        F.col("id").alias("o_id"), "order_number", "amount", "buyer_id", "seller_id", "listing_title",
        "buyer_name", "seller_name", "shop_name")
    return disputes.join(o, F.col("order_id") == F.col("o_id")).drop("o_id")


def open_disputes(disputes, purchases, listings, members, shops) -> DataFrame:
    d = disputes.filter(F.col("status").isin(*OPEN_DESK))
    return dispute_rows(d, purchases, listings, members, shops).select(
        "id", "dispute_number", "reason", "description", "status", "opened_at", "order_number", "amount",
        "listing_title", "buyer_name", "seller_name", "shop_name")


def open_disputes_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return open_disputes(t.disputes, t.purchases, t.listings, t.members, t.shops)


OPEN_DISPUTES_SQL = """
WITH shop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn
                 FROM shops WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT d.id, d.dispute_number, d.reason, d.description, d.status, d.opened_at, o.order_number, o.amount,
       l.title AS listing_title, b.first_name || ' ' || b.last_name AS buyer_name,
       s.first_name || ' ' || s.last_name AS seller_name, sh.shop_name
FROM disputes d JOIN purchases o ON d.order_id = o.id JOIN listings l ON o.listing_id = l.id
JOIN members b ON o.buyer_id = b.id JOIN members s ON o.seller_id = s.id
JOIN shop sh ON sh.user_id = o.seller_id
WHERE d.status IN ('open', 'in_review')
"""


def admin_ids(members: DataFrame) -> Column:
    """Sorted ids of all administrators, as a scalar subquery evaluated once.

    Every order and dispute is visible to every administrator, so each output
    row carries this array anyway; it is no larger than one output row.
    """
    return members.filter(F.col("role") == "admin").select(
        F.sort_array(F.collect_set("id"))).scalar()


def visible_disputes(disputes, purchases, listings, members, shops, status: str = "open") -> DataFrame:
    d = disputes.filter(F.col("status") == status)
    rows = dispute_rows(d, purchases, listings, members, shops)
    viewers = F.array_distinct(F.concat(F.array(F.col("buyer_id"), F.col("seller_id")), admin_ids(members)))
    pairs = rows.select(F.explode(viewers).alias("viewer_id"), F.col("id").alias("dispute_id"),
                        "dispute_number", "reason", "status", "opened_at", "order_number", "amount",
                        "listing_title", "buyer_name", "seller_name", "shop_name")
    pairs = pairs.filter(F.col("viewer_id").isNotNull())
    out = positions(pairs, ["viewer_id"], [F.col("opened_at").desc(), F.col("dispute_id").desc()],
                    "position", day_chunk("opened_at"), descending=True)
    return out.select("viewer_id", "dispute_id", "position", "dispute_number", "reason", "status",
                      "opened_at", "order_number", "amount", "listing_title", "buyer_name", "seller_name",
                      "shop_name")


def visible_disputes_job(spark: SparkSession, root: str, status: str = "open") -> DataFrame:
    t = tables(spark, root)
    return visible_disputes(t.disputes, t.purchases, t.listings, t.members, t.shops, status)


VISIBLE_DISPUTES_SQL = """
WITH shop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn
                 FROM shops WHERE user_id IS NOT NULL) WHERE rn = 1),
d AS (
  SELECT d.id AS dispute_id, d.dispute_number, d.reason, d.status, d.opened_at, o.order_number, o.amount,
         o.buyer_id, o.seller_id, l.title AS listing_title,
         b.first_name || ' ' || b.last_name AS buyer_name, s.first_name || ' ' || s.last_name AS seller_name,
         sh.shop_name
  FROM disputes d JOIN purchases o ON d.order_id = o.id JOIN listings l ON o.listing_id = l.id
  JOIN members b ON o.buyer_id = b.id JOIN members s ON o.seller_id = s.id
  JOIN shop sh ON sh.user_id = o.seller_id WHERE d.status = 'open'),
v AS (
  SELECT buyer_id AS viewer_id, * FROM d UNION SELECT seller_id, * FROM d
  UNION SELECT m.id, d.* FROM d, members m WHERE m.role = 'admin')
SELECT viewer_id, dispute_id,
       row_number() OVER (PARTITION BY viewer_id ORDER BY opened_at DESC, dispute_id DESC) AS position,
       dispute_number, reason, status, opened_at, order_number, amount, listing_title, buyer_name,
       seller_name, shop_name
FROM v
"""


def dispute_rate_by_seller(purchases: DataFrame, disputes: DataFrame) -> DataFrame:
    o = purchases.filter(F.col("status") != "pending_payment").select("id", "seller_id")
    disputed = disputes.select(F.col("order_id")).distinct()
    flagged = o.join(disputed.withColumn("_d", F.lit(1)), F.col("id") == F.col("order_id"), "left")
    return (flagged.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.count("_d").alias("disputed"))
            .withColumn("rate", F.col("disputed").cast("double") / F.col("orders").cast("double")))


def dispute_rate_by_seller_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return dispute_rate_by_seller(t.purchases, t.disputes)


DISPUTE_RATE_BY_SELLER_SQL = """
SELECT seller_id, count(*) AS orders, count(d.order_id) AS disputed,
       count(d.order_id)::DOUBLE / count(*)::DOUBLE AS rate
FROM purchases p LEFT JOIN (SELECT DISTINCT order_id FROM disputes) d ON d.order_id = p.id
WHERE p.status <> 'pending_payment' GROUP BY seller_id
"""


# ---------------------------------------------------------------- member order views
def my_orders(purchases, listings, members, shops, escrow) -> DataFrame:
    """Each member's orders as buyer and as seller, newest first."""
    e = escrow_of_order(escrow).select(F.col("order_id").alias("e_order_id"),
                                       F.col("status").alias("escrow_status"))
    o = order_parties(purchases, listings, members, shops).join(
        e, F.col("id") == F.col("e_order_id"), "left")
    sides = F.explode(F.array(F.struct(F.lit("buyer").alias("side"), F.col("buyer_id").alias("viewer_id")),
                              F.struct(F.lit("seller").alias("side"), F.col("seller_id").alias("viewer_id"))))
    rows = o.select(sides.alias("v"), "id", "order_number", "amount", "status", "delivery_option",
                    "created_at", "confirmed_at", "listing_title", "escrow_status", "buyer_name",
                    "seller_name", "shop_name").select("v.viewer_id", "v.side", "*").drop("v")
    out = positions(rows, ["viewer_id", "side"], [F.col("created_at").desc(), F.col("id").desc()],
                    "position", day_chunk("created_at"), descending=True)
    return out.select("viewer_id", "side", "position", "id", "order_number", "amount", "status",
                      "delivery_option", "created_at", "confirmed_at", "listing_title", "escrow_status",
                      "buyer_name", "seller_name", "shop_name")


def my_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return my_orders(t.purchases, t.listings, t.members, t.shops, t.escrow_holds)


MY_ORDERS_SQL = """
WITH shop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn
                 FROM shops WHERE user_id IS NOT NULL) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) AS rn
                     FROM escrow_holds WHERE order_id IS NOT NULL) WHERE rn = 1),
o AS (
  SELECT o.*, l.title AS listing_title, e.status AS escrow_status,
         b.first_name || ' ' || b.last_name AS buyer_name, s.first_name || ' ' || s.last_name AS seller_name,
         sh.shop_name
  FROM purchases o JOIN listings l ON o.listing_id = l.id JOIN members b ON o.buyer_id = b.id
  JOIN members s ON o.seller_id = s.id JOIN shop sh ON sh.user_id = o.seller_id
  LEFT JOIN e ON e.order_id = o.id),
v AS (SELECT buyer_id AS viewer_id, 'buyer' AS side, * FROM o
      UNION ALL SELECT seller_id, 'seller', * FROM o)
SELECT viewer_id, side,
       row_number() OVER (PARTITION BY viewer_id, side ORDER BY created_at DESC, id DESC) AS position,
       id, order_number, amount, status, delivery_option, created_at, confirmed_at, listing_title,
       escrow_status, buyer_name, seller_name, shop_name
FROM v
"""


def order_detail(purchases, listings, members, shops, escrow) -> DataFrame:
    e = escrow_of_order(escrow).select(F.col("order_id").alias("e_order_id"),
                                       F.col("status").alias("escrow_status"), "held_at", "released_at")
    o = order_parties(purchases, listings, members, shops).join(
        e, F.col("id") == F.col("e_order_id"), "left")
    # buyer_id and seller_id are never null, and collect_set drops nulls.
    viewers = F.sort_array(F.array_distinct(
        F.concat(F.array(F.col("buyer_id"), F.col("seller_id")), admin_ids(members))))
    return o.select("id", "order_number", "listing_id", "buyer_id", "seller_id", "amount", "platform_fee",
                    "seller_payout", "status", "created_at", "listing_title",
                    F.col("listing_image_1").alias("image_1"), "escrow_status", "held_at", "released_at",
                    "buyer_name", "buyer_phone", "seller_name", "shop_name", viewers.alias("viewers"))


def order_detail_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return order_detail(t.purchases, t.listings, t.members, t.shops, t.escrow_holds)


# ---------------------------------------------------------------- progress
STEP_INDEX = {"paid": 0, "dispatched": 1, "delivered": 2, "confirmed": 3}
STEP_LABELS = ["Paid", "Dispatched", "Delivered", "Confirmed"]
SELLER_ACTIONS = {"paid": "Confirm Dispatch", "dispatched": "Awaiting Buyer", "confirmed": "Completed ✓"}


def order_progress(purchases: DataFrame, as_of=None) -> DataFrame:
    st = F.col("status")
    idx = F.lit(0)
    for name, i in STEP_INDEX.items():
        idx = F.when(st == name, F.lit(i)).otherwise(idx)
    idx = F.coalesce(idx, F.lit(0))
    action = F.lit(None).cast("string")
    for name, label in SELLER_ACTIONS.items():
        action = F.when(st == name, F.lit(label)).otherwise(action)
    secs = F.floor((F.unix_micros(as_of_lit(as_of)) - F.unix_micros(F.col("created_at"))) / F.lit(1_000_000))
    age = (F.when(secs < 60, F.lit("just now"))
            .when(secs < 3600, F.concat(F.floor(secs / 60).cast("string"), F.lit(" min ago")))
            .when(secs < 86400, F.concat(F.floor(secs / 3600).cast("string"), F.lit(" hr ago")))
            .otherwise(F.concat(F.floor(secs / 86400).cast("string"), F.lit(" days ago"))))
    return purchases.select(
        "id", "status", idx.cast("int").alias("step_index"),
        F.element_at(F.array(*[F.lit(s) for s in STEP_LABELS]), idx + 1).alias("step_label"),
        F.coalesce(st.isin("dispatched", "delivered"), F.lit(False)).alias("can_confirm"),
        F.coalesce(st == "confirmed", F.lit(False)).alias("can_review"),
        F.coalesce(st.isin("paid", "dispatched"), F.lit(False)).alias("can_dispute"),
        action.alias("seller_action"), money.rand_text(F.col("amount")).alias("amount_text"),
        age.alias("age_text"))


def order_progress_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return order_progress(tables(spark, root).purchases, as_of)
