"""Member, identity-check and administration reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions import checks, text
from tradepost.operators.ordered import day_chunk, first_per_key, global_positions, positions
from tradepost.plans.common import as_of_lit, shop_of_user
from tradepost.sources.tables import tables

# Member columns that are secrets and never leave a job.
SECRET_COLUMNS = ("password_hash", "reset_token")


def without_secrets(members: DataFrame) -> DataFrame:
    return members.drop(*SECRET_COLUMNS)


def user_directory(members: DataFrame, shops: DataFrame, status_filter: str | None = None) -> DataFrame:
    m = without_secrets(members)
    if status_filter is not None:
        m = m.filter(F.col("status") == status_filter)
    s = shop_of_user(shops).select(F.col("user_id").alias("s_uid"), F.col("total_sales").alias("_ts"),
                                   F.col("verification_status").alias("_vs"))
    j = m.join(s, F.col("id") == F.col("s_uid"), "left").select(
        "id", "first_name", "last_name", "email", "role", "status", "created_at",
        F.coalesce("_ts", F.lit(0)).cast("int").alias("total_sales"),
        F.coalesce("_vs", F.lit("unverified")).alias("verification_status"))
    out = global_positions(j, [F.col("created_at").desc(), F.col("id").desc()], "position", day_chunk("created_at"), True)
    return out.select("position", "id", "first_name", "last_name", "email", "role", "status", "created_at",
                      "total_sales", "verification_status")


def user_directory_job(spark: SparkSession, root: str, status_filter: str | None = None) -> DataFrame:
    t = tables(spark, root)
    return user_directory(t.members, t.shops, status_filter)


USER_DIRECTORY_SQL = """
WITH shop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn
                 FROM shops WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY m.created_at DESC, m.id DESC) AS position, m.id, m.first_name, m.last_name,
       m.email, m.role, m.status, m.created_at, coalesce(s.total_sales, 0)::INT AS total_sales,
       coalesce(s.verification_status, 'unverified') AS verification_status
FROM members m LEFT JOIN shop s ON s.user_id = m.id
"""


def user_search(members: DataFrame, search: str) -> DataFrame:
    """Members whose e-mail or names contain ``search``, ignoring case and accents.

    The search text is a literal substring: % and _ have no special meaning.
    """
    needle = text.fold(F.lit(search))
    hit = F.lit(False)
    for c in ("email", "first_name", "last_name"):
        hit = hit | F.coalesce(text.fold(F.col(c)).contains(needle), F.lit(False))
    return members.filter(hit).select("id", "email", "first_name", "last_name")


def user_search_job(spark: SparkSession, root: str, search: str = "nd") -> DataFrame:
    return user_search(tables(spark, root).members, search)


def account_profile(members: DataFrame, shops: DataFrame) -> DataFrame:
    """Each member's own profile with shop fields; secrets are dropped first."""
    m = without_secrets(members)
    s = shop_of_user(shops).select(F.col("user_id").alias("s_uid"), "shop_name", "verification_status",
                                   "wallet_balance", "rating_avg")
    return m.join(s, F.col("id") == F.col("s_uid"), "left").select(
        "id", "uuid", "first_name", "last_name", "email", "phone", "role", "status", "email_verified",
        "last_login", "created_at", "shop_name", "verification_status", "wallet_balance", "rating_avg")


def account_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return account_profile(t.members, t.shops)


ACCOUNT_PROFILE_SQL = """
WITH shop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn
                 FROM shops WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT m.id, m.uuid, m.first_name, m.last_name, m.email, m.phone, m.role, m.status, m.email_verified,
       m.last_login, m.created_at, s.shop_name, s.verification_status, s.wallet_balance, s.rating_avg
FROM members m LEFT JOIN shop s ON s.user_id = m.id
"""


def check_of_user(checks_df: DataFrame) -> DataFrame:
    """A member's identity check: the row with that user_id and the smallest id."""
    return first_per_key(checks_df.filter(F.col("user_id").isNotNull()), ["user_id"], [F.col("id").asc()])


def kyc_status(members: DataFrame, checks_df: DataFrame) -> DataFrame:
    c = check_of_user(checks_df).select(F.col("user_id").alias("c_uid"), F.col("id").alias("check_id"),
                                        F.col("status").alias("_st"), "submitted_at", "reviewed_at",
                                        "rejection_reason")
    j = members.select(F.col("id").alias("user_id")).join(c, F.col("user_id") == F.col("c_uid"), "left")
    return j.select("user_id", "check_id",
                    F.when(F.col("check_id").isNull(), F.lit("not_submitted")).otherwise(F.col("_st")).alias("status"),
                    "submitted_at", "reviewed_at", "rejection_reason")


def kyc_status_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return kyc_status(t.members, t.identity_checks)


KYC_STATUS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn
                          FROM identity_checks WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT m.id AS user_id, c.id AS check_id, CASE WHEN c.id IS NULL THEN 'not_submitted' ELSE c.status END AS status,
       c.submitted_at, c.reviewed_at, c.rejection_reason
FROM members m LEFT JOIN c ON c.user_id = m.id
"""


def kyc_health(checks_df: DataFrame, as_of=None) -> DataFrame:
    now = as_of_lit(as_of)
    r = F.col("reviewed_at")
    approved = F.col("status") == "approved"
    same_month = F.month(r) == F.month(now)
    mtd = same_month & (F.year(r) == F.year(now)) & (r <= now)
    return checks_df.agg(
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(approved & r.isNotNull() & same_month).alias("approved_month_any_year"),
        F.count_if(approved & r.isNotNull() & mtd).alias("approved_mtd"))


def kyc_health_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return kyc_health(tables(spark, root).identity_checks, as_of)


KYC_HEALTH_SQL = """
SELECT count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'approved' AND month(reviewed_at) = 7) AS approved_month_any_year,
       count(*) FILTER (WHERE status = 'approved' AND month(reviewed_at) = 7 AND year(reviewed_at) = 2026
                        AND reviewed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') AS approved_mtd
FROM identity_checks
"""

QUEUE_STATUSES = ("pending", "flagged")


def verification_queue(checks_df: DataFrame, members: DataFrame, shops: DataFrame,
                       status_filter: str | None = None) -> DataFrame:
    statuses = QUEUE_STATUSES if status_filter is None else (status_filter,)
    c = checks_df.filter(F.col("status").isin(*statuses))
    m = members.select(F.col("id").alias("m_id"), text.full_name("first_name", "last_name").alias("full_name"),
                       "email", "phone")
    s = shop_of_user(shops).select(F.col("user_id").alias("s_uid"), "shop_name", "province", "township")
    j = (c.join(m, F.col("user_id") == F.col("m_id"))
          .join(s, F.col("user_id") == F.col("s_uid"), "left"))
    rows = j.select("id", "status", "submitted_at", "full_name", "email", "phone", "shop_name", "province",
                    "township", text.present("id_front_path").alias("has_front"),
                    text.present("id_back_path").alias("has_back"),
                    text.present("selfie_path").alias("has_selfie"),
                    text.present("address_proof_path").alias("has_address_proof"))
    out = global_positions(rows, [F.col("submitted_at").asc(), F.col("id").asc()], "position", day_chunk("submitted_at"))
    return out.select("position", *rows.columns)


def verification_queue_job(spark: SparkSession, root: str, status_filter: str | None = None) -> DataFrame:
    t = tables(spark, root)
    return verification_queue(t.identity_checks, t.members, t.shops, status_filter)


VERIFICATION_QUEUE_SQL = """
WITH shop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn
                 FROM shops WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY c.submitted_at, c.id) AS position, c.id, c.status, c.submitted_at,
       m.first_name || ' ' || m.last_name AS full_name, m.email, m.phone, s.shop_name, s.province, s.township,
       coalesce(c.id_front_path, '') <> '' AS has_front, coalesce(c.id_back_path, '') <> '' AS has_back,
       coalesce(c.selfie_path, '') <> '' AS has_selfie, coalesce(c.address_proof_path, '') <> '' AS has_address_proof
FROM identity_checks c JOIN members m ON m.id = c.user_id LEFT JOIN shop s ON s.user_id = c.user_id
WHERE c.status IN ('pending', 'flagged')
"""


def fraud_flag_queue(flags: DataFrame) -> DataFrame:
    f = flags.filter(F.col("status") == "open").select(
        "id", "flagged_type", "flagged_id", "reason", "severity", "flagged_by", "created_at")
    total = f.agg(F.count(F.lit(1)).alias("total"))
    out = global_positions(f, [F.col("created_at").desc(), F.col("id").desc()], "position", day_chunk("created_at"), True)
    return out.crossJoin(F.broadcast(total)).select("position", *f.columns, "total")


def fraud_flag_queue_job(spark: SparkSession, root: str) -> DataFrame:
    return fraud_flag_queue(tables(spark, root).fraud_flags)


FRAUD_FLAG_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, id, flagged_type, flagged_id, reason,
       severity, flagged_by, created_at, count(*) OVER () AS total
FROM fraud_flags WHERE status = 'open'
"""


def email_duplicates(members: DataFrame) -> DataFrame:
    key = F.lower(F.trim(F.col("email")))
    return (members.filter(F.col("email").isNotNull()).groupBy(key.alias("email_key"))
            .agg(F.count(F.lit(1)).alias("members"), F.sort_array(F.collect_list("id")).alias("ids"))
            .filter(F.col("members") >= 2))


def email_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return email_duplicates(tables(spark, root).members)


def kyc_id_check(checks_df: DataFrame) -> DataFrame:
    return checks_df.select("id", "user_id", F.col("sa_id_number").alias("number"),
                            checks.id_number_valid("sa_id_number").alias("valid"))


def kyc_id_check_job(spark: SparkSession, root: str) -> DataFrame:
    return kyc_id_check(tables(spark, root).identity_checks)


def admin_overview(members, listings, escrow, disputes, purchases, checks_df, as_of=None) -> DataFrame:
    """Seven administrator figures, each one pass over its table, as one row."""
    now = as_of_lit(as_of)
    c = F.col("created_at")
    u = members.agg(F.count(F.lit(1)).alias("total_users"),
                    F.count_if(F.to_date(c) == F.to_date(now)).alias("new_users_today"))
    l = listings.agg(F.count_if(F.col("status") == "active").alias("active_listings"))
    e = escrow.agg(F.coalesce(F.sum(F.when(F.col("status") == "held", F.col("amount"))), F.lit(0))
                   .cast("decimal(38,2)").alias("escrow_held"))
    d = disputes.agg(F.count_if(F.col("status").isin("open", "in_review")).alias("open_disputes"))
    rev = ~F.col("status").isin("cancelled", "refunded")
    month = F.month(c) == F.month(now)
    mtd = month & (F.year(c) == F.year(now)) & (c <= now)
    p = purchases.agg(
        F.coalesce(F.sum(F.when(rev & month, F.col("platform_fee"))), F.lit(0)).cast("decimal(38,2)")
        .alias("revenue_month_any_year"),
        F.coalesce(F.sum(F.when(rev & mtd, F.col("platform_fee"))), F.lit(0)).cast("decimal(38,2)")
        .alias("revenue_mtd"))
    v = checks_df.agg(F.count_if(F.col("status") == "pending").alias("verif_pending"))
    row = u.crossJoin(l).crossJoin(e).crossJoin(d).crossJoin(p).crossJoin(v)
    return row.select("total_users", "active_listings", "escrow_held", "open_disputes", "revenue_month_any_year",
                      "revenue_mtd", "verif_pending", "new_users_today")


def admin_overview_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return admin_overview(t.members, t.listings, t.escrow_holds, t.disputes, t.purchases, t.identity_checks, as_of)


ADMIN_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM members) AS total_users,
       (SELECT count(*) FROM listings WHERE status = 'active') AS active_listings,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM escrow_holds WHERE status = 'held') AS escrow_held,
       (SELECT count(*) FROM disputes WHERE status IN ('open', 'in_review')) AS open_disputes,
       (SELECT CAST(coalesce(sum(platform_fee), 0) AS DECIMAL(38,2)) FROM purchases
        WHERE status NOT IN ('cancelled', 'refunded') AND month(created_at) = 7) AS revenue_month_any_year,
       (SELECT CAST(coalesce(sum(platform_fee), 0) AS DECIMAL(38,2)) FROM purchases
        WHERE status NOT IN ('cancelled', 'refunded') AND month(created_at) = 7 AND year(created_at) = 2026
          AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') AS revenue_mtd,
       (SELECT count(*) FROM identity_checks WHERE status = 'pending') AS verif_pending,
       (SELECT count(*) FROM members WHERE CAST(created_at AS DATE) = DATE '2026-07-01') AS new_users_today
"""


def seller_reviews(reviews: DataFrame, members: DataFrame) -> DataFrame:
    totals = reviews.groupBy(F.col("seller_id").alias("t_sid")).agg(F.count(F.lit(1)).alias("total"))
    m = members.select(F.col("id").alias("m_id"), text.public_name("first_name", "last_name").alias("reviewer"))
    r = reviews.join(m, F.col("reviewer_id") == F.col("m_id")).select(
        "seller_id", "id", "rating", "comment", "created_at", "reviewer")
    r = positions(r, ["seller_id"], [F.col("created_at").desc(), F.col("id").desc()], "position",
                  day_chunk("created_at"), descending=True)
    j = r.join(totals, F.col("seller_id").eqNullSafe(F.col("t_sid")), "left")
    return j.select("seller_id", "position", "id", "rating", "comment", "created_at", "reviewer", "total")


def seller_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return seller_reviews(t.reviews, t.members)


SELLER_REVIEWS_SQL = """
WITH t AS (SELECT seller_id, count(*) AS total FROM reviews GROUP BY seller_id)
SELECT r.seller_id, row_number() OVER (PARTITION BY r.seller_id ORDER BY r.created_at DESC, r.id DESC) AS position,
       r.id, r.rating, r.comment, r.created_at, m.first_name || ' ' || left(m.last_name, 1) || '.' AS reviewer, t.total
FROM reviews r JOIN members m ON m.id = r.reviewer_id LEFT JOIN t ON t.seller_id IS NOT DISTINCT FROM r.seller_id
"""
