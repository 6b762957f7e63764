"""Member vetting: accounts that belong together, and the history of identity checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions import checks, text
from tradepost.operators.components import components
from tradepost.operators.ordered import day_chunk, previous_value, running_total
from tradepost.plans.members import check_of_user
from tradepost.plans.settle import KYC_BLOCKING, KYC_REQUIRED
from tradepost.sources import commands as cmd
from tradepost.sources.commands import field
from tradepost.sources.tables import tables

DEFAULT_REASON = "Documents unclear or incomplete"


# ---------------------------------------------------------------- linked accounts
def _digits(col: str) -> Column:
    return F.regexp_replace(col, "[^0-9]", "")


def _marks(members: DataFrame, shops: DataFrame, checks_df: DataFrame) -> DataFrame:
    """(member_id, kind, mark, part): everything that can tie two accounts together."""
    def mark(kind, value, part=F.lit("")):
        return F.struct(F.lit(kind).alias("kind"), value.alias("mark"), part.alias("part"))

    known = members.select(F.col("id").alias("member_id"))
    contact = members.select(F.col("id").alias("member_id"), F.explode(F.array(
        mark("email", F.lower(F.trim("email"))), mark("phone", _digits("phone")))).alias("m"))
    identity = checks_df.select(F.col("user_id").alias("member_id"), mark("identity", _digits("sa_id_number")).alias("m"))
    payout = (shops.select(F.col("user_id").alias("member_id"), F.explode("payout_accounts").alias("p"))
              .filter(text.present("p.bank_name"))
              .select("member_id", mark("payout", F.col("p.account_number"), F.col("p.bank_name")).alias("m")))
    owned = identity.unionByName(payout).join(known, "member_id", "left_semi")
    return contact.unionByName(owned).select("member_id", "m.*").filter(text.present("mark")).distinct()


def linked_accounts(spark: SparkSession, members: DataFrame, shops: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Groups of accounts that share an e-mail, phone, identity number or payout account.

    Accounts with the same mark are each tied to the smallest of them, so a
    mark that many accounts share gives as many links as accounts, not pairs.
    """
    marks = _marks(members, shops, checks_df)
    first = (marks.groupBy("kind", "mark", "part")
             .agg(F.min("member_id").alias("first_id"), F.max("member_id").alias("last_id"))
             .filter("first_id < last_id").drop("last_id"))
    links = marks.join(first, ["kind", "mark", "part"]).filter("member_id > first_id")
    grouped = components(spark, links, "member_id", "first_id")
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return grouped.join(sizes, "component").select(
        F.col("node").alias("member_id"), F.col("component").alias("group_id"), "members")


def linked_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return linked_accounts(spark, t.members, t.shops, t.identity_checks)


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE own AS (
  SELECT user_id AS id, 'i' AS k, regexp_replace(sa_id_number, '[^0-9]', '', 'g') AS v, '' AS w FROM identity_checks
  UNION ALL SELECT user_id, 'a', p.account_number, p.bank_name
            FROM (SELECT user_id, unnest(payout_accounts) AS p FROM shops) WHERE p.bank_name <> ''),
marks AS (
  SELECT id, 'e' AS k, lower(trim(email)) AS v, '' AS w FROM members
  UNION SELECT id, 'p', regexp_replace(phone, '[^0-9]', '', 'g'), '' FROM members
  UNION SELECT * FROM own WHERE id IN (SELECT id FROM members)),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM marks x JOIN marks y USING (k, v, w) WHERE x.id <> y.id AND v <> ''),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
g AS (SELECT a AS member_id, least(a, min(b)) AS group_id FROM reach GROUP BY a)
SELECT member_id, group_id, count(*) OVER (PARTITION BY group_id) AS members FROM g
"""


# ---------------------------------------------------------------- identity-check history
def _both_logs(log: DataFrame, followups: DataFrame) -> DataFrame:
    both = log.withColumn("target_cmd", F.lit(None).cast("long")).unionByName(followups)
    verbs = ("kyc_submit", "kyc_approve", "kyc_reject")
    return cmd.requests(both, verbs).filter(F.col("actor_id").isNotNull())


def kyc_resubmission_history(log: DataFrame, followups: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Every submission of a member's identity check with the ruling it got.

    A submission is accepted when the event before it on the same check is a
    rejection, or when there is none and the stored status is open to a new
    one: after an approval or another submission the check is taken. So one
    look back replaces a replay, and a check with many events can be cut into
    days. A check made by the log itself has no id yet and is known by its
    member and by the request that made it.
    """
    no_id = F.lit(-1).cast("long")
    stored = checks_df.select("user_id", F.col("id").alias("check_id"))
    main = check_of_user(checks_df).select("user_id", F.col("id").alias("main_id"), F.col("status").alias("main_status"))
    r = _both_logs(log, followups)

    complete = F.lit(True)
    for name in KYC_REQUIRED:
        complete = complete & F.coalesce(text.present(field(name)), F.lit(False))
    valid = (F.col("verb") == "kyc_submit") & (F.col("actor_role") == "seller") & complete & \
        F.coalesce(checks.id_number_valid(field("sa_id_number")), F.lit(False))
    cols = ["user_id", "check_id", "verb", "received_at", "cmd_id", "actor_id", "reason"]
    submits = (r.filter(valid).withColumn("user_id", F.col("actor_id")).join(main, "user_id", "left")
               .withColumn("check_id", F.coalesce("main_id", no_id)).withColumn("reason", F.lit(None).cast("string")))

    # A member's first valid submission makes the check when none is stored.
    made = (submits.filter(F.col("main_id").isNull()).groupBy("user_id")
            .agg(F.min(F.struct("received_at", "cmd_id")).alias("made"))
            .select("user_id", F.col("made.cmd_id").alias("target_cmd"), F.col("made.received_at").alias("made_at")))
    reason = F.when(F.col("verb") == "kyc_reject", F.coalesce(field("reason"), F.lit(DEFAULT_REASON)))
    rulings = (r.filter((F.col("verb") != "kyc_submit") & (F.col("actor_role") == "admin"))
               .select("verb", "received_at", "cmd_id", "actor_id", "target_id", "target_cmd", reason.alias("reason")))
    on_stored = rulings.join(stored, F.col("target_id") == F.col("check_id")).select(*cols)
    later = F.struct("received_at", "cmd_id") > F.struct(F.col("made_at"), F.col("target_cmd"))
    on_made = (rulings.filter(F.col("target_id").isNull()).join(made, "target_cmd").filter(later)
               .withColumn("check_id", no_id).select(*cols))

    key, order = ["user_id", "check_id"], ["received_at", "cmd_id"]
    events = (submits.select(*cols, "main_status")
              .unionByName(on_stored.unionByName(on_made), allowMissingColumns=True))
    events = previous_value(events, key, order, F.col("verb"), "before", day_chunk("received_at"))
    is_submit = F.col("verb") == "kyc_submit"
    free = F.when(F.col("before").isNull(), ~F.coalesce(F.col("main_status").isin(*KYC_BLOCKING), F.lit(False))) \
            .otherwise(F.col("before") == "kyc_reject")
    steps = running_total(events.filter(~is_submit | free), key, [F.col(c).asc() for c in order],
                          is_submit.cast("long"), "round", day_chunk("received_at"))

    # Round 0 is the stored submission, round n the member's n-th accepted request.
    decided = steps.filter(~is_submit).groupBy(*key, "round").agg(F.max(F.struct(
        "received_at", "cmd_id", "verb", "actor_id", "reason")).alias("d"))
    rank = running_total(checks_df.withColumn("check_id", F.col("id")), ["user_id"], [F.col("id").asc()],
                         F.lit(1).cast("long"), "number", F.lit(0))
    first_ones = rank.select("user_id", "check_id", F.lit(0).cast("long").alias("round"), "number",
                             F.lit(None).cast("long").alias("cmd_id"), "submitted_at", "status", "reviewed_at",
                             "reviewed_by", "rejection_reason")
    held = checks_df.groupBy("user_id").agg(F.count(F.lit(1)).alias("held"))
    requested = (steps.filter(is_submit).join(held, "user_id", "left")
                 .select("user_id", "check_id", "round", (F.coalesce("held", F.lit(0)) + F.col("round")).alias("number"),
                         "cmd_id", F.col("received_at").alias("submitted_at"), F.lit("pending").alias("status")))
    all_of_them = first_ones.unionByName(requested, allowMissingColumns=True)
    ruled = F.col("d").isNotNull()
    return all_of_them.join(decided, [*key, "round"], "left").select(
        "user_id", F.col("number").cast("long").alias("submission_no"), "cmd_id", "submitted_at",
        F.when(ruled, F.when(F.col("d.verb") == "kyc_approve", "approved").otherwise("rejected"))
         .otherwise(F.col("status")).alias("decision"),
        F.when(ruled, F.col("d.received_at")).otherwise(F.col("reviewed_at")).alias("decided_at"),
        F.when(ruled, F.col("d.actor_id")).otherwise(F.col("reviewed_by")).alias("decided_by"),
        F.when(ruled, F.col("d.reason")).otherwise(F.col("rejection_reason")).alias("reason"))


def kyc_resubmission_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return kyc_resubmission_history(t.market_commands, t.followup_commands, t.identity_checks)
