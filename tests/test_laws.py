"""Laws the queries must keep: paging, search folding, sketches within
tolerance, streams equal to their batch twins, restarts that add nothing."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tradepost.plans import analytics, behaviour, members, settle
from tradepost.sources import commands as cmd
from tradepost.sources.tables import SCHEMAS, load


def test_user_search_ignores_case_and_accents(spark):
    # Made-up members for the test.
    m = spark.createDataFrame(
        [(1, "Élise@x.test", "Élise", "Ndlovu"), (2, "a%b@x.test", "Ana", "Smith"), (3, "zz@x.test", "Zoë", "ABC")],
        "id long, email string, first_name string, last_name string")
    assert {r.id for r in members.user_search(m, "elise").collect()} == {1}
    assert {r.id for r in members.user_search(m, "ELISE").collect()} == {1}
    assert {r.id for r in members.user_search(m, "%").collect()} == {2}
    assert {r.id for r in members.user_search(m, "zoe").collect()} == {3}


def test_reach_within_tolerance(spark, root):
    got = {r.listing_id: r.viewers for r in analytics.approx_listing_reach_job(spark, root).collect()}
    log = brute.table(root, "market_commands")
    v = log[(log.verb == "view") & log.target_id.notna() & log.actor_id.notna()]
    exact = v.groupby("target_id").actor_id.nunique().to_dict()
    assert got.keys() == exact.keys()
    errs = [abs(got[k] - e) for k, e in exact.items()]
    assert all(err <= 0.1 * e + 1 for err, e in zip(errs, exact.values()))
    assert sum(err <= 0.05 * e + 1 for err, e in zip(errs, exact.values())) >= 0.95 * len(exact)


def test_daily_active_within_tolerance(spark, root):
    got = {r.day: r.members for r in analytics.approx_daily_active_members_job(spark, root).collect()}
    log = brute.table(root, "market_commands")
    a = log[log.actor_id.notna()]
    exact = a.groupby(a.sent_at.dt.tz_convert("UTC").dt.date).actor_id.nunique().to_dict()
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - e) <= 0.02 * e + 1 for d, e in exact.items())


def test_no_secret_columns(spark, root):
    df = members.account_profile_job(spark, root)
    assert not {"password_hash", "reset_token"} & set(df.columns)


def test_wishlist_toggle_twice_is_noop(spark):
    # Made-up request log rows for the test.
    rows = [(1, "2025-01-01 00:00:00", 10, "save", 100), (2, "2025-01-02 00:00:00", 10, "save", 100),
            (3, "2025-01-03 00:00:00", 10, "save", 100), (3, "2025-01-03 00:00:00", 10, "save", 100),
            (4, "2025-01-04 00:00:00", None, "save", 100)]
    log = spark.createDataFrame(rows, "cmd_id long, received_at string, actor_id long, verb string, target_id long") \
        .withColumn("received_at", F.to_timestamp("received_at"))
    lst = spark.createDataFrame([(100, 0)], "id long, saves int")
    (r,) = settle.wishlist_state(log, lst).collect()
    assert (r.toggles, r.saved) == (3, True)
    (c,) = settle.listing_save_counts(log, lst).collect()
    assert (c.adds, c.removes, c.saves) == (2, 1, 1)


def in_parts(spark, source, folder):
    """The request log in three files by time, and a fourth with retries from all of them."""
    log = cmd.read_log(spark, source)
    retries = log.filter("cmd_id % 50 = 0").withColumn("received_at", F.expr("received_at + INTERVAL 900 DAYS"))
    month = F.trunc("received_at", "quarter")
    for rows in (log.filter(month < "2025-07-01"), log.filter(month == "2025-07-01"), log.filter(month > "2025-07-01"),
                 retries):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/market_commands.parquet")
    load(spark, source, "listings").write.parquet(f"{folder}/listings.parquet")
    return folder


def test_passwords_are_hashed_on_all_partitions_and_only_if_accepted(spark):
    # Made-up registrations for the test; the last address is taken by the first.
    at = dt.datetime(2026, 1, 1)
    body = '{"first_name": "Ann", "last_name": "Lee", "email": "a%d@mail.example", "password": "made-up-1", "role": "buyer"}'
    rows = [(n, at, at + dt.timedelta(seconds=n), None, None, "register", None, body % (n % 39)) for n in range(40)]
    log = spark.createDataFrame(rows, SCHEMAS["market_commands"])
    done = settle.seller_onboarding(log, spark.createDataFrame([], SCHEMAS["members"]))
    found = done.withColumn("part", F.spark_partition_id()).collect()
    assert len({r.part for r in found}) > 4
    assert [r.cmd_id for r in found if r.password_hash is None] == [39]
    assert all(r.accepted == (r.password_hash is not None) for r in found)


def test_shared_audiences_are_counted_in_more_tasks_when_there_are_more_pairs(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "PAIRS_PER_TASK", 20)
    audience = spark.range(240).selectExpr("id % 12 AS target_id", "id div 12 AS actor_id")
    pairs = behaviour._shared_members(audience, 5)
    assert pairs.rdd.getNumPartitions() == 20 * 66 // 20
    assert Counter(pairs.collect()) == Counter((a, b, 20, 20, 20) for b in range(12) for a in range(b))
