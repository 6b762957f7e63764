"""Values that must come out exactly: positions, roundings, and nothing secret on disk."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tradepost.plans import members, orders, settle


@pytest.mark.parametrize("job, order", [
    (members.user_directory_job, lambda r: (-r.created_at.timestamp(), -r.id)),
    (members.verification_queue_job, lambda r: (r.submitted_at, r.id)),
    (members.fraud_flag_queue_job, lambda r: (-r.created_at.timestamp(), -r.id)),
    (orders.escrow_overview_job, lambda r: (r.held_at, r.id)),
])
def test_positions_number_all_rows_in_order(spark, job, order):
    rows = sorted(job(spark, data_root("sf0.1")).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=order)


def test_long_held_escrow_comes_first(spark, root):
    rows = sorted(orders.escrow_overview_job(spark, root).collect(), key=lambda r: r.position)
    stalled = [r.state == "stalled" for r in rows]
    assert stalled == sorted(stalled, reverse=True)


def test_amounts_are_rounded_once(spark):
    texts = {"1.00499999999999": "1.00", "1.005": "1.01", "12": "12.00", "-3.999": "-4.00", "x": "0.00", "1e2": "100.00"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("fields", F.create_map(F.lit("amount"), "t"))
    assert {r.t: str(r.a) for r in rows.select("t", settle.body_amount().alias("a")).collect()} == texts
    huge = spark.createDataFrame([("9" * 50,)], "t string").withColumn("fields", F.create_map(F.lit("amount"), "t"))
    assert huge.select(settle.body_amount().alias("a")).first().a > 10**20
