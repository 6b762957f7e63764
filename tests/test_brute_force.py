"""Order-dependent jobs against plain-Python replays of the same rows."""

from decimal import Decimal

import pytest

from tests import brute
from tradepost.plans import behaviour, members, settle, vetting
from tradepost.sources.tables import load


def test_withdrawals_match_sequential_replay(spark, root):
    got = {r.cmd_id: (r.rejection, r.balance_after) for r in settle.settle_withdrawals_job(spark, root).collect()}
    want = brute.withdrawals(root)
    assert got.keys() == want.keys()
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff, diff[:5]


def test_place_orders_match_sequential_replay(spark, root):
    got = {r.cmd_id: r.rejection for r in settle.settle_orders_job(spark, root).collect()}
    want = brute.place_orders(root)
    diff = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert not diff, diff[:5]
    assert got.keys() == want.keys()


def test_save_counts_match_replay(spark, root):
    got = {r.listing_id: (r.adds, r.removes, r.saves) for r in settle.listing_save_counts_job(spark, root).collect()}
    want = brute.save_counts(root)
    assert got == want


def test_id_numbers_match_python_check_digit(spark, root):
    got = {r.id: r.valid for r in members.kyc_id_check_job(spark, root).collect()}
    ids = brute.table(root, "identity_checks")
    want = {r.id: brute.luhn13(r.sa_id_number) for r in ids.itertuples()}
    assert got == want


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_identity_check_history_matches_replay(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = [(r.user_id, r.submission_no, r.cmd_id, r.decision, r.decided_at, r.decided_by, r.reason)
           for r in vetting.kyc_resubmission_history_job(spark, path).collect()]
    want = brute.kyc_history(path)
    assert len(got) == len(want)
    assert set(got) == want


def test_related_listings_do_not_depend_on_block_size(spark, small_root):
    log, listings_df = load(spark, small_root, "market_commands"), load(spark, small_root, "listings")
    whole = behaviour.related_listings(log, listings_df).collect()
    assert whole and set(whole) == set(behaviour.related_listings(log, listings_df, block=2).collect())


def test_kyc_matches_sequential_replay(spark, root):
    got = {r.cmd_id: r.rejection for r in settle.settle_kyc_job(spark, root).collect()}
    want = brute.kyc(root)
    diff = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert not diff, diff[:5]
    assert got.keys() == want.keys()
