"""Money arithmetic in exact decimals and its display form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform fee rates per seller plan.
FEE_PLANS = {"starter": "0.04", "hustler": "0.025", "enterprise": "0.02"}
STANDARD_RATE = FEE_PLANS["starter"]
# Courier charge added to a buyer's checkout quote, in rand.
COURIER_FEE = "85.00"


def fee(amount: Column, rate: str = STANDARD_RATE) -> Column:
    """amount x rate rounded half up to cents, as DECIMAL(10,2)."""
    return F.round(amount * F.lit(rate).cast("decimal(4,3)"), 2).cast("decimal(10,2)")


def payout(amount: Column, rate: str = STANDARD_RATE) -> Column:
    """amount - fee, so fee + payout is always the amount."""
    return (amount - fee(amount, rate)).cast("decimal(10,2)")


def rand_text(amount: Column) -> Column:
    """'R 1 234,50': two decimals, decimal comma, no-break space between groups."""
    return F.concat(F.lit("R "), F.translate(F.format_number(amount, 2), ",.", "\u00a0,"))
