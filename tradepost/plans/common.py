"""Joins and defaults shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.operators.ordered import first_per_key

# Reports that depend on "now" take an explicit as_of so runs repeat.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def as_of_lit(as_of: dt.datetime | str | None) -> Column:
    """as_of as a UTC timestamp literal."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def shop_of_user(shops: DataFrame) -> DataFrame:
    """A member's shop: the shops row with that user_id and the smallest id."""
    return first_per_key(shops.filter(F.col("user_id").isNotNull()), ["user_id"], [F.col("id").asc()])


def browsable(listings: DataFrame, categories: DataFrame, members: DataFrame, shops: DataFrame,
              seller_status: str | None = "active") -> DataFrame:
    """Active listings that join their category, their seller in members
    (with the given status; None for any) and the seller's shop.

    Returns the listing's columns prefixed ``l_``-free (as stored) plus
    category_name, category_slug, shop fields and seller names.
    """
    l = listings.filter(F.col("status") == "active").alias("l")
    c = categories.select(
        F.col("id").alias("c_id"), F.col("name").alias("category_name"),
        F.col("slug").alias("category_slug"))
    m = members.select(F.col("id").alias("m_id"), F.col("status").alias("m_status"))
    if seller_status is not None:
        m = m.filter(F.col("m_status") == seller_status)
    s = shop_of_user(shops).select(
        F.col("user_id").alias("s_user_id"), "shop_name", "verification_status", "rating_avg",
        "rating_count", F.col("total_sales").alias("shop_total_sales"))
    return (l.join(c, F.col("l.category_id") == F.col("c_id"))
             .join(m, F.col("l.seller_id") == F.col("m_id"))
             .join(s, F.col("l.seller_id") == F.col("s_user_id"))
             .drop("c_id", "m_id", "m_status", "s_user_id"))
