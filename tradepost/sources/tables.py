"""Declared schemas of the marketplace tables and their loader.

Every job reads a table through :func:`load`, which applies the declared
schema instead of inferring one, so a job never runs on a silently changed
column type. :func:`tables` and :data:`SCHEMAS` also drive the schema
conformance audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampType()
D = T.DateType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYOUT_ACCOUNT = _schema(
    ("account_holder", S), ("bank_name", S), ("account_number", S), ("branch_code", S),
    ("account_type", S), ("is_primary", B), ("verified", B), ("created_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(
        ("id", L), ("name", S), ("slug", S), ("icon", S), ("sort_order", I), ("active", B)),
    "members": _schema(
        ("id", L), ("uuid", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("password_hash", S), ("role", S), ("status", S), ("email_verified", B), ("reset_token", S),
        ("last_login", TS), ("created_at", TS), ("updated_at", TS)),
    "shops": _schema(
        ("id", L), ("user_id", L), ("shop_name", S), ("bio", S), ("province", S), ("township", S),
        ("language", S), ("verification_status", S), ("verified_at", TS), ("rating_avg", _dec(3, 2)),
        ("rating_count", I), ("total_sales", I), ("wallet_balance", _dec(12, 2)),
        ("wallet_pending", _dec(12, 2)), ("payout_accounts", T.ArrayType(PAYOUT_ACCOUNT)),
        ("created_at", TS), ("updated_at", TS)),
    "listings": _schema(
        ("id", L), ("uuid", S), ("seller_id", L), ("category_id", L), ("title", S), ("description", S),
        ("price", _dec(10, 2)), ("condition", S), ("delivery_option", S), ("province", S),
        ("township", S), ("status", S), ("views", I), ("saves", I), ("image_1", S), ("image_2", S),
        ("image_3", S), ("featured", B), ("created_at", TS), ("updated_at", TS)),
    "purchases": _schema(
        ("id", L), ("order_number", S), ("listing_id", L), ("buyer_id", L), ("seller_id", L),
        ("amount", _dec(10, 2)), ("platform_fee", _dec(10, 2)), ("seller_payout", _dec(10, 2)),
        ("delivery_option", S), ("delivery_address", S), ("courier_tracking", S), ("status", S),
        ("paid_at", TS), ("dispatched_at", TS), ("delivered_at", TS), ("confirmed_at", TS),
        ("cancelled_at", TS), ("cancel_reason", S), ("created_at", TS), ("updated_at", TS)),
    "escrow_holds": _schema(
        ("id", L), ("order_id", L), ("amount", _dec(10, 2)), ("status", S), ("held_at", TS),
        ("released_at", TS), ("release_trigger", S), ("released_by", L), ("notes", S)),
    "wallet_entries": _schema(
        ("id", L), ("user_id", L), ("order_id", L), ("type", S), ("amount", _dec(10, 2)),
        ("description", S), ("status", S), ("reference", S), ("created_at", TS)),
    "reviews": _schema(
        ("id", L), ("order_id", L), ("reviewer_id", L), ("seller_id", L), ("rating", I),
        ("comment", S), ("verified", B), ("created_at", TS)),
    "disputes": _schema(
        ("id", L), ("dispute_number", S), ("order_id", L), ("raised_by", L), ("reason", S),
        ("description", S), ("status", S), ("resolved_by", L), ("resolution_notes", S),
        ("opened_at", TS), ("resolved_at", TS), ("updated_at", TS)),
    "identity_checks": _schema(
        ("id", L), ("user_id", L), ("sa_id_number", S), ("date_of_birth", D), ("id_front_path", S),
        ("id_back_path", S), ("selfie_path", S), ("address_proof_path", S), ("status", S),
        ("reviewed_by", L), ("reviewed_at", TS), ("rejection_reason", S), ("submitted_at", TS),
        ("updated_at", TS)),
    "fraud_flags": _schema(
        ("id", L), ("flagged_type", S), ("flagged_id", L), ("reason", S), ("severity", S),
        ("flagged_by", S), ("flagged_by_user", L), ("status", S), ("notes", S), ("created_at", TS),
        ("resolved_at", TS), ("resolved_by", L)),
    "market_commands": _schema(
        ("cmd_id", L), ("sent_at", TS), ("received_at", TS), ("actor_id", L), ("actor_role", S),
        ("verb", S), ("target_id", L), ("body", S)),
    "followup_commands": _schema(
        ("cmd_id", L), ("sent_at", TS), ("received_at", TS), ("actor_id", L), ("actor_role", S),
        ("verb", S), ("target_id", L), ("target_cmd", L), ("body", S)),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder: one parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one marketplace table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``t.listings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return load(self.spark, self.root, name)


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
