"""The request log (market_commands): reading, retry removal, body fields.

Every state-changing request of the marketplace arrives as one log row:
who sent it (actor_id, actor_role), the verb, its target and the raw JSON
body. Retries repeat a cmd_id; the copy received first is the request.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepost.sources.tables import SCHEMAS, load, table_path

LOG = "market_commands"
# Requests on records that the log itself creates.
FOLLOWUPS = "followup_commands"
LOG_SCHEMA = SCHEMAS[LOG]
BODY_TYPE = T.MapType(T.StringType(), T.StringType())
# Every micro-batch opens and commits each partition of a stream's state, so it brings this many bytes of log for each.
BATCH_BYTES = 1 << 20

# Verbs the marketplace accepts, and those that carry no target.
VERBS = (
    "view", "save", "place", "dispatch", "confirm", "cancel", "dispute", "resolve", "withdraw",
    "review", "kyc_submit", "kyc_approve", "kyc_reject", "suspend", "restore", "flag_resolve",
    "listing_create", "listing_edit", "listing_remove", "register",
)
UNTARGETED = ("withdraw", "kyc_submit", "listing_create", "register")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, LOG)


def read_full_log(spark: SparkSession, root: str) -> DataFrame:
    """The request log with the requests on records that it creates; those name the creating request in target_cmd."""
    return read_log(spark, root).unionByName(load(spark, root, FOLLOWUPS), allowMissingColumns=True)


def stream_path(root: str, name: str = LOG) -> str:
    """Path for a file stream over a table.

    A table is usually a folder of files that new files land in; a table
    stored as one file is addressed through a one-name glob, since a file
    stream source needs a folder or a pattern.
    """
    path = table_path(root, name)
    if os.path.isfile(path):
        return f"{root.rstrip('/')}/{{{name}.parquet}}"
    return path


def read_log_stream(spark: SparkSession, root: str, max_files: int | None = None, name: str = LOG,
                    batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A request log as a file stream with the declared schema.

    A micro-batch takes files up to ``batch_bytes`` for each shuffle partition,
    at least one, or ``max_files`` files if given. The tasks that a backlog
    needs thus grow with its size and not with files times partitions.
    """
    if max_files is None:
        limit = ("maxBytesPerTrigger", batch_bytes * int(spark.conf.get("spark.sql.shuffle.partitions")))
    else:
        limit = ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(SCHEMAS[name]).option(*limit).parquet(stream_path(root, name))


def deduplicate(log: DataFrame) -> DataFrame:
    """One row per cmd_id: the copy with the earliest received_at.

    Copies that share cmd_id and received_at are identical, so any of them
    may be kept. cmd_id is near-unique, so the shuffle on it is balanced.
    """
    w = Window.partitionBy("cmd_id").orderBy(F.col("received_at").asc())
    return log.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def requests(log: DataFrame, verbs: Iterable[str]) -> DataFrame:
    """Deduplicated requests of some verbs, with the parsed body as ``fields``."""
    verbs = list(verbs)
    return with_fields(deduplicate(log).filter(F.col("verb").isin(verbs)))


def with_fields(df: DataFrame) -> DataFrame:
    """Add ``fields``: the body as map<string,string>; null when it is not a
    JSON object, so an unparseable body has no fields."""
    return df.withColumn("fields", F.from_json("body", BODY_TYPE))


def field(name: str) -> Column:
    return F.col("fields")[name]


def order_cols() -> list[Column]:
    """Handling order of requests: received_at, then cmd_id."""
    return [F.col("received_at").asc(), F.col("cmd_id").asc()]
