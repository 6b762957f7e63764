"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# The folder of each local session that names none; Spark does not let it be set while a session runs.
_LOCAL_FOLDERS: dict[str, str] = {}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tradepost") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("TRADEPOST_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this setting names shared storage and is always used as is.
    Only a local session may leave it unset: a fresh local folder is then
    created and used until the session ends. Elsewhere each executor would
    write to its own disk, so an unset folder is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share (master {master})")
    session = spark.sparkContext.applicationId
    if session not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[session] = tempfile.mkdtemp(prefix="tradepost-ckpt-")
    return _LOCAL_FOLDERS[session]


class Stored:
    """Tables that one job writes to the shared folder for its own use.

    A stored table is computed once, cuts the lineage and outlives the
    executor that wrote it. The folder is new for each instance; ``drop``
    removes a table that the same instance wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/tradepost-{purpose}-{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
