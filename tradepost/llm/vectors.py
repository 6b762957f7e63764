"""Rows of vectors that can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null, not all zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """The vectors of a table, all of one length, in double precision."""
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def comparable(rows: DataFrame, key: str, vector: str, **more: Column) -> DataFrame:
    """vec_id, vector, dims and ``more`` of the rows that have an id and a usable vector; rows that repeat in all of them appear once."""
    return rows.filter(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.size(vector).alias("dims"),
        *[column.alias(name) for name, column in more.items()]).distinct()
