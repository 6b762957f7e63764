"""Arrow batches of texts, cut so that long documents do not fill a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4_000_000
BATCH_BYTES = 64 << 20
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let no Arrow batch grow far over BATCH_BYTES, unless the session has a limit of its own."""
    try:
        current = int(spark.conf.get(_LIMIT))
    except (TypeError, ValueError):
        current = 0
    if not 0 < current <= 1 << 30:
        spark.conf.set(_LIMIT, str(BATCH_BYTES))


def unused_name(taken: list[str], name: str) -> str:
    """``name``, lengthened until no column is called that."""
    known = {c.lower() for c in taken}
    while name.lower() in known:
        name += "_"
    return name


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def as_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 texts of a column; a null becomes an empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def as_text(batch: pa.RecordBatch, column: str) -> list[str]:
    return [x or "" for x in batch.column(column).to_pylist()]
