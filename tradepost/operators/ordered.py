"""Order-dependent operators that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. In this marketplace one seller, one listing or one buyer can hold a
large share of all rows, so running totals and positions are computed as a
two-level prefix sum instead:

1. rows are cut into chunks by a coarse, order-preserving bucket of the sort
   column (a day of the timestamp by default), and the running total is taken
   inside each (key, chunk) window;
2. chunk totals are aggregated (a map-side combined group-by) and a running
   total over the chunks of each key, one row per chunk, gives each chunk's
   offset;
3. offsets are joined back on (key, chunk).

The result is exact and no task holds more than one chunk of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CHUNK = "_chunk"
_VAL = "_val"
_OFF = "_offset"


def day_chunk(ts_col: str) -> Column:
    return F.date_trunc("day", F.col(ts_col))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    out: str,
    chunk: Column,
    descending: bool = False,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one.

    ``order`` must be a total order within a key, and ``chunk`` must be
    non-decreasing along it (non-increasing when ``descending``).
    """
    keys = list(keys)
    base = df.withColumn(_VAL, value).withColumn(_CHUNK, chunk)
    inner = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = base.withColumn(out, F.sum(_VAL).over(inner))
    totals = base.groupBy(*keys, _CHUNK).agg(F.sum(_VAL).alias("_total"))
    chunk_order = F.col(_CHUNK).desc() if descending else F.col(_CHUNK).asc()
    prior = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _CHUNK, F.sum("_total").over(prior).alias(_OFF))
    o = offsets.alias("_o")
    w = within.alias("_w")
    joined = w.join(o, _null_safe_on(w, o, keys + [_CHUNK]), "left")
    result_type = within.schema[out].dataType
    total = (F.col(f"_w.{out}") + F.coalesce(F.col(f"_o.{_OFF}"), F.lit(0))).cast(result_type)
    cols = [F.col(f"_w.{c}") for c in df.columns if c != out]
    return joined.select(*cols, total.alias(out))


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out: str,
    chunk: Column,
    descending: bool = False,
) -> DataFrame:
    """Add ``out`` = 1-based position of the row within its key (a row_number)."""
    return running_total(df, keys, order, F.lit(1).cast("long"), out, chunk, descending)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
                   chunk: Column) -> DataFrame:
    """Add ``out`` = ``value`` of the key's row before this one, null for the first.

    ``value`` must not be null; ``order`` and ``chunk`` are as in
    ``running_total``. Each chunk hands its last value to the next one.
    """
    keys = list(keys)
    base = df.withColumn(_VAL, value).withColumn(_CHUNK, chunk)
    within = base.withColumn(out, F.lag(_VAL).over(Window.partitionBy(*keys, _CHUNK).orderBy(*order)))
    lasts = base.groupBy(*keys, _CHUNK).agg(F.max_by(_VAL, F.struct(*order)).alias("_last"))
    carried = lasts.select(*keys, _CHUNK, F.lag("_last").over(Window.partitionBy(*keys).orderBy(_CHUNK)).alias(_OFF))
    w, c = within.alias("_w"), carried.alias("_c")
    joined = w.join(c, _null_safe_on(w, c, keys + [_CHUNK]), "left")
    cols = [F.col(f"_w.{name}") for name in df.columns if name != out]
    return joined.select(*cols, F.coalesce(f"_w.{out}", f"_c.{_OFF}").alias(out))


def earlier_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], prefix: str,
                   chunk: Column) -> DataFrame:
    """Add ``prefix`` + name for each column: its last value that is not null among the key's rows before this one.

    ``order`` and ``chunk`` are as in ``running_total``. Each chunk hands the
    last value of every column to the next ones.
    """
    keys, base = list(keys), df.withColumn(_CHUNK, chunk)
    inner = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = base.select("*", *[F.last(c, True).over(inner).alias(f"{prefix}{c}") for c in columns])
    lasts = base.groupBy(*keys, _CHUNK).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_last_{c}") for c in columns])
    prior = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*keys, _CHUNK, *[F.last(f"_last_{c}", True).over(prior).alias(f"_carried_{c}") for c in columns])
    w, o = within.alias("_w"), carried.alias("_o")
    joined = w.join(o, _null_safe_on(w, o, keys + [_CHUNK]), "left")
    return joined.select(*[F.col(f"_w.{c}") for c in df.columns],
                         *[F.coalesce(f"_w.{prefix}{c}", f"_o._carried_{c}").alias(f"{prefix}{c}") for c in columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key by ``order`` (keys with few rows, e.g. ids)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def floored_counter(
    steps: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    step: str,
    start: DataFrame,
    start_col: str,
    chunk: Column,
) -> DataFrame:
    """Final value of a counter that starts at ``start_col`` and adds ``step``
    (+1/-1) per row in order, never going below zero.

    With prefix sums S_k (S_0 = 0) the floored walk ends at
    S_n + max(start, -min_k S_k), so only the sum and the minimum prefix sum of
    each key are needed; both come from the skew-safe running total and a
    combined group-by. Returns keys + [sum, min_prefix, counter].
    """
    pref = running_total(steps, keys, order, F.col(step).cast("long"), "_prefix", chunk)
    agg = pref.groupBy(*keys).agg(
        F.sum(F.col(step).cast("long")).alias("_sum"),
        F.least(F.min("_prefix"), F.lit(0).cast("long")).alias("_minp"))
    joined = agg.join(start, list(keys), "left")
    s0 = F.coalesce(F.col(start_col).cast("long"), F.lit(0).cast("long"))
    return joined.withColumn("counter", F.col("_sum") + F.greatest(s0, -F.col("_minp")))


def sequential_fold(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    schema: T.StructType,
    fold: Callable[[object, pd.DataFrame, object], tuple[pd.DataFrame, object]],
    init: Callable[[pd.Series], object],
) -> DataFrame:
    """Run a per-key left fold whose state cannot be combined in parallel.

    Rows are hash-partitioned by key and sorted within each partition by
    (key, order); each task then streams its partition in Arrow batches,
    carrying the state of the current key from batch to batch. Memory stays
    at one batch however many rows a key holds; keys run in parallel.

    ``fold(state, rows_of_one_key, key_value)`` returns the output rows and
    the new state; ``init(first_row)`` gives a key's starting state.
    """
    part = df.repartition(key).sortWithinPartitions(key, *order)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = object()
        state = None
        for batch in batches:
            if batch.empty:
                continue
            outs = []
            for k, rows in batch.groupby(key, sort=False, dropna=False):
                if k != current_key:
                    current_key = k
                    state = init(rows.iloc[0])
                out, state = fold(state, rows, k)
                outs.append(out)
            yield pd.concat(outs, ignore_index=True)[names]

    return part.mapInPandas(run, schema)


def global_positions(df: DataFrame, order: Sequence[Column], out: str, chunk: Column, descending: bool = False) -> DataFrame:
    """Add ``out`` = 1-based position of each row in one total order, without
    sending all rows to one task.

    ``chunk`` cuts the order into runs of rows, as in ``running_total``. It is
    computed from the row's own values, so that every evaluation of the rows
    puts each of them into the same chunk.
    """
    return running_total(df, [], order, F.lit(1).cast("long"), out, chunk, descending)
