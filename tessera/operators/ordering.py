"""Skew-proof numbering of rows in a sort order.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so one hot
key (a lot drawing a third of all bids, a very active session) serialises the whole job, and
an unpartitioned window sends the entire table to one task. ``number_within`` computes the
same ``row_number`` without that bottleneck:

1. range-partition on ``keys + order``: the sampler splits a hot key's rows over many
   partitions, and partition ``i`` holds only rows that sort before those of ``i + 1``;
2. number rows inside each partition while streaming through it (Arrow batches);
3. count rows per (partition, key): a summary with at most one row per partition and key;
4. a running sum over that summary gives each partition's offset for each key, which is
   joined back (summary-sized join) and added.

The numbered rows are materialised before they are summarised, so both branches see the same
partitions. The helper never moves a whole key into one task or to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import cut_lineage

_PID = "__pid"
_LOCAL = "__local"
_OFFSET = "__offset"


def _local_running(keys: Sequence[str], sums: dict[str, str]):
    """Running count (``_LOCAL``) and running sums per key inside one sorted partition. Rows pass
    as Arrow columns, so every value stays as it is, NULLs beside 64-bit keys included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carry = None, {}
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            starts = np.zeros(n, bool)
            for k in keys:
                codes = batch.column(k).dictionary_encode("encode").indices.to_numpy()
                starts[1:] |= codes[1:] != codes[:-1]
            values = {_LOCAL: np.ones(n, np.int64)}
            for name, source in sums.items():
                given = batch.column(source)
                wide = pa.int64() if pa.types.is_integer(given.type) else pa.float64()
                values[name] = given.cast(wide).fill_null(0).to_numpy(zero_copy_only=False)
            group = np.cumsum(starts)
            running = pd.DataFrame(values).groupby(group).cumsum()
            if last == [batch.column(k)[0].as_py() for k in keys]:
                for name, before in carry.items():
                    running.loc[group == 0, name] += before
            last = [batch.column(k)[n - 1].as_py() for k in keys]
            carry = {name: running[name].iloc[-1] for name in running}
            names = [*batch.schema.names, *running]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(running[name]) for name in running)], names)

    return run


def cumulative_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      sums: dict[str, str] | None = None, count: str | None = "position",
                      partitions: int | None = None) -> DataFrame:
    """Running count and running sums per ``keys`` in ``order`` (inclusive of the row).

    ``sums`` maps an output column to a numeric input column. ``keys`` may be empty for a
    global running total. See the module notes for why this never needs one task per key.
    """
    sums = dict(sums or {})
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    # Without a number Spark joins small neighbouring ranges, so a short table isn't dealt to hundreds of tasks.
    sorted_df = (df.repartitionByRange(*([partitions] if partitions else []), *key_cols, *order)
                 .sortWithinPartitions(*key_cols, *order)
                 .withColumn(_PID, F.spark_partition_id()))
    extra = [T.StructField(_LOCAL, T.LongType(), False)]
    for name, src in sums.items():
        src_type = df.schema[src].dataType
        extra.append(T.StructField(name, T.LongType() if isinstance(src_type, T.IntegralType) else T.DoubleType()))
    schema = T.StructType(sorted_df.schema.fields + extra)
    running = cut_lineage(sorted_df.mapInArrow(_local_running(keys, sums), schema))

    totals = [F.max(_LOCAL).alias("__t" + _LOCAL)] + [F.max(c).alias("__t" + c) for c in sums]
    summary = running.groupBy(_PID, *keys).agg(*totals)
    w = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [F.col(k).alias(f"__okey{i}") for i, k in enumerate(keys)]
    offsets = summary.select(F.col(_PID).alias("__opid"), *renamed,
                             *[F.coalesce(F.sum("__t" + c).over(w), F.lit(0)).alias("__o" + c)
                               for c in [_LOCAL, *sums]])
    cond = [F.col(_PID) == F.col("__opid")]
    cond += [F.col(k).eqNullSafe(F.col(f"__okey{i}")) for i, k in enumerate(keys)]
    joined = running.join(offsets, on=cond, how="inner")
    outs = {c: F.col(c) + F.col("__o" + c) for c in sums}
    if count:
        outs[count] = (F.col(_LOCAL) + F.col("__o" + _LOCAL)).cast("long")
    drop = [_PID, _LOCAL, "__opid", *[f"__okey{i}" for i in range(len(keys))], *["__o" + c for c in [_LOCAL, *sums]]]
    return joined.withColumns(outs).drop(*drop)


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``keys`` in ``order`` (a total order is the caller's job:
    end ``order`` with a unique column). ``keys`` may be empty for a global rank."""
    return cumulative_within(df, keys, order, None, out, partitions)
