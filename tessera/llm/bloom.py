"""Blocked Bloom filters: built by Spark from a column of 64-bit hashes, probed with numpy.

A hash selects one 64-bit word of the filter and ``PROBES`` bits in it, so a probe touches memory
once. Filters have a fixed largest size: more keys make more false positives, never a miss, so
callers must check what passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBES = 4
KEY_BITS = 24
MAX_WORDS = 1 << 22  # 32 MB


def filter_words(keys: int) -> int:
    """Size in 64-bit words for ``keys`` hashes."""
    return min(max(keys * KEY_BITS // 64, 1), MAX_WORDS)


def _column_bits(key: Column) -> Column:
    bits = [F.expr("1L << cast({} & 63 as int)".format(f"shiftrightunsigned(key, {6 * i})")) for i in range(PROBES)]
    out = bits[0]
    for bit in bits[1:]:
        out = out.bitwiseOR(bit)
    return out


def build(keys: DataFrame, words: int) -> np.ndarray:
    """The filter of ``keys`` (one column ``key`` of longs), ``words`` 64-bit words long.

    Bits are combined before and after the shuffle; the driver receives one row per word."""
    place = F.shiftrightunsigned("key", 32) % F.lit(words)
    rows = keys.select(place.alias("word"), _column_bits(F.col("key")).alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(words, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, key: np.ndarray, first: np.ndarray | int = 0, words: np.ndarray | int | None = None) -> np.ndarray:
    """Whether each hash may be among the keys. Several filters may lie in one array: then
    ``first`` and ``words`` say where each hash's own filter begins and how long it is."""
    size = np.asarray(len(bits) if words is None else words).astype(np.uint64)
    held = bits[(key >> np.uint64(32)) % size + np.asarray(first).astype(np.uint64)]
    found = np.ones(len(key), bool)
    for i in range(PROBES):
        found &= (held >> ((key >> np.uint64(6 * i)) & np.uint64(63))) & np.uint64(1) == 1
    return found
