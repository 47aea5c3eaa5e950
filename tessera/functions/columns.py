"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL instead of infinity, NaN or an ANSI error when dividing by 0."""
    n, d = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(n / d)


def safe_log(c: str | Column, offset: float = 0.0) -> Column:
    """``ln(x + offset)``; NULL for a NULL operand or a non-positive argument."""
    arg = col_of(c).cast("double") + F.lit(offset)
    return F.when(arg > 0, F.log(arg))


def seeded_hash(seed: int | str, key: str | Column) -> Column:
    """Lower-case hex md5 of ``'<seed>:<key>'``.

    It depends only on the seed and the key, never on partitioning, so shuffles and splits
    built on it are reproducible on any cluster (and in any engine that has md5).
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))


def hex_bucket(hex_col: Column, digits: int) -> Column:
    """Integer value of the first ``digits`` hex characters: an order-preserving bucket."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("long")


def recency_weight(week: str | Column, power: int = 4) -> Column:
    """``week ** power`` as an exact long (the product of longs, not a double power)."""
    w = col_of(week).cast("long")
    out = w
    for _ in range(power - 1):
        out = out * w
    return out


def map_values(c: str | Column, mapping: dict, value_type: str = "int") -> Column:
    """Dictionary recode; values outside the mapping become NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v).cast(value_type)])
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def geometric_mean(*cols: str | Column) -> Column:
    """n-th root of the product; 0 when any factor is 0, NULL when any is NULL."""
    prod = None
    for c in cols:
        prod = col_of(c) if prod is None else prod * col_of(c)
    return F.pow(prod, F.lit(1.0 / len(cols)))


def arithmetic_mean(*cols: str | Column) -> Column:
    total = None
    for c in cols:
        total = col_of(c) if total is None else total + col_of(c)
    return total / F.lit(float(len(cols)))


def cross_category(a: str | Column, b: str | Column) -> Column:
    """``a`` concatenated with ``b``; a missing ``a`` stays missing, a missing ``b`` is written
    as the text ``nan`` (the convention of the original feature tables)."""
    return F.when(col_of(a).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(col_of(a), F.coalesce(col_of(b), F.lit("nan"))))
