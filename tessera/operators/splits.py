"""Reproducible splits, folds and samples.

Randomness comes from ``md5('<seed>:<key>')``, which depends only on the seed and the key,
so every split is the same on any partitioning and on any cluster size. Exact row positions
come from :func:`tessera.operators.ordering.number_within`, which ranks without funnelling
the table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import seeded_hash
from tessera.operators.ordering import number_within


def seeded_positions(df: DataFrame, key: str, seed: int = 42, out: str = "__pos") -> DataFrame:
    """0-based position of every row in the order of ``md5('<seed>:<key>')``, ties by key."""
    hashed = df.withColumn("__h", seeded_hash(seed, key))
    ranked = number_within(hashed, [], [F.col("__h").asc(), F.col(key).asc()], out=out)
    return ranked.withColumn(out, F.col(out) - 1).drop("__h")


def random_split(df: DataFrame, key: str, fraction: float = 0.75, seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly ``floor(fraction * n)`` rows are ``train``, the rest ``test``."""
    n = df.count()
    cut = int(fraction * n)
    pos = seeded_positions(df, key, seed)
    return pos.withColumn("split", F.when(F.col("__pos") < cut, F.lit("train")).otherwise(F.lit("test"))).drop("__pos")


def shuffled_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold``: rows in seeded-hash order cut into ``k`` near-equal contiguous parts."""
    n = df.count()
    pos = seeded_positions(df, key, seed)
    return pos.withColumn("fold", F.floor(F.col("__pos") * k / F.lit(max(n, 1))).cast("int")).drop("__pos")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 7) -> DataFrame:
    """Adds ``fold``: within each class, rows in ascending ``key`` are cut into ``k``
    contiguous blocks (fold 0 first) whose sizes differ by at most one.

    A class of ``n`` rows gives its first ``n mod k`` folds one extra row. Positions within a
    class come from a skew-proof ranking, so one dominant class does not sit in one task.
    """
    sizes = df.groupBy(F.col(label).alias("__cls")).agg(F.count(F.lit(1)).alias("__n"))
    ranked = number_within(df, [label], [F.col(key).asc()], out="__pos")
    j = ranked.join(F.broadcast(sizes), F.col(label).eqNullSafe(F.col("__cls")), "inner")
    p = F.col("__pos") - 1
    q = F.floor(F.col("__n") / k)
    r = F.col("__n") % k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / F.greatest(q, F.lit(1))))
    return j.withColumn("fold", fold.cast("int")).drop("__pos", "__cls", "__n")


def capped_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """At most ``n`` rows without replacement: the ``n`` smallest seeded hashes (ties by key),
    or every row when there are fewer. A top-n, planned as per-partition top-n plus a merge."""
    return (df.withColumn("__h", seeded_hash(seed, key))
            .orderBy(F.col("__h").asc(), F.col(key).asc()).limit(n).drop("__h"))


def last_week(df: DataFrame, week: str = "week_no") -> F.Column:
    """``max(week)`` as a scalar subquery: computed once, then a constant in every task."""
    return df.select(F.max(week)).scalar()


def temporal_split(df: DataFrame, week: str = "week_no", scheme: str = "two") -> DataFrame:
    """Adds ``split`` by week relative to the last week ``m``.

    ``two``: ``train`` below ``m - 3``, ``holdout`` from ``m - 3``.
    ``three``: ``train`` below ``m - 9``, ``valid`` from ``m - 9`` to ``m - 4``, ``test`` from ``m - 3``.
    """
    m = last_week(df, week)
    w = F.col(week)
    if scheme == "two":
        split = F.when(w < m - 3, F.lit("train")).otherwise(F.lit("holdout"))
    else:
        split = F.when(w < m - 9, F.lit("train")).when(w < m - 3, F.lit("valid")).otherwise(F.lit("test"))
    return df.withColumn("split", split)
