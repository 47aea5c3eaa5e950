"""Feature encoders: fit a lookup on training rows, apply it with a join.

Every ``fit_*`` returns a DataFrame keyed by level (one row per level, never per training
row), and every ``apply``/encoder joins it back. Lookups of categorical levels are small
but not size-proven, so the joins are left to Spark's size-checked broadcast choice, except for
Beta and rate lookups. Their columns often have a handful of levels, and a shuffled join would
put all rows of a level into one task, so these are always broadcast.
Scalars (priors, totals) are scalar subqueries, computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import number_within
from tessera.operators.retail import centered_rolling_mean
from tessera.operators.stats import exact_medians


def frequency_encode(train: DataFrame, df: DataFrame, col: str, min_count: int = 50, default: int = 5,
                     out: str | None = None, flag: str | None = None) -> DataFrame:
    """Level count if above ``min_count``; otherwise ``default`` and a new-level flag of 1."""
    out = out or f"{col}_count"
    flag = flag or f"{col}_new"
    counts = train.groupBy(F.col(col).alias("__lvl")).agg(F.count(F.lit(1)).alias("__cnt"))
    j = df.join(counts, df[col] == F.col("__lvl"), "left")
    thick = F.col("__cnt") > min_count
    return (j.withColumn(out, F.when(thick, F.col("__cnt")).otherwise(F.lit(default)).cast("long"))
            .withColumn(flag, F.when(thick, 0).otherwise(1).cast("int")).drop("__lvl", "__cnt"))


def median_target_encode(train: DataFrame, df: DataFrame, keys: Sequence[str], target: str, out: str,
                         fallback: str = "median") -> DataFrame:
    """Exact median ``target`` per ``keys`` fitted on ``train``.

    Unmatched rows get ``fallback``: ``median`` = the exact median of the encoded column over
    the rows that matched, ``zero`` = 0, ``none`` = NULL.
    """
    lookup = exact_medians(train, keys, target, "__med")
    renamed = lookup.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__med")
    cond = [df[k] == F.col(f"__k{i}") for i, k in enumerate(keys)]
    j = df.join(renamed, cond, "left").drop(*[f"__k{i}" for i in range(len(keys))])
    if fallback == "median":
        fill = exact_medians(j.where(F.col("__med").isNotNull()), [], "__med", "__fb").scalar()
        j = j.withColumn(out, F.coalesce(F.col("__med"), fill))
    elif fallback == "zero":
        j = j.withColumn(out, F.coalesce(F.col("__med"), F.lit(0.0)))
    else:
        j = j.withColumn(out, F.col("__med"))
    return j.drop("__med")


def mean_target_encode(train: DataFrame, df: DataFrame, cols: Sequence[str], target: str, a: float = 1.0,
                       suffix: str = "_te") -> DataFrame:
    """``(sum + a * prior) / (n + a)`` per level; single-row, unseen and NULL levels get the prior."""
    prior = train.select(F.avg(F.col(target).cast("double"))).scalar()
    out = df
    for c in cols:
        stats = (train.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("__lvl"))
                 .agg(F.count(F.lit(1)).alias("__n"), F.sum(F.col(target).cast("double")).alias("__s")))
        out = out.join(stats, out[c] == F.col("__lvl"), "left")
        enc = F.when(F.col("__n") > 1, (F.col("__s") + F.lit(a) * prior) / (F.col("__n") + F.lit(a))).otherwise(prior)
        out = out.withColumn(f"{c}{suffix}", enc).drop("__lvl", "__n", "__s")
    return out


def beta_counts(train: DataFrame, cols: Sequence[str], target: str, base: float = 1.5, weight: float = 2.0,
                divisor: float = 10.0) -> DataFrame:
    """``(column_name, level, alpha, beta)`` from one unpivoted aggregate over all columns:
    ``alpha = (base + weight * positives) / divisor``, ``beta`` likewise with negatives."""
    long = train.select(F.col(target).cast("double").alias("__y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])).alias("__s"))
    g = (long.select("__y", "__s.*").where(F.col("level").isNotNull()).groupBy("column_name", "level")
         .agg(F.sum("__y").alias("__p"), F.sum(1 - F.col("__y")).alias("__q")))
    return g.select("column_name", "level", ((base + weight * F.col("__p")) / divisor).alias("alpha"),
                    ((base + weight * F.col("__q")) / divisor).alias("beta"))


def beta_moments(alpha: Column, beta: Column) -> dict[str, Column]:
    s = alpha + beta
    return {
        "mean": alpha / s,
        "var": alpha * beta / (s * s * (s + 1)),
        "skew": 2 * (beta - alpha) * F.sqrt(s + 1) / ((s + 2) * F.sqrt(alpha * beta)),
        "kurt": (6 * (alpha - beta) * (alpha - beta) * (s + 1) - alpha * beta * (s + 2))
                / (alpha * beta * (s + 2) * (s + 3)),
    }


def beta_encode(train: DataFrame, df: DataFrame, cols: Sequence[str], target: str,
                moments: Sequence[str] = ("mean", "var"), prior: float = 0.5) -> DataFrame:
    """Beta-posterior moments per level as ``<col>_<moment>``; unseen or NULL levels use
    ``alpha = beta = prior``."""
    counts = beta_counts(train, cols, target)
    out = df
    for c in cols:
        lk = counts.where(F.col("column_name") == c).select(F.col("level").alias("__lvl"), "alpha", "beta")
        out = out.join(F.broadcast(lk), out[c].cast("string") == F.col("__lvl"), "left")
        m = beta_moments(F.coalesce("alpha", F.lit(prior)), F.coalesce("beta", F.lit(prior)))
        out = out.withColumns({f"{c}_{k}": m[k] for k in moments}).drop("__lvl", "alpha", "beta")
    return out


def woe_table(train: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Weight of evidence and information-value term per (column, level) seen in training."""
    n = train.select(F.count(F.lit(1))).scalar()
    p = train.select(F.sum(F.col(target).cast("double"))).scalar()
    c = beta_counts(train, cols, target)
    bad = F.col("alpha") / p
    good = F.col("beta") / (n - p)
    woe = F.log(good / bad)
    return c.select("column_name", "level", woe.alias("woe"), ((good - bad) * woe).alias("iv"))


def smoothed_rate_table(train: DataFrame, col: str, target: str, thin: int = 25, width: int = 7) -> DataFrame:
    """Log event rate per distinct value; values with fewer than ``thin`` rows take the
    centred moving mean of (total, bad) over neighbouring values. The level table has one
    row per distinct value, so its unpartitioned window is bounded by the value domain."""
    lv = (train.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("value"))
          .agg(F.count(F.lit(1)).cast("double").alias("__total"), F.sum(F.col(target).cast("double")).alias("__bad")))
    lv = (lv.withColumn("__total", F.when(F.col("__total") == 0, 1.0).otherwise(F.col("__total")))
          .withColumn("__bad", F.when(F.col("__bad") == 0, 1e-5).otherwise(F.col("__bad"))))
    lv = centered_rolling_mean(lv, "value", "__total", width, "__st")
    lv = centered_rolling_mean(lv, "value", "__bad", width, "__sb")
    thin_row = F.col("__total") < thin
    total = F.when(thin_row, F.col("__st")).otherwise(F.col("__total"))
    bad = F.when(thin_row, F.col("__sb")).otherwise(F.col("__bad"))
    return lv.select("value", total.alias("total"), bad.alias("bad"), F.log(bad / total + 1e-6).alias("rate_log"))


def smoothed_rate_encode(train: DataFrame, df: DataFrame, col: str, target: str, out: str | None = None,
                         unseen: float = 1e-6) -> DataFrame:
    table = smoothed_rate_table(train, col, target).select(F.col("value").alias("__v"), "rate_log")
    j = df.join(F.broadcast(table), df[col].cast("double") == F.col("__v"), "left")
    return j.withColumn(out or f"{col}_rate", F.coalesce(F.col("rate_log"), F.lit(unseen))).drop("__v", "rate_log")


def first_appearance_codes(df: DataFrame, col: str, order: str) -> DataFrame:
    """``(level, code)``: 0, 1, ... in order of each level's first appearance by ``order``."""
    firsts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("level")).agg(F.min(order).alias("__first"))
    return number_within(firsts, [], [F.col("__first").asc(), F.col("level").asc()], out="__code").select(
        "level", (F.col("__code") - 1).cast("int").alias("code"))


def factorize(df: DataFrame, col: str, order: str, out: str) -> DataFrame:
    """Codes in order of first appearance; NULL is -1."""
    codes = first_appearance_codes(df, col, order).select(F.col("level").alias("__lvl"), F.col("code").alias("__code"))
    return (df.join(codes, df[col] == F.col("__lvl"), "left")
            .withColumn(out, F.coalesce(F.col("__code"), F.lit(-1)).cast("int")).drop("__lvl", "__code"))


def backward_difference(train: DataFrame, df: DataFrame, col: str, order: str, key: str) -> DataFrame:
    """Backward-difference contrasts: ``(key, contrast j, value)`` for j = 1..k-1 with
    level i (1-based, first appearance in ``train``) giving ``-(k-j)/k`` if ``i <= j`` else ``j/k``."""
    codes = first_appearance_codes(train, col, order).select(F.col("level").alias("__lvl"), (F.col("code") + 1).alias("__i"))
    k = codes.select(F.count(F.lit(1))).scalar()
    j = df.join(codes, df[col] == F.col("__lvl"), "left")
    rows = j.select(key, "__i", F.explode(F.sequence(F.lit(1), k - 1)).alias("contrast"))
    kd = k.cast("double")
    value = F.when(F.col("__i").isNull(), F.lit(None).cast("double")).when(
        F.col("__i") <= F.col("contrast"), -(kd - F.col("contrast")) / kd).otherwise(F.col("contrast") / kd)
    return rows.select(key, F.col("contrast").cast("int"), value.alias("value"))


def one_hot_long(df: DataFrame, col: str, key: str) -> DataFrame:
    """``(key, level, flag)`` for every row and every distinct non-NULL level."""
    levels = df.where(F.col(col).isNotNull()).select(F.array_sort(F.collect_set(col))).scalar()
    return df.select(key, col, F.explode(levels).alias("level")).select(
        key, "level", F.coalesce((F.col(col) == F.col("level")).cast("int"), F.lit(0)).alias("flag"))


def one_hot_wide(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A 0/1 column ``<col>_<level>`` per training level (the level list is read from the
    data once, so the output schema is known); NULL gives all zeros."""
    out = df
    for c in cols:
        levels = [r[0] for r in train.where(F.col(c).isNotNull()).select(c).distinct().orderBy(c).collect()]
        out = out.withColumns({f"{c}_{lvl}": F.coalesce((F.col(c) == F.lit(lvl)).cast("int"), F.lit(0))
                               for lvl in levels}).drop(c)
    return out


def standardize(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - mean) / std`` with training mean and population std (0 becomes 1). The
    statistics of all columns come back as one row from one aggregate."""
    stats = train.agg(*[F.avg(c).alias(f"__m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"__s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"__m_{c}"], stats[f"__s_{c}"]
        s = 1.0 if s is None or s == 0 else s
        out = out.withColumn(c, (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def median_impute(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with exact training medians (one ranking pass for all columns)."""
    from tessera.operators.stats import exact_medians_wide

    med = exact_medians_wide(train, [], cols)
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), med.select(c).scalar()))
    return out


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})


def group_signal_ratio(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "ratio_") -> DataFrame:
    """Group mean / sample std of ``value`` per key (NULL for a NULL key, fewer than two
    values or zero deviation), added to every row."""
    out = df
    for g in keys:
        stats = (df.where(F.col(g).isNotNull()).groupBy(F.col(g).alias("__g"))
                 .agg(F.avg(value).alias("__m"), F.stddev_samp(value).alias("__sd"), F.count(value).alias("__c")))
        out = out.join(stats, out[g] == F.col("__g"), "left")
        ratio = F.when((F.col("__c") >= 2) & (F.col("__sd") != 0), F.col("__m") / F.col("__sd"))
        out = out.withColumn(f"{prefix}{g}", ratio).drop("__g", "__m", "__sd", "__c")
    return out
