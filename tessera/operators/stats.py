"""Exact order statistics and column profiles.

Spark's ``median``/``percentile`` keep every distinct value of a group in one task's memory,
which does not survive a hot group or a global median over a huge table. ``exact_medians``
instead ranks values with the skew-proof :func:`cumulative_within` and averages the one or
two middle rows of each group: exact, and bounded memory per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import cumulative_within


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``keys`` (midpoint of the two middle values for an even
    count, NULLs skipped); groups with only NULLs are absent. Empty ``keys``: one row."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    if not keys:
        vals = vals.withColumn("__g", F.lit(0))
        keys = ["__g"]
    counts = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    # Equal values are counted first, so a value that most rows hold is one row from here on.
    counted = vals.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__times"))
    ranked = cumulative_within(counted, keys, [F.col("__v").asc()], sums={"__upto": "__times"}, count=None).join(counts, keys, "inner")
    holds = lambda place: ((F.col("__upto") >= place) & (F.col("__upto") - F.col("__times") < place)).cast("int")
    both = holds(F.floor((F.col("__n") + 1) / 2)) + holds(F.floor(F.col("__n") / 2) + 1)
    res = ranked.withColumn("__m", both).where("__m > 0").groupBy(*keys).agg((F.sum(F.col("__v") * F.col("__m")) / 2).alias(out))
    return res.drop("__g") if "__g" in keys else res


def exact_medians_wide(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Exact medians of several columns in one ranking pass (columns unpivoted into one)."""
    keys = list(keys)
    long = df.select(*keys, F.explode(F.array(*[F.struct(F.lit(c).alias("__c"), F.col(c).cast("double").alias("__x"))
                                                 for c in columns])).alias("__s")).select(*keys, "__s.__c", "__s.__x")
    med = exact_medians(long, keys + ["__c"], "__x", "__m")
    if keys:
        return med.groupBy(*keys).pivot("__c", list(columns)).agg(F.first("__m"))
    return med.groupBy().pivot("__c", list(columns)).agg(F.first("__m"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-NULL value of each column; values rendered as text."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                         for c in columns])).alias("s")).select("s.*")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: declared type, non-NULL count and the table's row count (one scan)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"__nn{i}").alias("non_null"), F.col("__rows").alias("rows"))
               for i, f in enumerate(df.schema.fields)]
    return wide.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def equal_width_histogram(df: DataFrame, columns: Sequence[str], by: str | None = None, bins: int = 10) -> DataFrame:
    """Equal-width bin counts on edges shared by every ``by`` group, empty bins included.

    Edges run from the column's minimum to its maximum over all rows; a value is in bin
    ``floor((v - min) / width) + 1``, the maximum in the last bin.
    """
    frames = []
    for c in columns:
        lo = df.select(F.min(F.col(c).cast("double"))).scalar()
        hi = df.select(F.max(F.col(c).cast("double"))).scalar()
        width = (hi - lo) / F.lit(float(bins))
        b = F.least(F.floor((F.col(c).cast("double") - lo) / width) + 1, F.lit(bins))
        b = F.when(width == 0, F.lit(1)).otherwise(b).cast("int")
        group = F.col(by) if by else F.lit("all")
        counts = (df.where(F.col(c).isNotNull()).groupBy(group.alias("split"), b.alias("bin"))
                  .agg(F.count(F.lit(1)).alias("count")))
        groups = df.select(group.alias("split")).distinct()
        grid = groups.select("split", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
        frames.append(grid.join(counts, ["split", "bin"], "left").select(
            F.lit(c).alias("column_name"), "split", "bin",
            (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).alias("count")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts for every unordered column pair (non-empty cells only)."""
    binned = {}
    for c in columns:
        lo = df.select(F.min(F.col(c).cast("double"))).scalar()
        hi = df.select(F.max(F.col(c).cast("double"))).scalar()
        width = (hi - lo) / F.lit(float(bins))
        b = F.least(F.floor((F.col(c).cast("double") - lo) / width) + 1, F.lit(bins))
        binned[c] = F.when(width == 0, F.lit(1)).otherwise(b).cast("int")
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    cells = F.array(*[F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                             F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                      binned[a].alias("bin_a"), binned[b].alias("bin_b")))
                      for a, b in pairs])
    return (df.select(F.explode(cells).alias("s")).where(F.col("s").isNotNull()).select("s.*")
            .groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count")))
