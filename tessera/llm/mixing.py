"""Mixing sources to target weights with hash thresholds.

Sources are weighted in order, and each source's target is its share of all words, held at
``max_repeats`` times its own size with the excess shared again among the rest. A document is
taken as often as the whole part of target / size says, and once more if its hash lies below
the source's threshold. Thresholds come from histograms: words are summed by source and hash
bucket, the bucket in which the remaining budget ends is the only one looked at more closely,
and the documents are then filtered by their own hash, without sorting them.

The hash covers document id and text, so reruns agree; identical rows share it and are taken
alike. Null text: size 0, never taken in part. Null source: a source of its own, after all
others. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import BLANKS, joinable, whole_text
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
BUCKET_BITS = 12
LEVELS = 4  # 48 of the hash's bits: past that no two documents share a bucket


def text_size(text: Column) -> Column:
    """Number of words between blanks."""
    return F.size(F.array_remove(F.split(text, BLANKS, -1), "")).cast("long")


def _spot(doc_id: str) -> Column:
    """A document's place in [0, 2^48)."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col("text")), 64 - BUCKET_BITS * LEVELS)


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``totals`` (source, source_size) with each source's ``target``.

    A target is ``least(max_repeats * size, level * weight)`` for the one level at which the
    targets sum to all words. Sources are visited by the level at which they reach their
    limit: the first one that is not reached fixes the level. The windows run over one row
    per source."""
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("limit_level", F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    most = F.col("source_size") * max_repeats
    ranked = totals.withColumn("weight", weight).withColumn("limit_level", most / F.col("weight"))
    whole = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(whole) - F.sum(most).over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + most)
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    levels = ranked.withColumn("level", level)
    free = F.min(F.when(F.col("level") <= F.col("limit_level"), F.struct("limit_level", "level"))).over(whole)["level"]
    return levels.select("source", "source_size", F.least(most, F.coalesce(free, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole ``copies`` of every document and the hash ``threshold`` below which
    a document is taken once more. ``sized``: source, size, spot."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    state = targets.withColumns({"copies": copies.cast("long"), "threshold": F.lit(0).cast("long")})
    state = cut_lineage(state.withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")))
    for level in range(1, LEVELS + 1):
        shift = BUCKET_BITS * (LEVELS - level)
        bounds = joinable(state.select(F.col("source").alias("s"), "threshold", "budget"))
        inside = sized.join(bounds, F.col("source").eqNullSafe(F.col("s")) & (
            F.shiftright("spot", shift + BUCKET_BITS) == F.shiftright("threshold", shift + BUCKET_BITS)) if level > 1 else F.col("source").eqNullSafe(F.col("s")))
        sums = inside.groupBy("source", "budget", F.shiftright("spot", shift).alias("bucket")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        # At the last level the bucket in which the budget ends is taken if most of it fits.
        fits = upto <= F.col("budget") if level < LEVELS else upto - F.col("size") / 2 <= F.col("budget")
        full = sums.withColumn("fits", fits).groupBy(F.col("source").alias("s")).agg(
            F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0)).alias("used"),
            F.min(F.when(~F.col("fits"), F.col("bucket"))).alias("ends"), F.max("bucket").alias("last"))
        ends = F.shiftleft(F.coalesce(F.col("ends"), F.col("last") + 1), shift)
        state = cut_lineage(state.join(full, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "copies", F.coalesce(ends, F.col("threshold")).alias("threshold"),
            (F.col("budget") - F.coalesce(F.col("used"), F.lit(0))).alias("budget")))
    return state.drop("budget")


def _plan(sized: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    totals = cut_lineage(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return joinable(thresholds(sized, source_targets(totals, weights, max_repeats)).withColumnRenamed("source", "s"))


def _times() -> Column:
    return F.col("copies") + (F.col("spot") < F.col("threshold")).cast("long")


def mix(docs: DataFrame, doc_id: str = "doc_id", weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with the columns it came with."""
    keyed = docs.select(F.struct("*").alias("row"), "source", text_size(whole_text()).alias("size"), _spot(doc_id).alias("spot"))
    plan = _plan(cut_lineage(keyed.select("source", "size", "spot")), weights, max_repeats)
    taken = keyed.join(plan, F.col("source").eqNullSafe(F.col("s"))).select("row", _times().alias("times"))
    return taken.filter("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words the mix takes."""
    docs = read_table(spark, folder, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", text_size(whole_text()).alias("size"), _spot("doc_id").alias("spot")))
    plan = _plan(sized, WEIGHTS, MAX_REPEATS)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))
