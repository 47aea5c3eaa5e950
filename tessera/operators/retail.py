"""Grocery loyalty transactions: time splits and per-user / per-item statistics.

Purchases have no line key and hold exact repeats, which count as separate lines in sums.
Every statistic is a grouped aggregate, so Spark combines partial results on the map side
before shuffling; the hot fuel item and the heaviest households stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import recency_weight, safe_div
from tessera.operators.ordering import number_within
from tessera.operators.splits import last_week


def split_summary(tx: DataFrame) -> DataFrame:
    """Lines, distinct users and distinct items per split of both week schemes."""
    m = last_week(tx)
    w = F.col("week_no")
    two = F.when(w < m - 3, F.lit("train")).otherwise(F.lit("holdout"))
    three = F.when(w < m - 9, F.lit("train")).when(w < m - 3, F.lit("valid")).otherwise(F.lit("test"))
    tagged = tx.select("user_id", "item_id", F.array(F.struct(F.lit("two").alias("scheme"), two.alias("split")),
                                                     F.struct(F.lit("three").alias("scheme"), three.alias("split"))).alias("s"))
    exploded = tagged.select("user_id", "item_id", F.explode("s").alias("s")).select("s.scheme", "s.split", "user_id", "item_id")
    return exploded.groupBy("scheme", "split").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"))


def holdout_lines(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("week_no") >= last_week(tx) - 3)


def training_lines(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("week_no") < last_week(tx) - 3)


def user_item_sets(tx: DataFrame) -> DataFrame:
    """Sorted distinct items per user (bounded by the item catalogue)."""
    return tx.groupBy("user_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def user_basket_stats(tx: DataFrame) -> DataFrame:
    """Distinct baskets and weeks, spend, spend per basket and baskets per active week."""
    s = tx.groupBy("user_id").agg(
        F.count_distinct("basket_id").alias("baskets"), F.count_distinct("week_no").alias("weeks"),
        F.sum("sales_value").alias("spend"))
    return s.select("user_id", "baskets", "weeks", "spend",
                    safe_div("spend", "baskets").alias("spend_per_basket"),
                    safe_div("baskets", "weeks").alias("baskets_per_week"))


def item_velocity(tx: DataFrame) -> DataFrame:
    """Total quantity, distinct selling weeks and quantity per selling week of each item."""
    s = tx.groupBy("item_id").agg(F.sum("quantity").alias("quantity"), F.count_distinct("week_no").alias("weeks"))
    return s.select("item_id", "quantity", "weeks", safe_div("quantity", "weeks").alias("quantity_per_week"))


def user_commodity_quantity(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity per (user, commodity). Lines are first summed per (user, item), so only one
    row per pair meets the product table."""
    per_item = tx.groupBy("user_id", "item_id").agg(F.sum("quantity").alias("__q"))
    p = products.select(F.col("item_id").alias("__p"), "commodity_desc").where(F.col("commodity_desc").isNotNull())
    return (per_item.join(p, per_item.item_id == p["__p"], "inner")
            .groupBy("user_id", "commodity_desc").agg(F.sum("__q").alias("quantity")))


FIRST_LINE_ORDER = ("day", "trans_time", "basket_id", "quantity", "sales_value")


def first_purchase_attributes(tx: DataFrame) -> DataFrame:
    """Attributes of the first line of every (user, item); ``min_by`` aggregates partially."""
    first = F.min_by(F.struct("day", "week_no", "store_id", "quantity", "sales_value"),
                     F.struct(*FIRST_LINE_ORDER))
    return (tx.groupBy("user_id", "item_id").agg(first.alias("f"))
            .select("user_id", "item_id", F.col("f.day").alias("first_day"), F.col("f.week_no").alias("first_week"),
                    F.col("f.store_id").alias("first_store_id"), F.col("f.quantity").alias("first_quantity"),
                    F.col("f.sales_value").alias("first_sales_value")))


def interaction_matrix(tx: DataFrame) -> DataFrame:
    """User x item in long form: line count, presence and summed ``week_no ** 4``."""
    return tx.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.lit(1).alias("present"),
        F.sum(recency_weight("week_no")).alias("weight"))


def top_items(tx: DataFrame, n: int = 5000) -> DataFrame:
    """The ``n`` items with the largest total quantity (ties to the smaller id), ranked."""
    totals = tx.groupBy("item_id").agg(F.sum("quantity").alias("quantity"))
    best = totals.orderBy(F.col("quantity").desc(), F.col("item_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("quantity").desc(), F.col("item_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "item_id", "quantity")


def weekly_quantity(tx: DataFrame) -> DataFrame:
    return tx.groupBy("week_no").agg(F.sum("quantity").alias("quantity_sum"))


def centered_rolling_mean(levels: DataFrame, order: str, value: str, width: int = 7, out: str = "smoothed") -> DataFrame:
    """Centred moving mean over ``width`` consecutive rows of a small level table.

    Rows without a full window copy the nearest full window's value; with fewer than
    ``width`` rows every row gets the mean of all rows. The table is one row per level
    (weeks, distinct values), so the unpartitioned window runs on a bounded input.
    """
    half = width // 2
    o = Window.orderBy(order)
    full = Window.orderBy(order).rowsBetween(-half, half)
    everything = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = (levels.withColumn("__rn", F.row_number().over(o))
         .withColumn("__n", F.count(F.lit(1)).over(everything))
         .withColumn("__avg", F.avg(F.col(value).cast("double")).over(full))
         .withColumn("__all", F.avg(F.col(value).cast("double")).over(everything)))
    first_full = F.first(F.when(F.col("__rn") == half + 1, F.col("__avg")), ignorenulls=True).over(everything)
    last_full = F.first(F.when(F.col("__rn") == F.col("__n") - half, F.col("__avg")), ignorenulls=True).over(everything)
    smoothed = (F.when(F.col("__n") < width, F.col("__all"))
                .when(F.col("__rn") <= half, first_full)
                .when(F.col("__rn") > F.col("__n") - half, last_full)
                .otherwise(F.col("__avg")))
    return t.withColumn(out, smoothed).drop("__rn", "__n", "__avg", "__all")


def dense_index(ids: DataFrame, col: str) -> DataFrame:
    """Two-way map between sorted distinct ids and positions ``0..n-1``."""
    distinct = ids.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
    ranked = number_within(distinct, [], [F.col("id").asc()], out="idx")
    return ranked.select("id", (F.col("idx") - 1).alias("idx"))


def cold_users(wanted: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct users to score that have no history."""
    return (wanted.select("user_id").distinct()
            .join(history.select("user_id"), "user_id", "left_anti"))
