"""Retail jobs over ``purchases`` and ``products``.

Weeks are relative to the last week ``m``: the holdout is ``week_no >= m - 3`` and training
is everything before it; the two-stage recommender also carves out a label period
``m - 9 .. m - 4``. ``*_SQL`` constants restate deterministic results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import neighbors
from tessera.operators import recommend as rec
from tessera.operators import retail as ops
from tessera.operators.splits import last_week
from tessera.session import cut_lineage
from tessera.sources.tables import Tables


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).purchases


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, users and items of each split of the two week schemes."""
    return ops.split_summary(_tx(spark, folder))


TEMPORAL_SPLIT_SQL = """
WITH m AS (SELECT max(week_no) AS m FROM purchases),
t AS (
  SELECT 'two' AS scheme, CASE WHEN week_no < m - 3 THEN 'train' ELSE 'holdout' END AS split, user_id, item_id
  FROM purchases, m
  UNION ALL
  SELECT 'three', CASE WHEN week_no < m - 9 THEN 'train' WHEN week_no < m - 3 THEN 'valid' ELSE 'test' END,
         user_id, item_id FROM purchases, m)
SELECT scheme, split, count(*) AS lines, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM t GROUP BY scheme, split
"""


def user_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items per user in the holdout weeks."""
    return ops.user_item_sets(ops.holdout_lines(_tx(spark, folder)))


USER_ITEM_SETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items FROM purchases
WHERE week_no >= (SELECT max(week_no) FROM purchases) - 3 GROUP BY user_id
"""


def user_basket_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.user_basket_stats(_tx(spark, folder))


USER_BASKET_STATS_SQL = """
SELECT user_id, count(DISTINCT basket_id) AS baskets, count(DISTINCT week_no) AS weeks,
       sum(sales_value) AS spend, sum(sales_value) / count(DISTINCT basket_id) AS spend_per_basket,
       count(DISTINCT basket_id) / count(DISTINCT week_no) AS baskets_per_week
FROM purchases GROUP BY user_id
"""


def item_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.item_velocity(_tx(spark, folder))


ITEM_VELOCITY_SQL = """
SELECT item_id, sum(quantity) AS quantity, count(DISTINCT week_no) AS weeks,
       sum(quantity) / count(DISTINCT week_no) AS quantity_per_week
FROM purchases GROUP BY item_id
"""


def user_commodity_quantity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.user_commodity_quantity(t.purchases, t.products)


USER_COMMODITY_QUANTITY_SQL = """
SELECT p.user_id, d.commodity_desc, sum(p.quantity) AS quantity
FROM purchases p JOIN products d ON d.item_id = p.item_id
WHERE d.commodity_desc IS NOT NULL GROUP BY p.user_id, d.commodity_desc
"""


def first_purchase_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.first_purchase_attributes(_tx(spark, folder))


FIRST_PURCHASE_ATTRIBUTES_SQL = """
SELECT user_id, item_id, day AS first_day, week_no AS first_week, store_id AS first_store_id,
       quantity AS first_quantity, sales_value AS first_sales_value
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                   ORDER BY day, trans_time, basket_id, quantity, sales_value) AS rn
      FROM purchases) WHERE rn = 1
"""


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ops.interaction_matrix(_tx(spark, folder))


INTERACTION_MATRIX_SQL = """
SELECT user_id, item_id, count(*) AS lines, 1 AS present,
       sum(week_no * week_no * week_no * week_no) AS weight
FROM purchases GROUP BY user_id, item_id
"""


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_items(_tx(spark, folder), rec.KEPT_ITEMS)


TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, item_id) AS INTEGER) AS rank, item_id, quantity
FROM (SELECT item_id, sum(quantity) AS quantity FROM purchases GROUP BY item_id)
ORDER BY quantity DESC, item_id LIMIT 5000
"""


def fold_long_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct item and the id it is folded to (itself if kept, else 999999)."""
    tx = _tx(spark, folder)
    items = tx.select("item_id").distinct()
    return rec.fold_long_tail(items, kept=ops.top_items(tx, rec.KEPT_ITEMS)).select("item_id", "folded_item_id")


FOLD_LONG_TAIL_SQL = f"""
WITH kept AS ({TOP_ITEMS_SQL})
SELECT i.item_id, CASE WHEN k.item_id IS NULL THEN 999999 ELSE i.item_id END AS folded_item_id
FROM (SELECT DISTINCT item_id FROM purchases) i LEFT JOIN kept k ON k.item_id = i.item_id
"""


def training_vectors(tx: DataFrame) -> DataFrame:
    """Recency-weighted vectors over the training weeks, items folded by the top 5,000 of all lines."""
    return rec.user_vectors(ops.training_lines(tx), kept=ops.top_items(tx, rec.KEPT_ITEMS))


def cosine_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Nine farthest and nine nearest users by cosine distance, with the spread."""
    return neighbors.cosine_neighbors(cut_lineage(training_vectors(_tx(spark, folder))))


def neighbor_profile(spark: SparkSession, folder: str) -> DataFrame:
    v = cut_lineage(training_vectors(_tx(spark, folder)))
    return rec.neighbor_profile(neighbors.farthest_neighbors(v), v)


def popular_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return rec.popular_items(training_vectors(_tx(spark, folder)), 210)


POPULAR_RECOMMENDATIONS_SQL = f"""
WITH kept AS ({TOP_ITEMS_SQL}),
tr AS (SELECT * FROM purchases WHERE week_no < (SELECT max(week_no) FROM purchases) - 3),
v AS (SELECT tr.user_id, CASE WHEN k.item_id IS NULL THEN 999999 ELSE tr.item_id END AS item_id,
             CAST(tr.week_no AS DOUBLE) ^ 4 AS w
      FROM tr LEFT JOIN kept k ON k.item_id = tr.item_id),
mw AS (SELECT item_id, sum(w) / (SELECT count(DISTINCT user_id) FROM tr) AS mean_weight FROM v GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY mean_weight DESC, item_id) AS INTEGER) AS rank, item_id, mean_weight
FROM mw WHERE item_id <> 999999 ORDER BY mean_weight DESC, item_id LIMIT 210
"""


def _top5(tx: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    v = cut_lineage(training_vectors(tx))
    spread = rec.user_spread(neighbors.farthest_neighbors(v))
    return rec.recommend(v, spread, k), v


def recommend_top5(spark: SparkSession, folder: str) -> DataFrame:
    return _top5(_tx(spark, folder))[0]


def backfilled_lists(tx: DataFrame, k: int = 5) -> DataFrame:
    """Every distinct user of ``tx`` with exactly ``k`` items: recommendations fitted on the
    training weeks, padded from the popular list (users without history get it whole)."""
    recs, v = _top5(tx, k)
    popular = rec.popular_list(rec.popular_items(v, 210))
    return rec.backfill(tx.select("user_id"), rec.ranked_lists(recs), popular, k)


def backfill_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return backfilled_lists(_tx(spark, folder))


def submission_format(spark: SparkSession, folder: str) -> DataFrame:
    return rec.format_recommendations(backfilled_lists(_tx(spark, folder)))


def cold_users(spark: SparkSession, folder: str) -> DataFrame:
    tx = _tx(spark, folder)
    return ops.cold_users(ops.holdout_lines(tx), ops.training_lines(tx))


COLD_USERS_SQL = """
WITH m AS (SELECT max(week_no) AS m FROM purchases)
SELECT DISTINCT user_id FROM purchases, m WHERE week_no >= m - 3
EXCEPT SELECT user_id FROM purchases, m WHERE week_no < m - 3
"""


def centered_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    weekly = ops.weekly_quantity(_tx(spark, folder))
    return ops.centered_rolling_mean(weekly, "week_no", "quantity_sum").select("week_no", "quantity_sum", "smoothed")


def dense_index(spark: SparkSession, folder: str) -> DataFrame:
    tx = _tx(spark, folder)
    users = ops.dense_index(tx, "user_id").select(F.lit("user").alias("kind"), "id", "idx")
    items = ops.dense_index(tx, "item_id").select(F.lit("item").alias("kind"), "id", "idx")
    return users.unionByName(items)


DENSE_INDEX_SQL = """
SELECT 'user' AS kind, user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM purchases)
UNION ALL
SELECT 'item', item_id, row_number() OVER (ORDER BY item_id) - 1 FROM (SELECT DISTINCT item_id FROM purchases)
"""


_VECTORS_SQL = f"""
WITH kept AS ({TOP_ITEMS_SQL}),
tr AS (SELECT * FROM purchases WHERE week_no < (SELECT max(week_no) FROM purchases) - 3),
v AS (SELECT tr.user_id, CASE WHEN k.item_id IS NULL THEN 999999 ELSE tr.item_id END AS item_id,
             CAST(tr.week_no AS DOUBLE) ^ 4 AS w
      FROM tr LEFT JOIN kept k ON k.item_id = tr.item_id)
SELECT user_id, item_id, sum(w) AS weight FROM v GROUP BY user_id, item_id
"""

COSINE_NEIGHBORS_SQL = f"""
WITH v AS ({_VECTORS_SQL}),
nrm AS (SELECT user_id, sqrt(sum(weight * weight)) AS n FROM v GROUP BY user_id),
dot AS (SELECT a.user_id AS u, b.user_id AS w, sum(a.weight * b.weight) AS d
        FROM v a JOIN v b ON a.item_id = b.item_id GROUP BY 1, 2),
pairs AS (
  SELECT x.user_id AS u, y.user_id AS w,
         CASE WHEN x.user_id = y.user_id THEN 0.0
              WHEN dot.d IS NULL THEN 1.0 ELSE 1.0 - dot.d / (x.n * y.n) END AS distance
  FROM nrm x CROSS JOIN nrm y LEFT JOIN dot ON dot.u = x.user_id AND dot.w = y.user_id),
ranked AS (
  SELECT 'farthest' AS mode, u, w, distance,
         row_number() OVER (PARTITION BY u ORDER BY distance DESC, w) AS rank FROM pairs
  UNION ALL
  SELECT 'nearest', u, w, distance, row_number() OVER (PARTITION BY u ORDER BY distance, w) FROM pairs)
SELECT mode, u AS user_id, CAST(rank AS INTEGER) AS rank, w AS neighbor_id, distance,
       (sum(distance) OVER (PARTITION BY mode, u) - 1) / 8 AS spread
FROM ranked WHERE rank <= 9
"""

RECOMMEND_TOP5_SQL = f"""
WITH v AS ({_VECTORS_SQL}),
nb AS ({COSINE_NEIGHBORS_SQL}),
sp AS (SELECT user_id, CASE WHEN max(spread) > 0 THEN max(spread) ELSE 1.0 END AS s
       FROM nb WHERE mode = 'farthest' GROUP BY user_id),
mw AS (SELECT item_id, sum(weight) / (SELECT count(DISTINCT user_id) FROM v) AS mean_weight
       FROM v WHERE item_id <> 999999 GROUP BY item_id),
scored AS (
  SELECT sp.user_id, mw.item_id, coalesce(v.weight, 0) + mw.mean_weight / (5.5 * sp.s) AS score
  FROM sp CROSS JOIN mw LEFT JOIN v ON v.user_id = sp.user_id AND v.item_id = mw.item_id)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scored)
WHERE rank <= 5
"""
