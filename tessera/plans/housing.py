"""Flat-price jobs over ``listings``: repair, describe, encode, bin and model.

Priced rows are training rows; rows without a price are to be predicted. Every fitted
quantity (ratios, medians, counts, lookups) comes from priced rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import cleaning
from tessera.operators import encoders as enc
from tessera.operators import stats
from tessera.operators.splits import random_split as split_rows
from tessera.sources.tables import Tables

NEIGHBOURHOOD = ("ecology_1", "social_2", "shops_1", "helthcare_2")
THICK_DISTRICT = 50


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).listings


def priced(df: DataFrame) -> DataFrame:
    return df.where(F.col("price").isNotNull())


def listing_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    lst = _listings(spark, folder)
    return cleaning.clean_listings(priced(lst), lst).select(
        "id", "square", "life_square", "kitchen_square", "rooms", "floor", "house_floor", "house_year",
        "life_code", "kitchen_flag", "rooms_flag", "floor_flag", "year_flag")


def listing_bins(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.listing_bins(_listings(spark, folder)).select("id", *cleaning.LISTING_BINS.keys())


def _bin_sql(col: str, intervals) -> str:
    parts = []
    for i, (lo, lc, hi, hc) in reversed(list(enumerate(intervals, start=1))):
        conds = []
        if lo is not None:
            conds.append(f"{col} {'>=' if lc else '>'} {lo}")
        if hi is not None:
            conds.append(f"{col} {'<=' if hc else '<'} {hi}")
        parts.append(f"WHEN {' AND '.join(conds)} THEN {i}")
    return f"CAST(CASE {' '.join(parts)} END AS INTEGER)"


LISTING_BINS_SQL = "SELECT id, " + ", ".join(
    f"{_bin_sql(src, iv)} AS {out}" for out, (src, iv) in cleaning.LISTING_BINS.items()) + " FROM listings"


def district_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-district medians of price per m² and four neighbourhood attributes."""
    p = priced(_listings(spark, folder)).withColumn("price_per_m2", F.col("price") / F.col("square"))
    med = stats.exact_medians_wide(p, ["district_id"], ["price_per_m2", *NEIGHBOURHOOD])
    counts = p.groupBy("district_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(med, "district_id", "left").select("district_id", "n_rows", "price_per_m2", *NEIGHBOURHOOD)


DISTRICT_MEDIANS_SQL = """
SELECT district_id, count(*) AS n_rows, median(price / square) AS price_per_m2, median(ecology_1) AS ecology_1,
       median(social_2) AS social_2, median(shops_1) AS shops_1, median(helthcare_2) AS helthcare_2
FROM listings WHERE price IS NOT NULL GROUP BY district_id
"""


def approx_district_medians(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per-district median price per m² from a bounded-memory sketch: the returned value is
    an actual value of the district whose rank is within ``n / accuracy`` of the middle."""
    p = priced(_listings(spark, folder))
    return p.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(F.col("price") / F.col("square"), 0.5, accuracy).alias("price_per_m2"))


def frequency_encoding(spark: SparkSession, folder: str) -> DataFrame:
    lst = _listings(spark, folder)
    return enc.frequency_encode(priced(lst), lst, "district_id", THICK_DISTRICT, 5, "district_count",
                                "district_new").select("id", "district_count", "district_new")


FREQUENCY_ENCODING_SQL = """
WITH c AS (SELECT district_id, count(*) AS n FROM listings WHERE price IS NOT NULL GROUP BY 1)
SELECT l.id, CASE WHEN c.n > 50 THEN c.n ELSE 5 END AS district_count,
       CAST(CASE WHEN c.n > 50 THEN 0 ELSE 1 END AS INTEGER) AS district_new
FROM listings l LEFT JOIN c ON c.district_id = l.district_id
"""


def thick_district_rows(train: DataFrame, min_rows: int = THICK_DISTRICT) -> DataFrame:
    """Training rows of districts with more than ``min_rows`` priced rows."""
    counts = train.groupBy(F.col("district_id").alias("__d")).agg(F.count(F.lit(1)).alias("__n"))
    return train.join(counts.where(F.col("__n") > min_rows), F.col("district_id") == F.col("__d"), "left_semi")


def median_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    lst = _listings(spark, folder)
    return enc.median_target_encode(thick_district_rows(priced(lst)), lst, ["district_id", "rooms"], "price",
                                    "med_price_district_rooms", "median").select("id", "med_price_district_rooms")


MEDIAN_TARGET_ENCODING_SQL = """
WITH t AS (SELECT * FROM listings WHERE price IS NOT NULL),
thick AS (SELECT district_id FROM t GROUP BY 1 HAVING count(*) > 50),
m AS (SELECT district_id, rooms, median(price) AS med FROM t WHERE district_id IN (SELECT district_id FROM thick)
      GROUP BY 1, 2),
j AS (SELECT l.id, m.med FROM listings l LEFT JOIN m ON m.district_id = l.district_id AND m.rooms = l.rooms)
SELECT id, coalesce(med, (SELECT median(med) FROM j WHERE med IS NOT NULL)) AS med_price_district_rooms FROM j
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return stats.profile_columns(_listings(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return stats.value_counts(_listings(spark, folder), ["district_id", "rooms", "ecology_2", "ecology_3", "shops_2"])


def equal_width_histogram(spark: SparkSession, folder: str) -> DataFrame:
    lst = _listings(spark, folder).withColumn(
        "split", F.when(F.col("price").isNotNull(), F.lit("train")).otherwise(F.lit("test")))
    return stats.equal_width_histogram(lst, ["square", "kitchen_square"], by="split", bins=10)


def pair_density(spark: SparkSession, folder: str) -> DataFrame:
    return stats.pair_density(_listings(spark, folder), ["square", "life_square", "kitchen_square", "price"], 10)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric listing columns, minus the key, the label and the mostly-missing healthcare_1."""
    lst = _listings(spark, folder)
    keep = [f.name for f in lst.schema.fields
            if isinstance(f.dataType, (T.LongType, T.DoubleType, T.IntegerType))
            and f.name not in ("id", "price", "healthcare_1")]
    return lst.select(*keep)


SELECT_FEATURES_SQL = """
SELECT district_id, rooms, square, life_square, kitchen_square, floor, house_floor, house_year, ecology_1,
       social_1, social_2, social_3, helthcare_2, shops_1 FROM listings
"""


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_rows(_listings(spark, folder).select("id"), "id", 0.75, 42)


RANDOM_SPLIT_SQL = """
SELECT id, CASE WHEN row_number() OVER (ORDER BY md5('42:' || id), id) <= floor(0.75 * count(*) OVER ())
                THEN 'train' ELSE 'test' END AS split
FROM listings
"""


LISTING_CLEANING_SQL = """
WITH t AS (SELECT * FROM listings WHERE price IS NOT NULL),
f AS (SELECT median(square) / avg(life_square) AS rl, median(square) / avg(kitchen_square) AS rk,
             median(rooms) AS mr, median(house_floor) AS mh FROM t),
s1 AS (SELECT l.*, f.*, l.square > 195.75 AS capped FROM listings l, f),
s1b AS (SELECT * REPLACE (CASE WHEN capped THEN 195.75 ELSE square END AS square) FROM s1),
s1c AS (SELECT * REPLACE (CASE WHEN capped THEN square / rk ELSE kitchen_square END AS kitchen_square,
                          CASE WHEN capped THEN square / rl ELSE life_square END AS life_square) FROM s1b),
s2 AS (SELECT * REPLACE (CASE WHEN kitchen_square > 35 THEN square / rk ELSE kitchen_square END AS kitchen_square)
       FROM s1c),
s3 AS (SELECT *, CAST(CASE WHEN life_square > 0.75 * square THEN 5 WHEN life_square <= 0.35 * square THEN 4
                           WHEN life_square > 0.66 * square THEN 3 WHEN life_square < 7 THEN 2
                           WHEN life_square IS NULL THEN 1 ELSE 0 END AS INTEGER) AS life_code FROM s2),
s4 AS (SELECT * REPLACE (CASE WHEN square < 20 THEN 21.0 ELSE square END AS square),
              CAST(kitchen_square <= 2 AS INTEGER) AS kitchen_flag FROM s3),
s5 AS (SELECT * REPLACE (CASE WHEN rooms = 0 THEN 1.0 WHEN rooms >= 6 THEN mr ELSE rooms END AS rooms),
              CAST(rooms = 0 OR rooms >= 6 AS INTEGER) AS rooms_flag FROM s4),
s6 AS (SELECT * REPLACE (CASE WHEN kitchen_square > 0.85 * square THEN square / rk ELSE kitchen_square END
                         AS kitchen_square) FROM s5),
s6b AS (SELECT * REPLACE (CASE WHEN kitchen_square <= 3 THEN square / rk ELSE kitchen_square END AS kitchen_square)
        FROM s6),
s7 AS (SELECT *, CAST(house_floor = 0 OR floor > house_floor AS INTEGER) AS floor_flag FROM s6b),
s7b AS (SELECT * REPLACE (CASE WHEN house_floor = 0 THEN mh ELSE house_floor END AS house_floor) FROM s7),
s7c AS (SELECT * REPLACE (CASE WHEN floor > house_floor THEN CAST(trunc(house_floor) AS BIGINT) ELSE floor END
                          AS floor) FROM s7b),
s8 AS (SELECT * REPLACE (CASE WHEN house_year > 2026 OR house_year = 1977 THEN 2026 ELSE house_year END AS house_year),
              CAST(house_year > 2026 OR house_year = 1977 AS INTEGER) AS year_flag FROM s7c),
s9 AS (SELECT * REPLACE (CASE WHEN life_square IS NULL OR life_square > 0.333 * square THEN square / rl
                              ELSE life_square END AS life_square) FROM s8),
s9b AS (SELECT * REPLACE (CASE WHEN life_square <= 10 THEN square / rl ELSE life_square END AS life_square) FROM s9)
SELECT id, square, life_square, kitchen_square, rooms, floor, house_floor, house_year, life_code, kitchen_flag,
       rooms_flag, floor_flag, year_flag FROM s9b
"""
