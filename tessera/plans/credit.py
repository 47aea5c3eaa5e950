"""Consumer-credit jobs over ``loan_applications`` and ``bureau_records``.

Applications with a ``target`` are training rows; those without are to be scored. The
optional ``profile`` struct is flattened into top-level columns for the encoders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import cross_category, map_values, safe_div, safe_log
from tessera.operators import encoders as enc
from tessera.operators.fold_encoders import NONE_HELD, encode_levels, level_encodings, level_sums
from tessera.sources.tables import Tables

CONTRACT_CODES = {"Cash": 1, "Credit Card": 2}
CATEGORIES = ("family_status", "education_level")
SIGNAL_KEYS = ("gender", "family_status", "education_level")
MONEY = ("total_salary", "amount_credit", "amount_annuity")
IMPUTED = ("own_car_age", "external_scoring_rating_1", "external_scoring_rating_3", "amt_req_credit_bureau_year")
BUREAU_NUMERIC = ("days_credit", "credit_day_overdue", "days_credit_enddate", "amt_credit_max_overdue",
                  "cnt_credit_prolong", "amt_credit_sum", "amt_credit_sum_debt", "amt_credit_sum_overdue",
                  "days_credit_update", "amt_annuity")
BUREAU_TEXT = ("credit_active", "credit_currency", "credit_type")


def profiled(apps: DataFrame) -> DataFrame:
    """Applications with a profile, profile fields flattened to top-level columns."""
    return apps.where(F.col("profile").isNotNull()).select("application_number", "name_contract_type", "target", "profile.*")


def training(df: DataFrame) -> DataFrame:
    return df.where(F.col("target").isNotNull())


def _apps(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).loan_applications


def ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Annuity/credit, salary per family member, salary x job days, credit/age, age band."""
    p = profiled(_apps(spark, folder))
    return p.select("application_number",
                    safe_div("amount_annuity", "amount_credit").alias("fast_loan"),
                    safe_div("total_salary", "family_size").alias("member_inc"),
                    (F.col("total_salary") * F.col("days_on_last_job")).alias("stab_salary"),
                    safe_div("amount_credit", "age").alias("summ_to_age"),
                    F.floor(F.col("age") / 731).cast("long").alias("age_cat"))


RATIO_FEATURES_SQL = """
SELECT application_number,
  CASE WHEN profile.amount_credit = 0 THEN NULL ELSE profile.amount_annuity / profile.amount_credit END AS fast_loan,
  CASE WHEN profile.family_size = 0 THEN NULL ELSE profile.total_salary / profile.family_size END AS member_inc,
  profile.total_salary * profile.days_on_last_job AS stab_salary,
  CASE WHEN profile.age = 0 THEN NULL ELSE profile.amount_credit / profile.age END AS summ_to_age,
  CAST(floor(profile.age / 731) AS BIGINT) AS age_cat
FROM loan_applications WHERE profile IS NOT NULL
"""


def log_features(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return p.select("application_number", safe_log("total_salary").alias("log_salary"),
                    safe_log("amount_credit", 1e-6).alias("log_credit"),
                    safe_log("amount_annuity", 1e-7).alias("log_annuity"))


LOG_FEATURES_SQL = """
SELECT application_number,
  CASE WHEN profile.total_salary > 0 THEN ln(profile.total_salary) END AS log_salary,
  CASE WHEN profile.amount_credit + 1e-6 > 0 THEN ln(profile.amount_credit + 1e-6) END AS log_credit,
  CASE WHEN profile.amount_annuity + 1e-7 > 0 THEN ln(profile.amount_annuity + 1e-7) END AS log_annuity
FROM loan_applications WHERE profile IS NOT NULL
"""


def map_contract_values(spark: SparkSession, folder: str) -> DataFrame:
    a = _apps(spark, folder)
    return a.select("application_number", map_values("name_contract_type", CONTRACT_CODES).alias("contract_code"))


MAP_VALUES_SQL = """
SELECT application_number,
  CAST(CASE name_contract_type WHEN 'Cash' THEN 1 WHEN 'Credit Card' THEN 2 END AS INTEGER) AS contract_code
FROM loan_applications
"""


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return enc.fill_constant(p, {"own_car_age": 50.0, "amt_req_credit_bureau_qrt": 0.0}).select(
        "application_number", "own_car_age", "amt_req_credit_bureau_qrt")


FILL_CONSTANT_SQL = """
SELECT application_number, coalesce(profile.own_car_age, 50) AS own_car_age,
       coalesce(profile.amt_req_credit_bureau_qrt, 0) AS amt_req_credit_bureau_qrt
FROM loan_applications WHERE profile IS NOT NULL
"""


def cross_category_status(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return p.select("application_number", cross_category("gender", "family_status").alias("status"))


CROSS_CATEGORY_SQL = """
SELECT application_number,
  CASE WHEN profile.gender IS NULL THEN NULL ELSE profile.gender || coalesce(profile.family_status, 'nan') END AS status
FROM loan_applications WHERE profile IS NOT NULL
"""


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return enc.median_impute(training(p), p, IMPUTED).select("application_number", *IMPUTED)


MEDIAN_IMPUTE_SQL = """
WITH t AS (SELECT profile.* FROM loan_applications WHERE profile IS NOT NULL AND target IS NOT NULL),
m AS (SELECT median(own_car_age) AS a, median(external_scoring_rating_1) AS b,
             median(external_scoring_rating_3) AS c, median(amt_req_credit_bureau_year) AS d FROM t)
SELECT application_number, coalesce(profile.own_car_age, a) AS own_car_age,
       coalesce(profile.external_scoring_rating_1, b) AS external_scoring_rating_1,
       coalesce(profile.external_scoring_rating_3, c) AS external_scoring_rating_3,
       coalesce(profile.amt_req_credit_bureau_year, d) AS amt_req_credit_bureau_year
FROM loan_applications, m WHERE profile IS NOT NULL
"""


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return enc.standardize(training(p), p, MONEY).select("application_number", *MONEY)


STANDARDIZE_COLUMNS_SQL = """
WITH t AS (SELECT profile.* FROM loan_applications WHERE profile IS NOT NULL AND target IS NOT NULL),
s AS (SELECT avg(total_salary) AS m1, CASE WHEN stddev_pop(total_salary) = 0 THEN 1 ELSE stddev_pop(total_salary) END AS s1,
             avg(amount_credit) AS m2, CASE WHEN stddev_pop(amount_credit) = 0 THEN 1 ELSE stddev_pop(amount_credit) END AS s2,
             avg(amount_annuity) AS m3, CASE WHEN stddev_pop(amount_annuity) = 0 THEN 1 ELSE stddev_pop(amount_annuity) END AS s3
      FROM t)
SELECT application_number, (profile.total_salary - m1) / s1 AS total_salary,
       (profile.amount_credit - m2) / s2 AS amount_credit, (profile.amount_annuity - m3) / s3 AS amount_annuity
FROM loan_applications, s WHERE profile IS NOT NULL
"""


def group_signal_ratio(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return enc.group_signal_ratio(p, SIGNAL_KEYS, "total_salary").select(
        "application_number", *[f"ratio_{g}" for g in SIGNAL_KEYS])


GROUP_SIGNAL_RATIO_SQL = """
WITH p AS (SELECT application_number, profile.* FROM loan_applications WHERE profile IS NOT NULL),
g1 AS (SELECT gender AS k, CASE WHEN count(total_salary) >= 2 AND stddev_samp(total_salary) <> 0
       THEN avg(total_salary) / stddev_samp(total_salary) END AS r FROM p WHERE gender IS NOT NULL GROUP BY 1),
g2 AS (SELECT family_status AS k, CASE WHEN count(total_salary) >= 2 AND stddev_samp(total_salary) <> 0
       THEN avg(total_salary) / stddev_samp(total_salary) END AS r FROM p WHERE family_status IS NOT NULL GROUP BY 1),
g3 AS (SELECT education_level AS k, CASE WHEN count(total_salary) >= 2 AND stddev_samp(total_salary) <> 0
       THEN avg(total_salary) / stddev_samp(total_salary) END AS r FROM p WHERE education_level IS NOT NULL GROUP BY 1)
SELECT p.application_number, g1.r AS ratio_gender, g2.r AS ratio_family_status, g3.r AS ratio_education_level
FROM p LEFT JOIN g1 ON g1.k = p.gender LEFT JOIN g2 ON g2.k = p.family_status
LEFT JOIN g3 ON g3.k = p.education_level
"""


def factorize_levels(spark: SparkSession, folder: str) -> DataFrame:
    a = _apps(spark, folder).select("application_number", F.col("profile.education_level").alias("education_level"))
    return enc.factorize(a, "education_level", "application_number", "education_code").select(
        "application_number", "education_code")


FACTORIZE_LEVELS_SQL = """
WITH a AS (SELECT application_number, profile.education_level AS lvl FROM loan_applications),
f AS (SELECT lvl, row_number() OVER (ORDER BY min(application_number)) - 1 AS code
      FROM a WHERE lvl IS NOT NULL GROUP BY lvl)
SELECT a.application_number, CAST(coalesce(f.code, -1) AS INTEGER) AS education_code
FROM a LEFT JOIN f ON f.lvl = a.lvl
"""


def mean_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return enc.mean_target_encode(training(p), p, CATEGORIES, "target").select(
        "application_number", *[f"{c}_te" for c in CATEGORIES])


MEAN_TARGET_ENCODING_SQL = """
WITH p AS (SELECT application_number, target, profile.* FROM loan_applications WHERE profile IS NOT NULL),
t AS (SELECT * FROM p WHERE target IS NOT NULL),
pr AS (SELECT avg(target) AS prior FROM t),
f AS (SELECT family_status AS k, count(*) AS n, sum(target) AS s FROM t WHERE family_status IS NOT NULL GROUP BY 1),
e AS (SELECT education_level AS k, count(*) AS n, sum(target) AS s FROM t WHERE education_level IS NOT NULL GROUP BY 1)
SELECT p.application_number,
  CASE WHEN f.n > 1 THEN (f.s + pr.prior) / (f.n + 1) ELSE pr.prior END AS family_status_te,
  CASE WHEN e.n > 1 THEN (e.s + pr.prior) / (e.n + 1) ELSE pr.prior END AS education_level_te
FROM p CROSS JOIN pr LEFT JOIN f ON f.k = p.family_status LEFT JOIN e ON e.k = p.education_level
"""


def backward_difference_encoding(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return enc.backward_difference(training(p), p, "education_level", "application_number", "application_number")


BACKWARD_DIFFERENCE_ENCODING_SQL = """
WITH p AS (SELECT application_number, target, profile.education_level AS lvl FROM loan_applications
           WHERE profile IS NOT NULL),
lv AS (SELECT lvl, row_number() OVER (ORDER BY min(application_number)) AS i FROM p
       WHERE target IS NOT NULL AND lvl IS NOT NULL GROUP BY lvl),
k AS (SELECT count(*) AS k FROM lv),
j AS (SELECT unnest(range(1, k)) AS j FROM k)
SELECT p.application_number, CAST(j.j AS INTEGER) AS contrast,
  CASE WHEN lv.i IS NULL THEN NULL WHEN lv.i <= j.j THEN -(k.k - j.j) / k.k ELSE j.j / k.k END AS value
FROM p CROSS JOIN j CROSS JOIN k LEFT JOIN lv ON lv.lvl = p.lvl
"""


def beta_encoding(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return enc.beta_encode(training(p), p, CATEGORIES, "target").select(
        "application_number", *[f"{c}_{m}" for c in CATEGORIES for m in ("mean", "var")])


BETA_ENCODING_SQL = """
WITH p AS (SELECT application_number, target, profile.* FROM loan_applications WHERE profile IS NOT NULL),
t AS (SELECT * FROM p WHERE target IS NOT NULL),
f AS (SELECT family_status AS k, (1.5 + 2 * sum(target)) / 10 AS a, (1.5 + 2 * sum(1 - target)) / 10 AS b
      FROM t WHERE family_status IS NOT NULL GROUP BY 1),
e AS (SELECT education_level AS k, (1.5 + 2 * sum(target)) / 10 AS a, (1.5 + 2 * sum(1 - target)) / 10 AS b
      FROM t WHERE education_level IS NOT NULL GROUP BY 1),
j AS (SELECT p.application_number, coalesce(f.a, 0.5) AS fa, coalesce(f.b, 0.5) AS fb,
             coalesce(e.a, 0.5) AS ea, coalesce(e.b, 0.5) AS eb
      FROM p LEFT JOIN f ON f.k = p.family_status LEFT JOIN e ON e.k = p.education_level)
SELECT application_number, fa / (fa + fb) AS family_status_mean,
       fa * fb / ((fa + fb) * (fa + fb) * (fa + fb + 1)) AS family_status_var,
       ea / (ea + eb) AS education_level_mean, ea * eb / ((ea + eb) * (ea + eb) * (ea + eb + 1)) AS education_level_var
FROM j
"""


def woe_encoding(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return enc.woe_table(training(p), CATEGORIES, "target")


WOE_ENCODING_SQL = """
WITH t AS (SELECT target, profile.* FROM loan_applications WHERE profile IS NOT NULL AND target IS NOT NULL),
tot AS (SELECT count(*) AS n, sum(target) AS p FROM t),
c AS (SELECT 'family_status' AS column_name, family_status AS level, (1.5 + 2 * sum(target)) / 10 AS a,
             (1.5 + 2 * sum(1 - target)) / 10 AS b FROM t WHERE family_status IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'education_level', education_level, (1.5 + 2 * sum(target)) / 10, (1.5 + 2 * sum(1 - target)) / 10
      FROM t WHERE education_level IS NOT NULL GROUP BY 2)
SELECT column_name, level, ln((b / (n - p)) / (a / p)) AS woe,
       (b / (n - p) - a / p) * ln((b / (n - p)) / (a / p)) AS iv
FROM c, tot
"""


def smoothed_rate_encoding(spark: SparkSession, folder: str) -> DataFrame:
    p = profiled(_apps(spark, folder))
    return enc.smoothed_rate_table(training(p), "amt_req_credit_bureau_year", "target")


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    b = Tables(spark, folder).bureau_records
    return enc.one_hot_long(b, "credit_active", "application_number")


ONE_HOT_ENCODING_SQL = """
WITH lv AS (SELECT DISTINCT credit_active AS level FROM bureau_records WHERE credit_active IS NOT NULL)
SELECT b.application_number, lv.level, CAST(coalesce(b.credit_active = lv.level, false) AS INTEGER) AS flag
FROM bureau_records b CROSS JOIN lv
"""


def history_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and max of every numeric bureau column per application, plus the record count."""
    b = Tables(spark, folder).bureau_records
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for c in BUREAU_NUMERIC:
        aggs += [F.sum(c).alias(f"{c}_sum"), F.max(c).alias(f"{c}_max")]
    return b.groupBy("application_number").agg(*aggs)


HISTORY_ROLLUP_SQL = "SELECT application_number, count(*) AS n_records, " + ", ".join(
    f"sum({c}) AS {c}_sum, max({c}) AS {c}_max" for c in BUREAU_NUMERIC) + " FROM bureau_records GROUP BY 1"


def history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per covered application: one-hot bureau categories, median-fill numbers (fitted on the
    bureau rows of training applications), then sum and max of every resulting column."""
    t = Tables(spark, folder)
    return bureau_history_features(t.loan_applications, t.bureau_records, training(t.loan_applications))


def bureau_history_features(apps: DataFrame, bureau: DataFrame, train_apps: DataFrame) -> DataFrame:
    """Bureau history rolled up per application of ``apps`` that has records; the median
    fills and the one-hot level lists are fitted on records of ``train_apps`` only. The
    roll-up runs before the join, so only one row per application meets ``apps``."""
    b = bureau.join(apps.select("application_number"), "application_number", "left_semi")
    train = b.join(train_apps.select("application_number"), "application_number", "left_semi")
    filled = enc.median_impute(train, b, BUREAU_NUMERIC)
    wide = enc.one_hot_wide(train, filled, BUREAU_TEXT)
    from tessera.operators.columns_util import safe_names

    renamed = safe_names(wide)
    aggs = []
    for c in renamed.columns:
        if c != "application_number":
            aggs += [F.sum(c).alias(f"bureau_{c}_sum"), F.max(c).alias(f"bureau_{c}_max")]
    rolled = renamed.groupBy("application_number").agg(*aggs)
    return apps.select("application_number", "target").join(rolled, "application_number", "inner")


def covered_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return t.loan_applications.join(t.bureau_records.select("application_number"), "application_number",
                                    "left_semi").select("application_number", "name_contract_type", "target")


COVERED_ROWS_SQL = """
SELECT application_number, name_contract_type, target FROM loan_applications a
WHERE EXISTS (SELECT 1 FROM bureau_records b WHERE b.application_number = a.application_number)
"""


def uncovered_bureau_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return (t.bureau_records.join(t.loan_applications.select("application_number"), "application_number", "left_anti")
            .groupBy("application_number").agg(F.count(F.lit(1)).alias("n_records")))


UNCOVERED_BUREAU_KEYS_SQL = """
SELECT application_number, count(*) AS n_records FROM bureau_records b
WHERE NOT EXISTS (SELECT 1 FROM loan_applications a WHERE a.application_number = b.application_number)
GROUP BY 1
"""


def common_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return (t.loan_applications.where(F.col("profile").isNotNull()).select("application_number")
            .intersect(t.bureau_records.select("application_number")))


COMMON_KEYS_SQL = """
SELECT application_number FROM loan_applications WHERE profile IS NOT NULL
INTERSECT SELECT application_number FROM bureau_records
"""


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Safe feature names for every application column and profile field."""
    from tessera.operators.columns_util import name_map

    schema = _apps(spark, folder).schema
    names = [f.name for f in schema.fields if f.name != "profile"]
    names += [f"profile.{f.name}" for f in schema["profile"].dataType.fields]
    return spark.createDataFrame([(s, t) for s, t in name_map(names).items()], "source_name string, target_name string")


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Five seeded shuffled folds of priced listings; seven stratified folds of labelled
    applications in key order."""
    from tessera.operators.splits import shuffled_folds, stratified_folds

    t = Tables(spark, folder)
    listings = shuffled_folds(t.listings.where(F.col("price").isNotNull()).select("id"), "id", 5)
    apps = stratified_folds(training(t.loan_applications).select("application_number", "target"),
                            "application_number", "target", 7)
    return (listings.select(F.lit("listings").alias("source"), F.col("id").alias("key"), "fold")
            .unionByName(apps.select(F.lit("loan_applications").alias("source"),
                                     F.col("application_number").alias("key"), "fold")))


FOLD_ASSIGNMENT_SQL = """
WITH l AS (SELECT id, row_number() OVER (ORDER BY md5('42:' || id), id) - 1 AS p, count(*) OVER () AS n
           FROM listings WHERE price IS NOT NULL),
a AS (SELECT application_number, row_number() OVER (PARTITION BY target ORDER BY application_number) - 1 AS p,
             count(*) OVER (PARTITION BY target) AS n FROM loan_applications WHERE target IS NOT NULL),
a2 AS (SELECT application_number, p, n // 7 AS q, n % 7 AS r FROM a)
SELECT 'listings' AS source, id AS key, CAST(floor(p * 5 / n) AS INTEGER) AS fold FROM l
UNION ALL
SELECT 'loan_applications', application_number,
  CAST(CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // greatest(q, 1) END AS INTEGER)
FROM a2
"""


PROFILE_ENCODINGS = {
    "status": {"code": "status_code"},
    "gender": {"rate": "gender_te", "signal": "ratio_gender"},
    "family_status": {"rate": "family_status_te", "signal": "ratio_family_status"},
    "education_level": {"rate": "education_level_te", "signal": "ratio_education_level"},
}


def profile_columns(apps: DataFrame, covered_only: bool = True) -> DataFrame:
    """Profile fields and what follows from them row by row. ``covered_only`` keeps applications with a
    profile; otherwise all are kept, those without one with NULL fields."""
    p = profiled(apps) if covered_only else apps.select("application_number", "name_contract_type", "target",
                                                         "profile.*")
    return (p.withColumn("contract_code", map_values("name_contract_type", CONTRACT_CODES))
            .withColumn("fast_loan", safe_div("amount_annuity", "amount_credit"))
            .withColumn("member_inc", safe_div("total_salary", "family_size"))
            .withColumn("stab_salary", F.col("total_salary") * F.col("days_on_last_job"))
            .withColumn("summ_to_age", safe_div("amount_credit", "age"))
            .withColumn("age_cat", F.floor(F.col("age") / 731).cast("long"))
            .withColumn("status", cross_category("gender", "family_status")))


def profile_encodings(train: DataFrame, folds: int = 0) -> DataFrame:
    """Level encodings of ``train`` (``profile_columns`` of training rows), for each of its ``folds`` too."""
    return level_encodings(level_sums(train, list(PROFILE_ENCODINGS), "target", "total_salary", "application_number", folds))


def encoded_profiles(rows: DataFrame, train: DataFrame, encodings: DataFrame, held: int = NONE_HELD) -> DataFrame:
    """``rows`` (``profile_columns``) with the encodings fitted outside the fold ``held``, constant fills and
    the medians of ``train``."""
    p = encode_levels(rows, encodings, PROFILE_ENCODINGS, held)
    p = enc.fill_constant(p, {"own_car_age": 50.0, "amt_req_credit_bureau_qrt": 0.0})
    return enc.median_impute(train, p, [c for c in IMPUTED if c != "own_car_age"])


def profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """The wide per-application profile table: ratios, contract code, cross category and its
    first-appearance code, group signal ratios, constant and median fills, encodings; whatever is fitted
    comes from the training applications."""
    rows = profile_columns(_apps(spark, folder))
    return encoded_profiles(rows, training(rows), profile_encodings(training(rows)))

