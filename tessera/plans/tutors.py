"""Tutor choice: which tutors a student picks, from tutor profiles.

Input rows: ``Id``, four numbers (age, years_of_experience, lesson_price,
mean_exam_points), seven category codes (qualification and six subjects) and ``choose``
(0/1, NULL for tutors to be predicted). Every encoding and the scaling are fitted on the
training rows only.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import encoders as enc
from tessera.operators import models
from tessera.session import cut_lineage

NUMERIC = ("age", "years_of_experience", "lesson_price", "mean_exam_points")
CATEGORIES = ("qualification", "physics", "chemistry", "biology", "english", "geography", "history")
# A column this closely correlated with an earlier one adds nothing to an unpenalised model but
# unstable weights.
MAX_CORRELATION = 0.98
LOG_EPS = 1e-7


def feature_names() -> list[str]:
    names = [*NUMERIC, *[f"{c}_rate" for c in NUMERIC]]
    for c in CATEGORIES:
        names += [f"{c}_mean", f"{c}_var", f"{c}_woe"]
    return names


def independent_columns(rows: DataFrame, names: list[str]) -> list[str]:
    """``names`` without constant columns and those that repeat an earlier one on ``rows``."""
    vectors = VectorAssembler(inputCols=names, outputCol="vector").transform(rows.select(*names).fillna(0.0))
    alike = np.abs(Correlation.corr(vectors, "vector").first()[0].toArray())
    kept: list[int] = []
    for i in range(len(names)):
        if np.isfinite(alike[i]).sum() > 1 and not (alike[i, kept] > MAX_CORRELATION).any():
            kept.append(i)
    return [names[i] for i in kept]


def build_tutor_features(train: DataFrame, df: DataFrame) -> DataFrame:
    """``Id``, ``choose`` and the scaled features of every row of ``df``:

    - each number as ``ln(x + 1e-7)`` and as its smoothed log choice rate (``<c>_rate``);
    - each category as the log of its Beta-posterior mean and variance and of its
      information-value term (``<c>_mean``, ``<c>_var``, ``<c>_woe``);
    - columns that repeat another on the training rows removed, the rest standardised on them.
    """
    def encode(rows: DataFrame) -> DataFrame:
        out = rows
        for c in NUMERIC:
            out = enc.smoothed_rate_encode(train, out, c, "choose", f"{c}_rate")
        out = enc.beta_encode(train, out, CATEGORIES, "choose", ("mean", "var"))
        woe = enc.woe_table(train, CATEGORIES, "choose")
        for c in CATEGORIES:
            lk = woe.where(F.col("column_name") == c).select(F.col("level").alias("__lvl"), F.col("iv").alias("__iv"))
            out = (out.join(F.broadcast(lk), out[c].cast("string") == F.col("__lvl"), "left")
                   .withColumn(f"{c}_woe", F.coalesce("__iv", F.lit(0.0))).drop("__lvl", "__iv"))
        logged = [*NUMERIC, *[f"{c}_{m}" for c in CATEGORIES for m in ("mean", "var", "woe")]]
        out = out.withColumns({c: F.log(F.col(c).cast("double") + F.lit(LOG_EPS)) for c in logged})
        return out.select("Id", "choose", *feature_names())

    fitted = cut_lineage(encode(train))
    kept = independent_columns(fitted, feature_names())
    return enc.standardize(fitted, cut_lineage(encode(df)).select("Id", "choose", *kept), kept)


def tutor_choice(train: DataFrame, test: DataFrame) -> DataFrame:
    """``(Id, choose)`` for the rows of ``test``: the probability of being chosen from an
    unpenalised logistic model on the features fitted on ``train``."""
    fitted = build_tutor_features(train, train).fillna(0.0)
    cols = [c for c in fitted.columns if c not in ("Id", "choose")]
    model = models.train_logistic(fitted, cols, "choose")
    scored = models.score_classifier(model, build_tutor_features(train, test).fillna(0.0, subset=cols), cols)
    return scored.select("Id", F.col("probability").alias("choose"))
