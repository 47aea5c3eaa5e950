"""Models on small inputs built here, with a planted signal: the learners must recover it,
and nothing fitted may depend on the rows being predicted."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import gestures, tutors


def _planted_vectors(spark, n: int = 600):
    """Made-up landmark vectors: class c shifts the first 21 values by 2c, plus noise."""
    rows = []
    for i in range(n):
        c = i % 3
        noise = [math.sin(i * 12.9898 + j * 78.233) * 0.5 for j in range(gestures.WIDTH)]
        rows.append((i, [noise[j] + (2.0 * c if j < 21 else 0.0) for j in range(gestures.WIDTH)], c))
    # Odd rows: a short vector and a NULL vector among the held-out candidates.
    rows.append((n, [1.0, 2.0], 0))
    rows.append((n + 1, None, 1))
    return spark.createDataFrame(rows, "vec_id long, features array<double>, label int")


def test_gesture_classifier_recovers_planted_classes(spark, tmp_path):
    vectors = _planted_vectors(spark)
    out = gestures.gesture_classifier(vectors, str(tmp_path / "store"))
    truth = vectors.select("vec_id", F.col("label").alias("truth"))
    j = out.join(truth, "vec_id")
    valid = j.where(F.col("predicted_index").isNotNull())
    accuracy = valid.where(F.col("predicted_index") == F.col("truth")).count() / valid.count()
    majority = valid.groupBy("truth").count().agg(F.max("count")).first()[0] / valid.count()
    assert accuracy > majority + 0.3
    assert j.where(F.col("predicted").isNotNull()).where(
        F.col("predicted") != F.element_at(F.array(*[F.lit(x) for x in gestures.LABELS]),
                                           F.col("predicted_index") + 1)).count() == 0
    assert out.count() == out.select("vec_id").distinct().count()


def _made_up_tutors(spark, n: int = 400):
    """Made-up tutor profiles: choice is likelier for cheap lessons and qualification 3;
    every thirteenth label is flipped, and every fifth tutor is to be predicted."""
    rows = []
    for i in range(n):
        price = 1000.0 + ((i // 5) % 20) * 100
        qual = (i // 3) % 4
        chosen = int(price < 1800 or qual == 3) ^ int(i % 13 == 0)
        rows.append((i, 30.0 + i % 30, float(i % 10), price, 50.0 + i % 40, qual, i % 2, (i // 2) % 2,
                     (i // 3) % 2, (i // 5) % 2, (i // 7) % 2, (i // 11) % 2, chosen if i % 5 else None))
    return spark.createDataFrame(rows, "Id long, age double, years_of_experience double, lesson_price double, "
                                       "mean_exam_points double, qualification int, physics int, chemistry int, "
                                       "biology int, english int, geography int, history int, choose int")


def test_tutor_features_are_fitted_on_training_rows_only(spark):
    rows = _made_up_tutors(spark)
    train = rows.where(F.col("choose").isNotNull())
    feats = tutors.build_tutor_features(train, rows)
    kept = [c for c in feats.columns if c not in ("Id", "choose")]
    assert feats.columns[:2] == ["Id", "choose"] and kept and set(kept) <= set(tutors.feature_names())
    alike = train.selectExpr("Id", "1.0 AS constant", "age", "2 * age + 1 AS twice", "lesson_price")
    assert tutors.independent_columns(alike, ["constant", "age", "twice", "lesson_price"]) == ["age", "lesson_price"]
    # Relabelling the rows to predict must not move any feature.
    shifted = rows.withColumn("mean_exam_points", F.when(F.col("choose").isNull(), F.lit(99.0))
                              .otherwise(F.col("mean_exam_points")))
    a = tutors.build_tutor_features(train, rows).where(F.col("choose").isNotNull()).orderBy("Id").collect()
    b = tutors.build_tutor_features(train, shifted).where(F.col("choose").isNotNull()).orderBy("Id").collect()
    assert a == b
    means = tutors.build_tutor_features(train, train).agg(*[F.avg(c) for c in kept]).first()
    assert all(abs(m) < 1e-6 for m in means)
