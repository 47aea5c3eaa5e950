"""Hand-gesture classes from 63-value landmark vectors (21 points x, y, z).

Labelled vectors are stored one folder per class and read back, split by the seeded key
rule, and a multilayer perceptron (63-256-512-3, sigmoid hidden layers) is trained on the
training part; held-out vectors get the class with the highest score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import models
from tessera.operators.splits import random_split
from tessera.operators.vectors import argmax_label
from tessera.sources import files

# Class names by class index.
LABELS = ("Victory", "Ok", "WTF")
WIDTH = 63
LAYERS = (WIDTH, 256, 512, len(LABELS))


def _well_formed(col: str) -> F.Column:
    return (F.col(col).isNotNull() & (F.size(col) == WIDTH)
            & F.forall(col, lambda v: v.isNotNull() & ~F.isnan(v)))


def gesture_classifier(vectors: DataFrame, store: str, fraction: float = 0.75, seed: int = 42) -> DataFrame:
    """``(vec_id, predicted, predicted_index)`` for every held-out vector of ``vectors``
    (``vec_id``, ``features`` array of doubles, ``label`` class index), going through a
    per-class vector store at ``store``. Malformed vectors neither train nor get a class."""
    files.write_vectors(vectors, store, "label")
    stored = files.read_vectors(vectors.sparkSession, store, "label")
    split = random_split(stored.select("vec_id"), "vec_id", fraction, seed)
    data = stored.join(split, "vec_id")
    train = data.where((F.col("split") == "train") & _well_formed("features") & F.col("label").isNotNull())
    held = data.where(F.col("split") == "test")
    model = models.train_vector_classifier(train, "features", "label", LAYERS)
    # Every held-out row reaches the model with a vector of the right width (malformed ones
    # as zeros), so no filter reordering can hand it a bad vector; their class is then NULL.
    safe = held.select("vec_id", _well_formed("features").alias("__ok"),
                       F.when(_well_formed("features"), F.col("features"))
                       .otherwise(F.array_repeat(F.lit(0.0), WIDTH)).alias("features"))
    scored = models.class_scores(model, safe, "features", "scores")
    picked = argmax_label(scored, "scores", LABELS)
    return picked.select("vec_id", F.when(F.col("__ok"), F.col("label")).alias("predicted"),
                         F.when(F.col("__ok"), F.col("index")).alias("predicted_index"))
