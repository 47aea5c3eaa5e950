"""Landmark vectors and class scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_points(df: DataFrame, points: str, out: str = "features") -> DataFrame:
    """``array<struct<x,y,z>>`` to one ``x0, y0, z0, x1, ...`` vector of doubles."""
    return df.withColumn(out, F.flatten(F.transform(points, lambda p: F.array(
        p["x"].cast("double"), p["y"].cast("double"), p["z"].cast("double")))))


def argmax_label(df: DataFrame, scores: str, labels: Sequence[str]) -> DataFrame:
    """Index (0-based, ties to the lowest) and name of the best score; NULL scores, NULL
    elements or fewer scores than labels give NULLs."""
    s = F.col(scores)
    valid = s.isNotNull() & (F.size(s) >= len(labels)) & F.forall(F.slice(s, 1, len(labels)), lambda v: v.isNotNull())
    first = F.slice(s, 1, len(labels))
    idx = (F.array_position(first, F.array_max(first)) - 1).cast("int")
    names = F.array(*[F.lit(n) for n in labels])
    return df.withColumn("index", F.when(valid, idx)).withColumn(
        "label", F.when(valid, F.element_at(names, idx + 1)))
