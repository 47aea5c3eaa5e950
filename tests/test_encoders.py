"""Encodings of columns with few levels must not gather all rows of a level in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import encoders as enc


@pytest.mark.parametrize("encode", [
    lambda rows: enc.beta_encode(rows, rows, ["level"], "y"),
    lambda rows: enc.smoothed_rate_encode(rows, rows, "level", "y"),
], ids=["beta", "rate"])
def test_rows_of_a_level_stay_dealt_to_many_tasks(spark, encode):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        rows = spark.range(4000).selectExpr("id", "CAST(id % 2 AS int) AS level", "CAST(id % 3 = 0 AS int) AS y").repartition(8)
        sizes = [r["count"] for r in encode(rows).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 4000
    assert max(sizes) < 1000
