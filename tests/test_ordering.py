"""Numbering of rows in a sort order, spread over tasks by size."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import ordering


def test_short_tables_are_not_dealt_to_hundreds_of_tasks(spark, monkeypatch):
    stored, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(ordering, "cut_lineage", lambda df, cut=ordering.cut_lineage: stored.append(cut(df)) or stored[-1])
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = ordering.number_within(spark.range(1000).withColumn("k", F.col("id") % 3), ["k"], [F.desc("id")]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert stored[0].select("__pid").distinct().count() <= spark.sparkContext.defaultParallelism
    assert all(r["position"] == (999 - r["id"]) // 3 + 1 for r in rows)
