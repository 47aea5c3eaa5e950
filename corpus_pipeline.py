"""From raw documents to a training mix: five stages, each over all that the one before kept.

Every stage takes ``(spark, docs, folder)`` and returns documents with the columns they came
with; the folder holds the tables that a stage compares with, such as the benchmark.
``run`` writes each stage's result below the shared checkpoint folder and reads it back, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, host_quality, mixing, personal_data, set_join
from tessera.llm.columns import stored
from tessera.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that break the quality rules."""
    return host_quality.keep_good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return set_join.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold a benchmark question."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data in them replaced by its kind."""
    return personal_data.redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources brought to their target weights; a document may be taken more than once."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("source mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
