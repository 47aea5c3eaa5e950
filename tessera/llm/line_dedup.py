"""Lines that many documents share, found with levelled sorted runs of line keys.

A line's key is its text without blanks at both ends and with A-Z in lower case. How many documents
hold a key is kept in runs: tables sorted by key and cut into the same buckets, so that two of them
merge bucket by bucket without a shuffle. Every batch of documents adds a run, and a full level of
runs is merged into one run of the next. A key that has reached the limit is settled: it leaves the
counts, and later batches drop it by a merge anti-join before they add their own run, so a very common
line is counted no further.

Every row is a document, repeated rows too. Null or empty text: one empty line, which is never
dropped. A line that a document repeats counts once. An empty table gives an empty result. Keys are
told apart by 64-bit hashes.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import let, stored, whole_text
from tessera.sources.tables import read_table

BLANK_CHARACTERS = " \t\n\x0b\x0c\r"
MIN_DOCUMENTS = 10
FAN_OUT = 4
BATCHES = 8
BROADCAST_LINES = 1_000_000


class LineRuns:
    """Number of documents per line key over all batches added so far."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS):
        self._spark = spark
        self._min = min_documents
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[DataFrame]] = []
        self._settled: list[list[DataFrame]] = []
        self._names: dict[int, str] = {}

    def _run(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        rows.repartition(self._buckets, "line").write.bucketBy(self._buckets, "line").sortBy("line").saveAsTable(name)
        run = self._spark.table(name)
        self._names[id(run)] = name
        return run

    def _drop(self, runs: list[DataFrame]) -> None:
        for run in runs:
            self._spark.sql(f"DROP TABLE {self._names.pop(id(run))}")

    def _push(self, levels: list[list[DataFrame]], run: DataFrame, merge: Callable[[list[DataFrame]], DataFrame]) -> None:
        """Adds a run to the lowest level; a full level becomes one run of the next."""
        level = 0
        while True:
            if level == len(levels):
                levels.append([])
            levels[level].append(run)
            if len(levels[level]) < FAN_OUT:
                return
            full, levels[level] = levels[level], []
            run = merge(full)
            self._drop(full)
            level += 1

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        def pair(a: DataFrame, b: DataFrame) -> DataFrame:
            b = b.withColumnRenamed("documents", "more")
            both = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            return a.join(b, "line", "full_outer").select("line", both.cast("long").alias("documents"))
        return reduce(pair, runs)

    def _settle(self, counts: DataFrame) -> DataFrame:
        """A run of what ``counts`` leaves open; keys at the limit go to the settled runs."""
        run = self._run(counts)
        common = run.filter(F.col("documents") >= self._min).select("line")
        if common.isEmpty():
            return run
        self._push(self._settled, self._run(common), lambda runs: self._run(reduce(DataFrame.union, runs).distinct()))
        rest = self._run(run.filter(F.col("documents") < self._min))
        self._drop([run])
        return rest

    def add(self, counts: DataFrame) -> None:
        """Adds a batch: ``line, documents``, one row per key."""
        for run in sum(self._settled, []):
            counts = counts.join(run, "line", "left_anti")
        self._push(self._levels, self._settle(counts), lambda runs: self._settle(self._merged(runs)))

    def common(self) -> DataFrame:
        """``line``: the keys that at least ``min_documents`` documents hold, each once."""
        found = [self._spark.createDataFrame([], "line long"), *sum(self._settled, [])]
        open_runs = sum(self._levels, [])
        if open_runs:
            found.append(self._merged(open_runs).filter(F.col("documents") >= self._min).select("line"))
        return reduce(DataFrame.union, found).distinct()

    def close(self) -> None:
        """Drops the tables of all runs; what was read from them must be stored by then."""
        self._drop([*sum(self._levels, []), *sum(self._settled, [])])
        self._levels, self._settled = [], []


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """Hash of the line as it is compared; null for a blank line."""
    bare = F.translate(F.btrim(line, F.lit(BLANK_CHARACTERS)), string.ascii_uppercase, string.ascii_lowercase)
    return let(bare, lambda x: F.when(x != "", F.xxhash64(x)))


def _keyed_lines(text: Column) -> Column:
    """``array<struct<line, at, first>>``: key and place of each line that isn't blank; ``first`` marks
    a key's first place in the text."""
    keys = F.transform(text_lines(text), lambda line, i: F.struct(line_key(line).alias("line"), i.alias("at")))
    in_order = F.sort_array(F.filter(keys, lambda x: x["line"].isNotNull()))
    return let(in_order, lambda s: F.transform(s, lambda x, i: F.struct(
        x["line"].alias("line"), x["at"].alias("at"),
        F.coalesce(F.get(s, i - 1)["line"] != x["line"], F.lit(True)).alias("first"))))


def _document_key(doc_id: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col("text"), F.char_length("text"))


def _lines_without(text: Column, places: Column) -> Column:
    """The text without the lines at ``places`` (ascending, from 0), put together from the stretches
    between them."""
    def joined(lines: Column) -> Column:
        after = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + 1))
        until = F.concat(places, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(after, until, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")
    return let(text_lines(text), joined)


def shared_lines(docs: DataFrame, doc_id: str = "doc_id", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``document, places``: where each document holds lines that ``min_documents`` documents share.

    Lines are hashed once and stored by batch, a batch being some of the table's files, as they
    would arrive one after another."""
    batch = F.pmod(F.xxhash64(F.input_file_name()), F.lit(BATCHES))
    keyed = stored(docs.select(batch.alias("batch"), _document_key(doc_id).alias("document"), F.inline(_keyed_lines(whole_text()))))
    runs = LineRuns(docs.sparkSession, min_documents)
    for row in keyed.select("batch").distinct().orderBy("batch").collect():
        mine = keyed.filter((F.col("batch") == row["batch"]) & F.col("first"))
        runs.add(mine.groupBy("line").agg(F.count(F.lit(1)).alias("documents")))
    common = stored(runs.common())
    runs.close()
    return stored(keyed.join(common, "line").groupBy("document").agg(F.sort_array(F.collect_set("at")).alias("places")))


def _kept(docs: DataFrame, doc_id: str, min_documents: int) -> DataFrame:
    """``row, places, text``: the document as it came, its dropped places (or null) and what stays."""
    places = shared_lines(docs, doc_id, min_documents)
    few = (places.agg(F.sum(F.size("places"))).first()[0] or 0) <= BROADCAST_LINES
    rows = docs.select(F.struct("*").alias("row"), whole_text().alias("text"), _document_key(doc_id).alias("document"))
    joined = rows.join(F.broadcast(places) if few else places, "document", "left")
    return joined.select("row", "places", F.when(F.col("places").isNull(), F.col("text")).otherwise(
        _lines_without(F.col("text"), F.col("places"))).alias("kept"), "text")


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with their texts, less every line that at least ``min_documents`` documents hold."""
    kept = _kept(docs, doc_id, min_documents)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept")).alias("text")
    return kept.select(*[text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its lines, how many of them ten or more documents share, and a digest of
    the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _kept(docs, "doc_id", MIN_DOCUMENTS).select(
        "row.doc_id", F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"), F.sha2("kept", 256).alias("kept_sha256"))
