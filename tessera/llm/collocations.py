"""Phrases whose words stand together more often than by chance, mined length by length.

Set-oriented mining over occurrence relations. The relation of length ``k`` says which frequent
phrase of ``k`` words starts at which place; it is persisted in text order, one sorted list of places
per text. Each step merge-joins neighbouring places of the same piece into phrases one word longer,
counts them by group, and keeps the places of frequent ones (a semi-join), before the next length
is tried. Only frequent phrases can be parts of longer frequent ones, so nothing is lost.

The semi-join uses a filter of bounded size. What it lets through by mistake is counted in the next
step and falls below the limit there, so results are exact at any size of the vocabulary.

A phrase's score compares its count with what its two parts would give by chance, at the cut where
that is least. A phrase that always stands inside one longer phrase is left to the longer one.

Null text: empty. Null language: ``und``, the same as one so named. Repeated rows count each time. An
empty table gives an empty result. Phrases are told apart by 64-bit hashes until their words are
restored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import bloom
from tessera.llm.columns import stored
from tessera.llm.words import Words, hash_words, mix, pieces, split_words, strings_at
from tessera.sources.tables import read_table

BREAKS = b".,;:!?" + bytes(range(0x0A, 0x0E))
BETWEEN = BREAKS + b" \t"
NO_LANGUAGE = "und"
GAP = np.uint64(0)
TOGETHER = 1 << 20


class Limits(NamedTuple):
    """Phrases of 2 to ``words`` words found at least ``count`` times; the ``top`` ones of each language."""

    words: int = 5
    count: int = 100
    top: int = 2000


def _words(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, pa.Array]]:
    """``(words, ids, languages)`` of the batch's texts, ``lang`` and ``text``. An id stands for a word in a language."""
    names = batch.column(0).fill_null(NO_LANGUAGE).dictionary_encode()
    seeds = mix(hash_words(names.dictionary.to_pylist()) + np.uint64(1))[names.indices.to_numpy()] if len(batch) else GAP
    for lo, hi, data, bounds in pieces(batch.column(1)):
        words = split_words(data, bounds, BETWEEN)
        yield words, mix(words.hash ^ seeds[lo:hi][words.text]) | np.uint64(1), names[lo:hi]


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, id, n`` of every word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for words, ids, names in _words(batch):
                found, at, n = np.unique(ids, return_index=True, return_counts=True)
                parts.append(pa.table({
                    "lang": names.take(pa.array(words.text[at])).cast(pa.string()), "word": strings_at(words.data, words.start[at], words.end[at]),
                    "id": found.view(np.int64), "n": n}))
            if parts:  # one row for a word of many parts
                rows = pa.concat_tables(parts)
                _, at, same = np.unique(rows["id"].to_numpy(), return_index=True, return_inverse=True)
                n = np.bincount(same, rows["n"].to_numpy()).astype(np.int64)
                yield from rows.take(pa.array(at)).set_column(3, "n", pa.array(n)).combine_chunks().to_batches()
    rows = docs.select("lang", "text").mapInArrow(count, "lang string, word string, id long, n long")
    return stored(rows.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))


def _lists(ids: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """One list of ids per row. Gaps follow each other once at most."""
    keep = ids != GAP
    keep[1:] |= (ids[:-1] != GAP) & (row[1:] == row[:-1])
    offsets = np.searchsorted(row[keep], np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[keep].view(np.int64)))


def word_places(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """The relation of length 1: per text the ids of frequent words in order, with gaps where a piece
    ends or other words stand."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_break = np.zeros(256, bool)
        is_break[list(BREAKS)] = True
        for batch in batches:
            for words, ids, _ in _words(batch):
                ids = np.where(bloom.may_hold(frequent.value, ids), ids, GAP)
                piece = np.cumsum(is_break[words.data])[words.start] if len(ids) else ids
                ends = np.flatnonzero((piece[1:] != piece[:-1]) & (words.text[1:] == words.text[:-1])) + 1
                lists = _lists(np.insert(ids, ends, GAP), np.insert(words.text, ends, words.text[ends]), len(words.bounds) - 1)
                yield pa.RecordBatch.from_arrays([lists], ["ids"])
    return docs.select("lang", "text").mapInArrow(place, "ids array<long>").filter(F.size("ids") > 1).select(
        F.monotonically_increasing_id().alias("row"), "ids")


class Joined(NamedTuple):
    """Neighbouring places of some texts, merge-joined. At each place: its phrase's id in ``ids``, the text's
    number in ``text``, and in ``longer`` the id of the phrase one word longer that starts there, or a gap."""

    ids: np.ndarray
    longer: np.ndarray
    text: np.ndarray
    row: pa.Array

    def rows(self, at: np.ndarray) -> np.ndarray:
        return self.row.to_numpy()[self.text[at]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``TOGETHER`` places, a longer text alone."""
    for batch in batches:
        ends = batch.column(1).offsets.to_numpy()
        first = 0
        while first < len(batch):
            last = max(int(np.searchsorted(ends, ends[first] + TOGETHER, "right")) - 1, first + 1)
            yield batch.slice(first, last - first)
            first = last


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[Joined]:
    for batch in _slices(batches):
        lists = batch.column(1)
        ids = lists.flatten().to_numpy().view(np.uint64)
        text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        longer = np.zeros_like(ids)
        both = np.flatnonzero((ids[:-1] != GAP) & (ids[1:] != GAP) & (text[1:] == text[:-1]))
        longer[both] = mix(ids[both] * np.uint64(0x9E3779B97F4A7C15) + ids[both + 1]) | np.uint64(1)
        yield Joined(ids, longer, text, batch.column(0))


def count_longer(places: DataFrame) -> DataFrame:
    """``id, n, row`` of every phrase one word longer than those of ``places``; ``row`` is the first to hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for j in _joined(batches):
            at = np.flatnonzero(j.longer != GAP)
            found, first, n = np.unique(j.longer[at], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"id": found.view(np.int64), "n": n, "row": j.rows(at[first])})
    return places.mapInArrow(count, "id long, n long, row long").groupBy("id").agg(F.sum("n").alias("n"), F.min("row").alias("row"))


def longer_places(places: DataFrame, frequent: Broadcast) -> DataFrame:
    """The relation of the next length: ``places`` of its frequent phrases."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for j in _joined(batches):
            ids = np.where(bloom.may_hold(frequent.value, j.longer), j.longer, GAP)
            yield pa.RecordBatch.from_arrays([j.row, _lists(ids, j.text, len(j.row))], ["row", "ids"])
    return places.mapInArrow(keep, "row long, ids array<long>").filter(F.size("ids") > 1)


def _told_by(ids: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(ids ^ mix(row.view(np.uint64) + np.uint64(1)))


def parts(places: DataFrame, counts: DataFrame) -> DataFrame:
    """``id, head, tail``: the phrases of ``counts`` (id, row), without their last and first word. Each is
    told by its own row alone, however many rows hold it."""
    @F.arrow_udf("long")
    def key(ids: pa.Array, row: pa.Array) -> pa.Array:
        return pa.array(_told_by(ids.to_numpy().view(np.uint64), row.to_numpy()).view(np.int64))
    tellers = _filter(counts.select(key("id", "row").alias("id")))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for j in _joined(batches):
            at = np.flatnonzero(j.longer != GAP)
            at = at[bloom.may_hold(tellers.value, _told_by(j.longer[at], j.rows(at)))]
            at = at[np.unique(j.longer[at], return_index=True)[1]]
            yield pa.RecordBatch.from_pydict({"id": j.longer[at].view(np.int64), "head": j.ids[at].view(np.int64), "tail": j.ids[at + 1].view(np.int64)})
    return places.mapInArrow(tell, "id long, head long, tail long").dropDuplicates(["id"])


def _filter(phrases: DataFrame) -> Broadcast:
    keys = phrases.select(F.col("id").alias("key"))
    return phrases.sparkSession.sparkContext.broadcast(bloom.build(keys, bloom.filter_words(phrases.count())))


def frequent_phrases(docs: DataFrame, words: DataFrame, limits: Limits) -> DataFrame:
    """``lang, phrase, n_words, id, head, tail, n, lefts, rights``: phrases of 1 to ``limits.words`` words, ``head``
    and ``tail`` the ids of those one word shorter that begin and end them. ``lefts`` and ``rights`` are the counts
    of the two parts at every cut; a phrase takes all but one of each from its head and tail."""
    none = F.array().cast("array<long>")
    level = stored(words.filter(F.col("n") >= limits.count).select(
        "lang", F.col("word").alias("phrase"), F.lit(1).alias("n_words"), "id", F.lit(None).cast("long").alias("head"),
        F.lit(None).cast("long").alias("tail"), "n", none.alias("lefts"), none.alias("rights")))
    phrases, places = level, stored(word_places(docs, _filter(level)))
    for n_words in range(2, limits.words + 1):
        counts = stored(count_longer(places).filter(F.col("n") >= limits.count))
        heads = level.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("start"), F.array_append("lefts", F.col("n")).alias("lefts"))
        tails = level.select(F.col("id").alias("tail"), F.substring_index("phrase", " ", -1).alias("last"), F.array_prepend("rights", F.col("n")).alias("rights"))
        level = stored(parts(places, counts).join(counts, "id").join(heads, "head").join(tails, "tail").select(
            "lang", F.concat_ws(" ", "start", "last").alias("phrase"), F.lit(n_words).alias("n_words"), "id", "head", "tail", "n", "lefts", "rights"))
        phrases = phrases.union(level)
        if n_words < limits.words:
            places = stored(longer_places(places, _filter(counts)))
    return phrases


def with_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` with the counts of their parts, ``lefts`` and ``rights``, looked up among them."""
    part = lambda name: phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    words = F.split("phrase", " ")
    cuts = phrases.filter("n_words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"l_part": F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "),
                             "r_part": F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ")})
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
    in_order = F.array_sort(F.collect_list(F.struct("cut", "l", "r")))
    return cuts.groupBy(*phrases.columns).agg(in_order["l"].alias("lefts"), in_order["r"].alias("rights"))


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, id, a, l, r, n, score`` of phrases of two or more words at their lowest cut.

    Products of four counts are taken as decimals of up to 36 digits."""
    if "lefts" not in phrases.columns:
        phrases = with_parts(phrases)
    exact = lambda value: f"cast({value} AS decimal(18,0))"
    cuts = phrases.filter("n_words > 1").withColumnRenamed("n", "a").join(F.broadcast(totals), "lang")
    cuts = cuts.withColumn("above", F.expr(f"{exact('a')} * 1000 * {exact('n')}"))
    lowest = F.expr(f"""array_min(transform(lefts, (l, i) -> named_struct(
        'score', above div ({exact('l')} * {exact('rights[i]')}), 'cut', i, 'l', l, 'r', rights[i])))""")
    # Unpacked by inline, which computes the cuts once; as a column they would be computed again for every field.
    return cuts.select("lang", "phrase", "id", "a", "n", F.inline(F.array(lowest))).select("lang", "phrase", "id", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases.

    The best are first chosen among parts of a language, then among those, so no task sorts all of a
    language's phrases."""
    words = count_words(docs)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = frequent_phrases(docs, words, limits)
    inside = phrases.filter("n_words > 2").select(F.explode(F.array("head", "tail")).alias("id"), F.col("n").alias("a")).distinct()
    own = scored(phrases, totals).join(inside, ["id", "a"], "left_anti").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")
    first = own.withColumn("rank", rank("lang", "part")).filter(F.col("rank") <= limits.top)
    return first.withColumn("rank", rank("lang")).filter(F.col("rank") <= limits.top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations(read_table(spark, folder, "documents"))
