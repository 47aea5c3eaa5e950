"""Spelling variants: words one edit apart, each led to its most frequent neighbour.

The vocabulary is probed, not compared pair by pair. For every word all replacements of one letter and
all deletions are hashed (an insertion is the other word's deletion) and looked up in blocked Bloom
filters, one for each word length, that hold the vocabulary. The few that pass go to an exact join with
the vocabulary, which removes false positives. Filters are broadcast: lengths are taken in groups whose
filters fit a fixed size together, and a single length with more words gets a fuller filter, which only
sends more candidates to the join.

Words are runs of Latin letters up to U+00FF with A-Z in lower case, so a letter is one byte here.

``noise`` stands for misspellings in texts that have few: it leaves one letter out of about one in
``noise`` different words of a document, chosen by a checksum of document id and word.

Null text: no words. Null id: the checksum covers an empty one. Repeated rows count each time. An empty
table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bloom
from tessera.llm.columns import stored
from tessera.llm.words import LOWER, mix, pieces, prefix_hashes, slice_hashes, strings_at
from tessera.sources.tables import read_table

LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint8)
LEAD = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8; the second is the letter less 0x40
LONGEST_SHARD = 64
CHUNK_LETTERS = 1 << 15
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
VALUES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)


class Variants(NamedTuple):
    """Words of ``letters`` or more found ``count`` times or more; a form has ``ratio`` times its variant's count."""

    letters: int = 5
    count: int = 3
    ratio: int = 2
    noise: int = 97


def letters_of(data: np.ndarray) -> np.ndarray:
    """UTF-8 text of letters up to U+00FF, one byte a letter."""
    second = np.zeros(len(data), bool)
    second[1:] = data[:-1] == LEAD
    return np.where(second, data + np.uint8(0x40), data)[data != LEAD]


def letter_runs(data: np.ndarray, bounds: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, length)`` of the runs of at least ``letters`` letters in lower-cased ``data``;
    ``length`` counts letters."""
    lead = data == LEAD
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ((data >= 0x61) & (data <= 0x7A)) | lead
    inside[2:-1] |= lead[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    leads = np.concatenate([[0], np.cumsum(lead)])
    length = end - start - (leads[end] - leads[start])
    long = length >= letters
    return start[long], end[long], length[long]


@cache
def _checksum_steps() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, begun: np.ndarray, together: int = 64) -> np.ndarray:
    """``zlib.crc32(data[start:end], begun)`` of every slice. Slices of up to ``together`` bytes are
    taken side by side, one byte further at a time."""
    size = end - start
    order = np.argsort(-size, kind="stable")
    order = order[np.searchsorted(-size[order], -together):]
    at, left, state = start[order], -size[order], ~begun[order]
    for i in range(-int(left.min(initial=0))):
        n = np.searchsorted(left, -i)
        state[:n] = _checksum_steps()[(state[:n] ^ data[at[:n] + i]) & np.uint32(0xFF)] ^ (state[:n] >> np.uint32(8))
    out = np.empty(len(size), np.uint32)
    out[order] = ~state
    for i in np.flatnonzero(size > together):
        out[i] = zlib.crc32(data[start[i]:end[i]], int(begun[i]))
    return out


def vocabulary(docs: DataFrame, rules: Variants) -> DataFrame:
    """``word, n`` of all words that the rules admit."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in pieces(batch.column(1)):
                data = LOWER[data]
                start, end, length = letter_runs(data, bounds, rules.letters)
                text = np.searchsorted(bounds, start, "right") - 1
                begun = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch.column(0)[lo:hi].to_pylist()], np.uint32)
                sums = checksums(data, start, end, begun[text])
                noisy = sums % np.uint32(rules.noise) == 0
                changed = []
                for i in np.flatnonzero(noisy & (length > rules.letters)):
                    word, gone = data[start[i]:end[i]].tobytes().decode(), int(sums[i]) % int(length[i])
                    changed.append(word[:gone] + word[gone + 1:])
                start, end = start[~noisy], end[~noisy]
                _, at, n = np.unique(slice_hashes(prefix_hashes(data), start, end), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": strings_at(data, start[at], end[at]), "n": n})
                yield pa.RecordBatch.from_pydict({"word": pa.array(changed, pa.string()), "n": np.ones(len(changed), np.int64)})
    rows = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= rules.count)


class Spelled(NamedTuple):
    """Letters of some words one after another: each letter's ``place`` in its word and its ``word``'s
    number; ``size`` and ``total`` (the sum that makes the hash) of every word."""

    letters: np.ndarray
    place: np.ndarray
    word: np.ndarray
    size: np.ndarray
    terms: np.ndarray
    total: np.ndarray
    steps: np.ndarray


def spelled(words: pa.Array) -> Spelled:
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    leads = np.concatenate([[0], np.cumsum(data == LEAD)])
    first = offsets - offsets[0] - leads[offsets - offsets[0]]
    size, letters = np.diff(first), letters_of(data)
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(letters)) - first[word]
    steps = np.full(int(size.max()) + 1, STEP)
    steps[0] = 1
    steps = np.cumprod(steps, dtype=np.uint64)
    terms = VALUES[letters] * steps[place]
    return Spelled(letters, place, word, size, terms, np.add.reduceat(terms, first[:-1]), steps)


def _finished(total: np.ndarray, size: np.ndarray) -> np.ndarray:
    return mix(total + size.astype(np.uint64))


def edits(s: Spelled) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(hash, word, size)`` of every word with one letter less, and with one letter replaced by a
    later one of the alphabet: each two words one edit apart meet exactly once."""
    before = np.cumsum(s.terms, dtype=np.uint64) - s.terms
    before -= before[np.searchsorted(s.word, np.arange(len(s.size)))][s.word]
    once = np.ones(len(s.letters), bool)  # of a letter that repeats, the last one is left out
    once[:-1] = (s.letters[1:] != s.letters[:-1]) | (s.word[1:] != s.word[:-1])
    less = before + (s.total[s.word] - before - s.terms) * STEP_BACK
    yield _finished(less, s.size[s.word] - 1)[once], s.word[once], s.size[s.word][once] - 1
    for letter in LETTERS:
        at = np.flatnonzero(s.letters < letter)
        word = s.word[at]
        total = s.total[word] + (VALUES[letter] - VALUES[s.letters[at]]) * s.steps[s.place[at]]
        yield _finished(total, s.size[word]), word, s.size[word]


def _chunks(words: pa.Array) -> Iterator[pa.Array]:
    """The words in slices of about ``CHUNK_LETTERS`` letters, a longer word alone."""
    ends = np.cumsum(pc.binary_length(words).to_numpy())
    first = 0
    while first < len(words):
        done = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, done + CHUNK_LETTERS, "right")), first + 1)
        yield words[first:last]
        first = last


class Shards(NamedTuple):
    """Filters of some word lengths in one array: where each length's own begins and its size (0: none)."""

    bits: np.ndarray
    first: np.ndarray
    words: np.ndarray


def shards(known: DataFrame) -> Iterator[Shards]:
    """Filters of the vocabulary (``key, shard``), as many lengths at a time as fit."""
    counts = {r["shard"]: r["n"] for r in known.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    groups: list[dict[int, int]] = [{}]
    for shard, n in sorted(counts.items()):
        size = bloom.filter_words(n)
        if sum(groups[-1].values()) + size > bloom.MAX_WORDS:
            groups.append({})
        groups[-1][shard] = size
    for group in filter(None, groups):
        first, words = np.zeros(LONGEST_SHARD + 1, np.int64), np.zeros(LONGEST_SHARD + 1, np.int64)
        parts = []
        for shard, size in group.items():
            first[shard], words[shard] = sum(map(len, parts)), size
            parts.append(bloom.build(known.filter(F.col("shard") == shard).select("key"), size))
        yield Shards(np.concatenate(parts), first, words)


def near_pairs(known: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: each two words of ``known`` (word, n, key, shard) one edit apart, once."""
    spark = known.sparkSession

    def probe(filters: Broadcast) -> DataFrame:
        def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: Shards = filters.value
            for batch in batches:
                for words in _chunks(batch.column(0)):
                    for key, word, size in edits(spelled(words)):
                        shard = np.minimum(size, LONGEST_SHARD)
                        at = np.flatnonzero(held.words[shard] > 0)
                        at = at[bloom.may_hold(held.bits, key[at], held.first[shard[at]], held.words[shard[at]])]
                        yield pa.RecordBatch.from_pydict({"a": words.take(pa.array(word[at])), "key": key[at].view(np.int64)})
        return known.select("word").mapInArrow(passed, "a string, key long")
    found = reduce(DataFrame.union, [stored(probe(spark.sparkContext.broadcast(s))) for s in shards(known)])
    other = known.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"))
    own = known.select(F.col("word").alias("a"), F.col("n").alias("n_a"))
    return found.join(other, "key").filter(F.levenshtein("a", "b", 1) == 1).join(own, "a").select("a", "n_a", "b", "n_b")


def _keyed(words: DataFrame) -> DataFrame:
    """``words`` (word, n) with the hash and the filter of each."""
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                s = spelled(batch.column(0))
                yield pa.RecordBatch.from_pydict({"word": batch.column(0), "n": batch.column(1), "key": _finished(s.total, s.size).view(np.int64),
                                                  "shard": np.minimum(s.size, LONGEST_SHARD)})
    return words.select("word", "n").mapInArrow(key, "word string, n long, key long, shard long")


def followed(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that each word's forms (word, form) lead to. Each round doubles the
    way gone."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.select("word", "root").join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.filter("next is not null").isEmpty():
            return roots.select("word", "root")


def spelling_variants(docs: DataFrame, rules: Variants = Variants()) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word. ``form`` is its most frequent near word, if
    clearly more frequent; ``root`` is where forms lead in the end."""
    known = stored(_keyed(vocabulary(docs, rules)))
    if known.isEmpty():
        return known.select("word", F.col("word").alias("form"), F.col("word").alias("root"), "n", F.col("n").alias("n_near"), F.col("n").alias("form_n"))
    pairs = near_pairs(known)
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("other_n")))
    near = pairs.select(F.inline(sides)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    chosen = F.coalesce(-F.col("best.less") >= rules.ratio * F.col("n"), F.lit(False))
    judged = stored(known.select("word", "n").join(near, "word", "left").select(
        "word", F.when(chosen, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, -F.col("best.less")).alias("form_n")))
    roots = followed(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of the documents, some misspelt on purpose."""
    return spelling_variants(read_table(spark, folder, "documents"))
