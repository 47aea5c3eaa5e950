"""Removes every byte that lies in a string of ``LENGTH`` bytes which occurs more than once.

Texts are parsed into phrases where a rolling hash of ``GRAM`` bytes is least among its
neighbours, so equal passages are parsed alike wherever they stand. Each string of ``LENGTH``
bytes belongs to one such trigger, which lies in its first part, and so holds all ``SHARED``
bytes after it. Four questions follow, each asked only where the one before leaves it open:

1. Which triggers are followed by ``SHARED`` bytes that occur again? Most of a corpus ends here.
2. Which phrases, taken with all strings that belong to their trigger, occur again as a whole?
   They are removed as they stand, and one of each stays in the dictionary of distinct phrases.
3. Which bytes that ``NEAR`` neighbouring strings of the dictionary have in common occur again? The
   others can't be part of a repeated string.
4. Which of these strings occur again in another phrase? They are put in the order of the hash of
   their ``LENGTH`` bytes, where equal ones are neighbours.

All four look for equal keys (``occurring_again``). Equal keys within a task are combined before
they are shuffled, so a passage that stands in a third of all documents sends a few rows to the
task of its key, not one for each document.

Strings never cross documents; null texts are empty; rows that repeat an id and text repeat
each other. Strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import stored, whole_text
from tessera.llm.words import mix, pieces, prefix_hashes, slice_hashes
from tessera.sources.tables import read_table

LENGTH = 200
GRAM = 16
SHARED = 100
REACH = LENGTH - SHARED - GRAM + 1  # a string's trigger is among its first REACH places
HELD_KEYS = 1 << 20

NEAR = 8

# Key, text (its ref) and place of some strings.
Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def packed(start: np.ndarray, more: np.ndarray, lead: np.ndarray | int = 0) -> np.ndarray:
    """The place of the string at ``start`` and ``more`` after it, whose trigger is ``lead`` bytes on."""
    return (start << 32) | (lead << 16) | more


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 32, place & 0xFFFF, (place >> 16) & 0xFFFF


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - width + size], values[width - size:]) if size < width else values


def triggers(sums: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(grams, least, places)`` of one text: hash at every place, the least hash among the first
    places of every string, and the places that are such a least one."""
    at = np.arange(start, end - GRAM + 1)
    grams = slice_hashes(sums, at, at + GRAM)
    least = _sliding(grams, REACH, np.minimum)[:end - start - LENGTH + 1]
    padded = np.concatenate([np.zeros(REACH - 1, np.uint64), least, np.zeros(REACH - 1, np.uint64)])
    return grams, least, np.flatnonzero(_sliding(padded, REACH, np.maximum) == grams[:len(least) + REACH - 1])


def _combined(found: Iterator[Keys]) -> Iterator[pa.RecordBatch]:
    """Rows to shuffle: one for each distinct key, which goes to the task of that key, and those that
    share a key here already, which go anywhere. ``seen``: 0 for the latter, else 1, or 2 for several."""
    def told(held: list[Keys]) -> pa.RecordBatch:
        key, ref, place = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.argsort(key)
        key, ref, place = key[order], ref[order], place[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        several = ~(new & np.append(new[1:], True))
        spread = mix(ref[several].astype(np.uint64) ^ place[several].astype(np.uint64))
        return pa.RecordBatch.from_pydict({
            "to": np.concatenate([key[new], spread]).astype(np.int64), "ref": np.concatenate([ref[new], ref[several]]),
            "place": np.concatenate([place[new], place[several]]),
            "seen": np.concatenate([1 + several[new], np.zeros(len(spread))]).astype(np.int8)})
    held, n = [], 0
    for keys in found:
        if len(keys[0]):
            held.append(keys)
            n += len(keys[0])
        if n >= HELD_KEYS:
            yield told(held)
            held, n = [], 0
    if held:
        yield told(held)


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``ref, place, again, first`` from the rows of ``_combined`` in the order of ``to``."""
    row = lambda ref, place, again, first: pa.RecordBatch.from_pydict({"ref": ref, "place": place, "again": again, "first": first})
    last, begun = None, False
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        known = columns[3] == 0
        yield row(columns[1][known], columns[2][known], np.ones(known.sum(), bool), np.zeros(known.sum(), bool))
        columns = [c[~known] for c in columns]
        if last is not None:
            columns = [np.concatenate(c) for c in zip(last, columns, strict=True)]
        to, ref, place, seen = columns
        if len(to):
            same = to[1:] == to[:-1]
            before = np.concatenate([[begun], same])
            again = before | np.append(same, False) | (seen > 1)
            yield row(ref[:-1], place[:-1], again[:-1], ~before[:-1])
            last, begun = [c[-1:] for c in columns], bool(before[-1])
    if last is not None:
        yield row(last[1], last[2], np.array([begun]) | (last[3] > 1), np.array([not begun]))


def occurring_again(texts: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[Keys]]) -> DataFrame:
    """``ref, place, again, first`` of the ``keys`` of ``texts``: whether the key occurs ``again``, and
    one row for each distinct key that is its ``first``. A place may come twice."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _combined(found for batch in batches for found in keys(batch))
    dealt = texts.mapInArrow(deal, "to long, ref long, place long, seen byte")
    return dealt.repartition("to").sortWithinPartitions("to").mapInArrow(_settled, "ref long, place long, again boolean, first boolean")


def trigger_keys(batch: pa.RecordBatch) -> Iterator[Keys]:
    """The bytes after every trigger of ``ref, text``; the place is the trigger's own."""
    for lo, _, data, bounds in pieces(batch.column("text")):
        sums, refs = prefix_hashes(data), batch.column("ref")[lo:].to_numpy()
        for i in np.flatnonzero(np.diff(bounds) >= LENGTH):
            at = triggers(sums, int(bounds[i]), int(bounds[i + 1]))[2]
            yield slice_hashes(sums, bounds[i] + at, bounds[i] + at + SHARED), np.full(len(at), refs[i]), at


def phrase_keys(batch: pa.RecordBatch) -> Iterator[Keys]:
    """All bytes of the strings that belong to each of the triggers at ``places`` of ``ref, text``."""
    for lo, hi, data, bounds in pieces(batch.column("text")):
        sums, refs = prefix_hashes(data), batch.column("ref")[lo:].to_numpy()
        for i in range(hi - lo):
            start = int(bounds[i])
            grams, least, places = triggers(sums, start, int(bounds[i + 1]))
            # The trigger of a string: the first place that has its least hash.
            owner = np.searchsorted(places, np.arange(len(least)))
            while (wrong := grams[places[owner]] != least).any():
                owner[wrong] += 1
            owner = places[owner]
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            last = np.append(first[1:], len(owner)) - 1
            chosen = np.isin(owner[first], batch.column("places")[lo + i].values.to_numpy())
            first, last, owner = first[chosen], last[chosen], owner[first[chosen]]
            yield slice_hashes(sums, start + first, start + last + LENGTH), np.full(len(first), refs[i]), packed(first, last - first, owner - first)


def common_keys(batch: pa.RecordBatch) -> Iterator[Keys]:
    """The bytes that neighbouring strings at the ``places`` of ``ref, text`` have in common. Neighbours are
    counted from the trigger, so equal strings meet in equal neighbourhoods."""
    for lo, hi, data, bounds in pieces(batch.column("text")):
        sums, refs = prefix_hashes(data), batch.column("ref")[lo:].to_numpy()
        for i in range(hi - lo):
            first, more, lead = unpacked(np.unique(batch.column("places")[lo + i].values.to_numpy()))
            n = lead // NEAR - (lead - more) // NEAR + 1
            row = np.repeat(np.arange(len(n)), n)
            latest = (first + lead)[row] - NEAR * ((lead // NEAR)[row] - np.arange(len(row)) + (np.cumsum(n) - n)[row])
            start, end = np.maximum(first[row], latest - NEAR + 1), np.minimum((first + more)[row], latest)
            at = bounds[i] + latest
            yield slice_hashes(sums, at, at + LENGTH - NEAR + 1), np.full(len(at), refs[i]), packed(start, end - start)


def string_keys(batch: pa.RecordBatch) -> Iterator[Keys]:
    """Every string that the ``places`` of ``ref, text`` cover."""
    for lo, hi, data, bounds in pieces(batch.column("text")):
        sums, refs = prefix_hashes(data), batch.column("ref")[lo:].to_numpy()
        for i in range(hi - lo):
            first, more, _ = unpacked(np.unique(batch.column("places")[lo + i].values.to_numpy()))
            at = np.repeat(first - np.cumsum(more + 1) + more + 1, more + 1) + np.arange((more + 1).sum())
            yield slice_hashes(sums, bounds[i] + at, bounds[i] + at + LENGTH), np.full(len(at), refs[i]), packed(at, 0)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``ref, n_removed, n_spans, kept`` of the ``docs`` (doc_id, text) that lose bytes: ``kept``
    are the bytes that stay, ``ref`` the hash of id and text."""
    texts = docs.select(F.xxhash64("doc_id", whole_text()).alias("ref"), whole_text().alias("text"))
    places = lambda found: found.groupBy("ref").agg(F.collect_set("place").alias("places"))
    candidates = stored(texts.join(places(occurring_again(texts, trigger_keys).filter("again")), "ref"))
    phrases = stored(occurring_again(candidates, phrase_keys))
    within = lambda found: candidates.select("ref", "text").join(places(found), "ref")
    common = occurring_again(within(phrases.filter("first")), common_keys)
    strings = occurring_again(within(common.filter("again")), string_keys)
    repeats = places(phrases.unionByName(strings).filter("again"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for ref, text, found in zip(*batch.columns, strict=True):
                data, spans = text.as_py().encode(), np.sort(found.values.to_numpy())
                start, more, _ = unpacked(spans)
                end = np.maximum.accumulate(start + more + LENGTH)
                new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                start, end = start[new], end[np.append(new[1:], len(end)) - 1]
                kept = (data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)], strict=True))
                out.append((ref.as_py(), int((end - start).sum()), len(new), b"".join(kept)))
            yield pa.RecordBatch.from_pydict({c: pa.array([r[i] for r in out], kind) for i, (c, kind) in enumerate(
                (("ref", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())))})
    changed = candidates.select("ref", "text").dropDuplicates(["ref"]).join(repeats, "ref")
    return changed.mapInArrow(cut, "ref long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document and the digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    changed = cut_repeats(docs).select("ref", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha"))
    text = whole_text()
    whole = docs.select("doc_id", F.xxhash64("doc_id", text).alias("ref"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha"))
    none = F.lit(0).cast("long")
    return whole.join(changed, "ref", "left").select("doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
                                                     F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("sha", "whole_sha").alias("kept_sha256"))
