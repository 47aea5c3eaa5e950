"""Benchmark questions in documents, also where their numbers, names and units were changed.

Texts are brought to templates: numbers, names (capitalised words inside a sentence) and units
become typed placeholders. Windows of template words are looked up in the benchmark's windows;
hits that follow each other in both texts are chained, also across a few words put in or left
out, and a question counts as leaked when a chain covers enough of its words and its slots are
filled consistently: equal values in the copied part of the question stand for equal values in
the document. Different ones may have become equal by chance.

The benchmark is the query set. It is held in blocks of at most ``BLOCK_ITEMS`` questions, each
compared with all documents, so memory is bounded however long the benchmark is. Questions too
short or too full of numbers for templates are looked up by their exact words. Those of one or
two words match nothing, as any prose holds them; null texts are empty; repeated rows are
searched one by one.
"""

from __future__ import annotations

import re
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import LOWER, Separators, Words, hash_words, mix, pieces, prefix_hashes, slice_hashes, split_words, windows
from tessera.sources.tables import read_table

WIDTH = 5
MIN_COVERED = 0.6
MIN_PLAIN = 3  # words of a window that are not placeholders, and of the shortest question
MAX_EDIT = 5  # words put in or left out at one place of a copy
BLOCK_ITEMS = 50_000

NUMBERS = {w: n for n, w in enumerate("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split())}
NUMBERS |= {w: 10 * n for n, w in enumerate("twenty thirty forty fifty sixty seventy eighty ninety hundred".split(), 2)}
NUMBERS |= {"thousand": 1000, "million": 10**6, "billion": 10**9}
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles g kg gram grams pound pounds ounce ounces ton tons ml liter liters litre litres "
         "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees").split()
PLAIN, NUMBER, NAME, UNIT = range(4)
_PLACEHOLDER = mix(np.arange(1, 5, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
FOUND = "array<struct<item_id:long,covered:double,same_values:boolean>>"


class Template(NamedTuple):
    """Template words of some texts: ``words`` (hashes with placeholders), each word's ``kind``
    and the hash of its ``value`` in the text."""

    words: Words
    kind: np.ndarray
    value: np.ndarray


@cache
def _spelled_value(number: bytes) -> np.uint64:
    """The hash that a number has in digits, of one in words."""
    total = part = 0
    for n in (NUMBERS[w] for w in re.split(r"[ -]", number.decode())):
        if n >= 1000:
            total, part = total + max(part, 1) * n, 0
        else:
            part = max(part, 1) * n if n == 100 else part + n
    return hash_words([str(total + part)])[0]


def to_template(data: np.ndarray, bounds: np.ndarray) -> Template:
    """Canonical words of the texts marked by ``bounds``."""
    w = split_words(data, bounds, Separators.SIGNS)
    before = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    digits = before((data >= 0x30) & (data <= 0x39))
    kind = np.zeros(len(w.hash), np.int8)
    kind[np.isin(w.hash, hash_words(UNITS))] = UNIT
    marks = before(np.isin(data, np.frombuffer(b".!?:;|\n\"", np.uint8)))
    last_end = np.concatenate([[0], w.end[:-1]]) if len(w.end) else w.end
    first = np.zeros(len(w.hash), bool)
    first[w.first[:-1][np.diff(w.first) > 0]] = True
    inner = ~first & (marks[w.start] == marks[last_end])
    capital = data[w.start] != LOWER[data[w.start]] if len(w.start) else inner
    kind[capital & inner] = NAME
    spelled = np.isin(w.hash, hash_words(list(NUMBERS)))
    kind[(digits[w.end] - digits[w.start] == w.end - w.start) | spelled] = NUMBER
    # 1,250.5 and twenty-five are one number each and Ana Maria Lopez one name.
    joined = np.zeros(len(kind), bool)
    between = data[w.start[1:] - 1]
    joined[1:] = (kind[1:] == kind[:-1]) & ~first[1:] & (((kind[1:] == NAME) & inner[1:]) | (
        (kind[1:] == NUMBER) & (w.start[1:] - w.end[:-1] == 1) & np.where(
            spelled[1:] | spelled[:-1], spelled[1:] & spelled[:-1] & np.isin(between, [0x20, 0x2D]), np.isin(between, [0x2C, 0x2E]))))
    head = np.flatnonzero(~joined)
    start, end = w.start[head], w.end[np.append(head[1:], len(kind)) - 1] if len(head) else w.end
    kind, text = kind[head], w.text[head]
    value = slice_hashes(prefix_hashes(w.data), start, end)
    for i in np.flatnonzero(spelled[head]):
        value[i] = _spelled_value(w.data[start[i]:end[i]].tobytes())
    canonical = np.where(kind == PLAIN, value, _PLACEHOLDER[kind])
    return Template(Words(w.data, bounds, start, end, canonical, text, np.searchsorted(text, np.arange(len(bounds)))), kind, value)


def exact_words(data: np.ndarray, bounds: np.ndarray) -> Template:
    """The words of the texts as they are, numbers marked."""
    w = split_words(data, bounds, Separators.SIGNS)
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39))])
    number = (digits[w.end] - digits[w.start] == w.end - w.start) | np.isin(w.hash, hash_words(list(NUMBERS)))
    return Template(w, np.where(number, NUMBER, PLAIN), w.hash)


def _windows(t: Template) -> tuple[np.ndarray, np.ndarray]:
    hashes, at = windows(t.words, WIDTH)
    plain = np.concatenate([[0], np.cumsum(t.kind == PLAIN)])
    told = plain[at + WIDTH] - plain[at] >= MIN_PLAIN
    return hashes[told], at[told]


class Index(NamedTuple):
    """Windows of ``width`` words of a block of questions, sorted by hash, with their place in
    ``template``; ``exact``: of the words as they are."""

    items: np.ndarray
    template: Template
    hashes: np.ndarray
    places: np.ndarray
    width: int
    exact: bool


def build_index(items: list[tuple[int, str]]) -> list[Index]:
    """The questions' template windows, and exact ones of those that templates cannot find."""
    texts = [(t or "").encode() for _, t in items]
    bounds = np.cumsum([0, *map(len, texts)])
    data, ids = np.frombuffer(b"".join(texts), np.uint8), np.array([i for i, _ in items], np.int64)

    def index(template: Template, hashes: np.ndarray, places: np.ndarray, width: int, exact: bool) -> Index:
        order = np.argsort(hashes, kind="stable")
        return Index(ids, template, hashes[order], places[order], width, exact)
    template = to_template(data, bounds)
    hashes, places = _windows(template)
    # A first word may be taken for a name where a text goes on with it, so its window does not count.
    sure = places[places > template.words.first[template.words.text[places]]]
    told = np.bincount(template.words.text[sure], np.minimum(np.diff(sure, prepend=-WIDTH), WIDTH), len(items))
    weak = told < MIN_COVERED * np.diff(template.words.first)
    found = [index(template, hashes, places, WIDTH, False)]
    exact = exact_words(data, bounds)
    sizes = np.diff(exact.words.first)
    for width in range(MIN_PLAIN, WIDTH + 1):
        hashes, places = windows(exact.words, width)
        wanted = (weak & (np.minimum(sizes, WIDTH) == width))[exact.words.text[places]]
        if wanted.any():
            found.append(index(exact, hashes[wanted], places[wanted], width, True))
    return found


def _consistent(asked: np.ndarray, given: np.ndarray) -> bool:
    """Whether equal values of the question always meet equal values of the text."""
    return len(np.unique(np.stack([asked, given]), axis=1).T) == len(np.unique(asked))


def _chains(place: np.ndarray, here: np.ndarray, size: int, width: int) -> list[tuple[int, np.ndarray]]:
    """``(words covered, hits)`` of the longest chains. Hits are windows of ``width`` words at ``place``
    in a question of ``size`` words and ``here`` in a text, in order of ``here``. Along a chain both rise, and
    their distance changes by ``MAX_EDIT`` words at most from one hit to the next."""
    covered, before, last = np.full(len(place), width), np.full(len(place), -1), np.ones(len(place), bool)
    low, high = np.searchsorted(here, here - size - MAX_EDIT), np.searchsorted(here, here)
    for j in range(len(place)):
        step = place[j] - place[low[j]:high[j]]
        edit = np.abs(here[j] - here[low[j]:high[j]] - step)
        fits = np.flatnonzero((step > 0) & (edit <= MAX_EDIT))
        if len(fits):
            total = covered[low[j] + fits] + np.minimum(step[fits], width)
            i = np.lexsort((fits, -edit[fits], total))[-1]  # of equal ones the nearest, so that no hit is left out
            covered[j], before[j] = total[i], low[j] + fits[i]
            last[before[j]] = False
    found = []
    for j in np.flatnonzero(last & (covered >= MIN_COVERED * size)):
        hits = [j]
        while before[hits[-1]] >= 0:
            hits.append(before[hits[-1]])
        found.append((int(covered[j]), np.array(hits[::-1])))
    return found


def _search(t: Template, index: Index, best: dict[tuple[int, int], tuple[float, bool]]) -> None:
    """Puts into ``best``, by text and question, the share covered and whether values are the same."""
    width, sizes = index.width, np.diff(index.template.words.first)
    hashes, at = windows(t.words, width) if index.exact else _windows(t)
    left, right = np.searchsorted(index.hashes, hashes, "left"), np.searchsorted(index.hashes, hashes, "right")
    hit = np.flatnonzero(right > left)
    n = (right - left)[hit]
    place = index.places[np.repeat(left[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    here = np.repeat(at[hit], n)
    item, text = index.template.words.text[place], t.words.text[here]
    order = np.lexsort((place, item, text))
    item, text, place, here = item[order], text[order], place[order], here[order]
    if not len(item):
        return
    # Only where all hits together cover enough can a chain of them do so.
    new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(item) != 0)]))
    step = np.minimum(np.diff(place, prepend=place[0] - width), width)
    step[new] = width
    ends = np.append(new[1:], len(item))
    for g in np.flatnonzero(np.add.reduceat(step, new) >= MIN_COVERED * sizes[item[new]]):
        i, d = item[new[g]], text[new[g]]
        hits = new[g] + np.lexsort((place[new[g]:ends[g]], here[new[g]:ends[g]]))
        whole = index.template.kind[index.template.words.first[i]:index.template.words.first[i + 1]]
        for covered, chain in _chains(place[hits], here[hits], sizes[i], width):
            slots, first = np.unique(place[hits[chain]][:, None] + np.arange(width), return_index=True)
            other = (here[hits[chain]][:, None] + np.arange(width)).ravel()[first]
            filled = index.template.kind[slots] != PLAIN
            if filled.all() and (whole == PLAIN).any():
                continue  # a row of numbers alone is not the question about them
            asked, given = index.template.value[slots[filled]], t.value[other[filled]]
            if _consistent(asked, given):
                best[d, i] = max(best.get((d, i), (0.0, False)), (float(covered / sizes[i]), bool((asked == given).all())))


def find_items(column: pa.Array, indexes: list[Index]) -> list[list[dict]]:
    """The questions of ``indexes`` that each text of ``column`` holds."""
    found: list[list[dict]] = [[] for _ in range(len(column))]
    for lo, _, data, bounds in pieces(column):
        best: dict[tuple[int, int], tuple[float, bool]] = {}
        template, exact = to_template(data, bounds), exact_words(data, bounds) if len(indexes) > 1 else None
        for index in indexes:
            _search(exact if index.exact else template, index, best)
        for (d, i), (share, same) in sorted(best.items()):
            found[lo + d].append({"item_id": int(indexes[0].items[i]), "covered": share, "same_values": same})
    return found


def leaked_items(benchmark: DataFrame) -> Column:
    """Column expression over ``text``: the benchmark's questions (item_id, text) that it holds,
    with the share of their words covered and whether numbers, names and units are unchanged."""
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    keyed = benchmark.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))).alias("block"))

    def search(block: int) -> Column:
        indexes = build_index([(r["item_id"], r["text"]) for r in keyed.filter(F.col("block") == block).orderBy("item_id", "text").collect() if r["item_id"] is not None])
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("covered", pa.float64()), ("same_values", pa.bool_())]))

        @F.arrow_udf(FOUND)
        def find(text: pa.Array) -> pa.Array:
            return pa.array(find_items(text, indexes), kind)
        return find(F.col("text"))
    return reduce(F.concat, map(search, range(max(blocks, 1))))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, with the columns they came with."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return rows.withColumn("leaks", leaked_items(benchmark)).filter(F.size("leaks") == 0).select("row.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark question that it holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", leaked_items(read_table(spark, folder, "benchmark")).alias("leaks"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
