"""Licence notices in texts, found through an index of their rare words.

Each template is a notice as its words. Of its key phrase, which must be there word for word,
the word that fewest documents hold is its posting in the index. Where a text has that word,
the rest of the template is laid over the text at the same relative position; the share of
the template's weight (inverse document frequency) that agrees is the score, and the key
phrase is verified. Document frequencies come from all documents; the index and the counts
are as large as the templates, not the corpus.

Null texts have no words. Repeated rows and ids are scanned one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import Separators, Words, hash_words, pieces, split_words
from tessera.sources.tables import read_table


class Template(NamedTuple):
    label: str
    text: str
    key: str


#: Phrases that always count, wherever their words stand together.
PHRASES = (Template("cc-by", "cc by", "cc by"), Template("gpl", "general public license", "general public license"),
           Template("reserved", "all rights reserved", "all rights reserved"))

#: Opening words of common licences and the notices by which files refer to them.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("mit", "released under the mit license", "mit license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("bsd", "released under the bsd license", "bsd license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Template("public-domain", "this is free and unencumbered software released into the public domain", "released into the public domain"),
)
MIN_SCORE = 0.5


class Entry(NamedTuple):
    """A template in the index: ``hashes`` and ``weights`` of its words, ``posting`` (place of
    its rarest key word), and the key phrase's first and last place."""

    label: str
    hashes: np.ndarray
    weights: np.ndarray
    posting: int
    first: int
    last: int


def document_frequencies(docs: DataFrame, words: list[str]) -> tuple[int, dict[str, int]]:
    """Number of documents, and how many of them hold each of ``words``."""
    order = np.argsort(hashes := hash_words(words))
    known = hashes[order]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(len(known), np.int64), 0
        for batch in batches:
            total += len(batch)
            for _, _, data, bounds in pieces(batch.column(0)):
                w = split_words(data, bounds, Separators.SIGNS)
                at = np.minimum(np.searchsorted(known, w.hash), len(known) - 1)
                hit = known[at] == w.hash
                seen += np.bincount(np.unique(w.text[hit] * len(known) + at[hit]) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_pydict({"word": [-1, *order.tolist()], "n": [total, *seen.tolist()]})
    found = {r["word"]: r["n"] for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return found.get(-1, 0), {w: found.get(i, 0) for i, w in enumerate(words)}


def build_index(docs: DataFrame, templates: tuple[Template, ...]) -> list[Entry]:
    """The templates with words weighted by how rare they are in ``docs``."""
    total, df = document_frequencies(docs, sorted({w for t in templates for w in t.text.split()}))
    entries = []
    for t in templates:
        words, key = t.text.split(), t.key.split()
        first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        weights = np.array([math.log((total + 1) / (df[w] + 1)) + 0.01 for w in words])
        posting = first + int(np.argmax(weights[first:first + len(key)]))
        entries.append(Entry(t.label, hash_words(words), weights, posting, first, first + len(key) - 1))
    return entries


def _places(words: Words, entry: Entry) -> np.ndarray:
    """Where the entry's template would begin, for each place that has its key phrase."""
    start = np.flatnonzero(words.hash == entry.hashes[entry.posting]) - entry.posting
    lo, hi = start + entry.first, start + entry.last
    start = start[(lo >= 0) & (hi < len(words.hash))]
    start = start[words.text[start + entry.first] == words.text[start + entry.last]]
    for i in range(entry.first, entry.last + 1):
        start = start[words.hash[start + i] == entry.hashes[i]]
    return start


def _scores(words: Words, entry: Entry, start: np.ndarray) -> np.ndarray:
    """Share of the template's weight that the text repeats at the same relative position."""
    text, agreed = words.text[start + entry.first], np.zeros(len(start))
    for i, (h, weight) in enumerate(zip(entry.hashes, entry.weights, strict=True)):
        at = np.clip(start + i, 0, len(words.hash) - 1)
        agreed += weight * ((at == start + i) & (words.hash[at] == h) & (words.text[at] == text))
    return agreed / entry.weights.sum()


def scan(docs: DataFrame, phrases: list[Entry], notices: list[Entry], min_score: float = MIN_SCORE) -> DataFrame:
    """Licences per document of ``docs`` (doc_id, text): the number of words, all places of
    ``phrases`` with the first and last, their labels, all labels, and the best score."""
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in pieces(batch.column("text")):
                words = split_words(data, bounds, Separators.SIGNS)
                n = hi - lo
                count, first, last, score = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1), np.zeros(n)
                base: dict[int, set[str]] = {}
                more: dict[int, set[str]] = {}
                for entry in phrases:
                    start = _places(words, entry)
                    text = words.text[start]
                    np.add.at(count, text, 1)
                    np.minimum.at(first, text, start - words.first[text])
                    np.maximum.at(last, text, start - words.first[text])
                    score[text] = 1.0
                    for t in np.unique(text):
                        base.setdefault(t, set()).add(entry.label)
                for entry in notices:
                    start = _places(words, entry)
                    agreed = _scores(words, entry, start)
                    text = words.text[start + entry.first]
                    np.maximum.at(score, text, agreed)
                    for t in np.unique(text[agreed >= min_score]):
                        more.setdefault(t, set()).add(entry.label)
                none = count == 0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[lo:hi], "n_words": np.diff(words.first), "n_base": count,
                    "first_word": pa.array(first, mask=none), "last_word": pa.array(last, mask=none),
                    "base_labels": [",".join(sorted(base.get(i, ()))) for i in range(n)],
                    "labels": [",".join(sorted(base.get(i, set()) | more.get(i, set()))) for i in range(n)], "score": np.minimum(score, 1.0)})
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    docs = read_table(spark, folder, "documents")
    entries = build_index(docs, PHRASES + NOTICES)
    return scan(docs, entries[:len(PHRASES)], entries[len(PHRASES):])
