"""Mined phrases against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter
import pyarrow as pa

from tessera.llm import collocations as collocation_mining
from tessera.llm.collocations import NO_LANGUAGE, document_collocations, scored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mined(rows, limits):
    seen, total = Counter(), Counter()
    for lang, text in ((NO_LANGUAGE if lang is None else lang, text) for lang, text in rows):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            seen.update((lang, tuple(words[i:i + k])) for k in range(1, limits.words + 1) for i in range(len(words) - k + 1))
    often = {p: a for p, a in seen.items() if len(p[1]) > 1 and a >= limits.count}
    inside = {(lang, p[i:i + k]) for (lang, p), a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= seen[lang, p[i:i + k]]}
    out = {}
    for (lang, p), a in often.items():
        cuts = [(1000 * a * total[lang] // (seen[lang, p[:k]] * seen[lang, p[k:]]), k) for k in range(1, len(p))]
        if (lang, p) not in inside:
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), seen[lang, p[:k]], seen[lang, p[k:]], total[lang]))
    return {(lang, i, p.decode(), -a, left, right, n, -score)
            for lang, found in out.items() for i, (score, a, p, left, right, n) in enumerate(sorted(found)[:limits.top], 1)}


def test_slices_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(collocation_mining, "TOGETHER", 10)
    lists = [list(range(n)) for n in (3, 7, 0, 25, 1, 9, 2, 0)]
    batch = pa.RecordBatch.from_pydict({"row": range(8), "ids": pa.array(lists, pa.list_(pa.int64()))}).slice(1)
    parts = list(collocation_mining._slices([batch, batch.slice(0, 0)]))
    assert [x for part in parts for x in part.column("ids").to_pylist()] == lists[1:]
    assert len(parts) == 4


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10 ** 14
    counts = {"a b": big + 7, "a": 3 * big + 1, "b": 5 * big + 3}
    phrases = spark.createDataFrame([("en", p, p.count(" ") + 1, i, n) for i, (p, n) in enumerate(counts.items())], "lang string, phrase string, n_words int, id long, n long")
    totals = spark.createDataFrame([("en", 10 ** 17 + 9)], "lang string, n long")
    row = scored(phrases, totals).first()
    assert row["score"] == 1000 * counts["a b"] * (10 ** 17 + 9) // (counts["a"] * counts["b"])
