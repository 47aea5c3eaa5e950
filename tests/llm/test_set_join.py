"""Groups against comparing all pairs, and components of awkward graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm import set_join
from tessera.llm.components import components
from tessera.llm.set_join import Similarity, document_groups, keep_one_of_each, similar_groups


def copies(n=260):
    """Texts with families of near copies at every degree of likeness, a shared passage, and
    chains in which only neighbours are alike."""
    draw = random.Random(11)
    word = lambda: f"w{draw.randrange(900)}"
    passage = [word() for _ in range(40)]
    texts = []
    for f in range(8):
        text = [word() for _ in range(draw.choice((12, 30, 80, 200)))] + passage * (f % 2)
        for _ in range(n // 8):
            texts.append(" ".join(text))
            changed = text if draw.random() < 0.8 else texts[-1].split()
            text = [word() if draw.random() < draw.choice((0, 0.003, 0.01, 0.03)) else w for w in changed]
    return texts


def test_every_similar_pair_shares_enough_tiles():
    draw = np.random.default_rng(4)
    for size in [*range(1, 60), 200, 1000]:
        for percent in (80, 90):
            differ = size * (100 - percent) // percent
            for removed in {0, differ // 2, differ}:
                base = draw.integers(1, 1 << 63, size, dtype=np.uint64)
                other = np.concatenate([base[removed:], draw.integers(1, 1 << 63, differ - removed, dtype=np.uint64)])
                both = len(base) - removed
                if 100 * both < percent * (size + len(other) - both):
                    continue
                sets = [np.unique(base), np.unique(other)]
                first = np.cumsum([0, *map(len, sets)])
                keys, text = set_join.bucket_keys(set_join.Sets(np.concatenate(sets), np.repeat([0, 1], np.diff(first)), first, np.arange(2)), percent)
                assert removed == differ == 0 or np.intersect1d(keys[text == 0], keys[text == 1]).size >= set_join.COMMON_TILES, (size, percent, removed)


def test_copies_are_removed_by_row(spark):
    text, other = "a b c d e f g h", "q r s t u v w x"
    rows = [(1, text, "x"), (2, text, "x"), (2, other, "x"), (3, other + " y", "x"), (4, "i j k l m", "x"), (4, "i j k l m", "x"),
            (None, text, "x"), (None, "n o p q r", "x"), (None, "n o p q r", "x"), (5, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[0], rows[2], rows[4], rows[7], rows[9], rows[10]], key=str)


def test_near_copy_without_an_id_is_linked(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(3, text), (None, text + " end"), (8, "end " + text + " end")], "doc_id long, text string")
    assert [r["component_id"] for r in similar_groups(docs, Similarity(3, 90)).collect()] == [3, 3, 3]


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    edges = spark.createDataFrame([*chain, *((100, i) for i in range(101, 400)), (7, 7), (500, 499)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(edges).collect()}
    assert roots == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 400)}, 499: 499, 500: 499}
    assert components(edges.limit(0)).count() == 0
