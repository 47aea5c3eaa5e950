"""Words of many texts at once: positions and 64-bit hashes as numpy arrays.

Texts arrive as Arrow columns; their bytes are scanned in place, in pieces of a few megabytes
(a longer text is one piece), so memory does not grow with the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
BLANK_BYTES = bytes([0x20, *range(0x09, 0x0E)])
_SIGN_BYTES = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Separators:
    """What stands between words. ``BLANKS``: space, tab and line breaks. ``SIGNS``: every
    ASCII character but digits and lower-case letters."""

    BLANKS = BLANK_BYTES
    SIGNS = _SIGN_BYTES


class Words(NamedTuple):
    """Words of ``texts``. Arrays: byte ``start`` and ``end`` in ``data``, ``hash``, and
    ``text`` (index of the text). ``first``: index of each text's first word, and the end."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def powers(multiplier: int, n: int) -> np.ndarray:
    """``multiplier ** i`` modulo 2^64 for i below ``n``."""
    if len(_powers[multiplier]) < n:
        full = np.full(max(n, PIECE_BYTES + 1), multiplier, np.uint64)
        full[0] = 1
        _powers[multiplier] = np.cumprod(full, dtype=np.uint64)
    return _powers[multiplier][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``slice_hashes`` gets the hash of any slice of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every ``data[start:end]``, the same wherever the slice stands."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, data, bounds)``: rows ``first`` to ``last`` of a text column (nulls are
    empty), their bytes and where each text begins and ends in them."""
    column = column.cast(pa.large_binary()).fill_null(b"") if column.null_count else column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1, first + 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, bounds: np.ndarray, separators: bytes, lower: bool = True) -> Words:
    """The words of the texts that ``bounds`` marks in ``data``; ``lower`` folds A to Z first."""
    data = LOWER[data] if lower else data
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True  # words of two texts never join
    start = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    end = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    first = np.searchsorted(start, bounds)
    sizes = np.diff(first)
    return Words(data, bounds, start, end, slice_hashes(prefix_hashes(data), start, end), np.repeat(np.arange(len(sizes)), sizes), first)


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``split_words`` gives these (lower-case) words."""
    out = [slice_hashes(prefix_hashes(b := np.frombuffer(w.encode(), np.uint8)), np.array([0]), np.array([len(b)]))[0] for w in words]
    return np.array(out, np.uint64)


def windows(words: Words, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, word)`` of every run of ``width`` words within one text, ``word`` its first
    word. ``short``: a text of fewer words gives one window of them all."""
    n = len(words.hash)
    joined = np.zeros(max(n - width + 1, 0), np.uint64)
    for i in range(width):
        joined = mix(joined * np.uint64(_MULTIPLIER) + words.hash[i:i + len(joined)])
    at = np.flatnonzero(words.text[:len(joined)] == words.text[width - 1:]) if len(joined) else np.zeros(0, np.int64)
    hashes = joined[at]
    if short:
        sizes = np.diff(words.first)
        few = np.flatnonzero((sizes > 0) & (sizes < width))
        extra = np.zeros(len(few), np.uint64)
        for i in range(width - 1):
            here = sizes[few] > i
            extra[here] = mix(extra[here] * np.uint64(_MULTIPLIER) + words.hash[words.first[few[here]] + i])
        hashes, at = np.concatenate([hashes, mix(extra + sizes[few].astype(np.uint64))]), np.concatenate([at, words.first[few]])
    return hashes, at


def strings_at(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Every ``data[start:end]`` as a string."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[place].tobytes())).cast(pa.string())
