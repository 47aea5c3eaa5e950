"""Personal data in texts: fixed patterns, and weakly supervised spans beyond them.

Four patterns (mail address, IP address, card and phone number) always count. Looser
candidates are voted on by labelers that each know a little: the form, a gazetteer and the
words before the span. Expectation-maximisation finds how reliable each labeler is from the
way the votes agree, without any labelled data, and its verdicts train the final classifier,
a logistic regression on votes and shape.

Every candidate is one of a fixed number of vote patterns, so only counts of patterns leave
the executors. Null texts have no spans. Repeated rows and ids are scanned one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("local_phone", "national_id", "name")
LABELERS = ("form", "gazetteer", "context")
TOGETHER = 256

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits begin only where no digit stands before, and are never given back: the same
# matches, without trying every digit of a long run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

#: Forms of looser candidates, the kind each belongs to.
LOOSE = {
    "local_phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}(?![\w-])", re.ASCII),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}[-\x20][0-9]{2}[-\x20][0-9]{4}(?![\w-])", re.ASCII),
    "name": re.compile(r"(?<!\w)(?:(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20[A-Z][a-z]+(?:\x20[A-Z][a-z]+)?|"
                       r"(?:James|Mary|Robert|Patricia|John|Jennifer|Michael|Linda|David|Elizabeth|William|Barbara|Richard|Susan|"
                       r"Thomas|Karen|Hans|Ursula|Pierre|Marie|Carlos|Carmen|Luis|Ana)\x20[A-Z][a-z]+)(?!\w)"),
}
#: Words before a span that speak for it, by kind.
CUES = {
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|whatsapp)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|tax id|passport)\b", re.I),
    "name": re.compile(r"\b(?:name|named|called|signed|contact|dear|regards|sincerely|patient|customer)\b", re.I),
}
_AREA_CODES = frozenset("201 202 203 205 206 212 213 214 303 305 310 312 404 415 416 503 512 602 604 617 619 702 713 718 773 800 818 888".split())


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, by kind, then start."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append(Span("email", start, done := m.end()))
        at = text.find("@", max(at + 1, done))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append(Span("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(d):
            found.append(Span("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(Span("phone", m.start(), m.end()))
    return found


def candidates(text: str, taken: list[Span]) -> list[tuple[Span, int]]:
    """Looser spans that touch none of ``taken`` or each other, each with its vote pattern.

    Each labeler votes 0 (against), 1 (cannot say) or 2 (for); the pattern packs the kind and
    the votes into one number."""
    out = []
    places = sorted((s.start, s.end) for s in taken)
    for k, kind in enumerate(MORE_KINDS):
        if kind != "name" and not _DIGIT.search(text):
            continue
        for m in LOOSE[kind].finditer(text):
            at = np.searchsorted([p[0] for p in places], m.end()) if places else 0
            if at and places[at - 1][1] > m.start():
                continue
            value, digits = m[0], _NOT_DIGIT.sub("", m[0])
            if kind == "local_phone":
                form, gazetteer = 2 * (digits[3] not in "01" and digits[0] not in "01"), 2 if digits[:3] in _AREA_CODES else 1
            elif kind == "national_id":
                form, gazetteer = 2 * (digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00"), 2 if "-" in value else 0
            else:
                form, gazetteer = 2 if value.count(" ") == 1 else 1, 2 if value.split()[0].isalpha() and len(value.split()[0]) > 4 else 1
            context = 2 if CUES[kind].search(text, max(0, m.start() - 40), m.start()) else 1
            out.append((Span(kind, m.start(), m.end()), ((k * 3 + form) * 3 + gazetteer) * 3 + context))
    return out


def votes(pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind number and the labelers' votes (-1, 0, 1) of packed patterns."""
    pattern = np.asarray(pattern)
    return pattern // 27, np.stack([pattern // 9 % 3, pattern // 3 % 3, pattern % 3], axis=-1) - 1


def label_reliability(vote: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over counted vote patterns: each pattern's chance of being
    personal data, and ``rate[class, labeler, vote]``."""
    share = np.clip(0.5 + vote.sum(axis=1) / 4, 0.05, 0.95)
    rate = np.zeros((2, vote.shape[1], 3))
    for _ in range(rounds):
        for side, weight in enumerate((n * (1 - share), n * share)):
            for v in range(3):
                # Labelers start from being right more often than not; few votes change little.
                lean = 2.0 if (v == 2) == bool(side) and v != 1 else 1.0
                rate[side, :, v] = (weight[:, None] * (vote == v - 1)).sum(axis=0) + lean
            rate[side] /= rate[side].sum(axis=1, keepdims=True)
        prior = ((n * share).sum() + 1) / (n.sum() + 2)
        chance = [np.log(p) + np.log(rate[side, np.arange(vote.shape[1]), vote + 1]).sum(axis=1) for side, p in enumerate((1 - prior, prior))]
        share = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -50, 50)))
    return share, rate


def _features(pattern: np.ndarray) -> np.ndarray:
    kind, vote = votes(pattern)
    return np.concatenate([np.eye(len(MORE_KINDS))[kind], vote == 1, vote == -1], axis=1).astype(float)


def train(counts: dict[int, int]) -> dict[int, float]:
    """Chance of personal data for every possible vote pattern, from how often each was seen."""
    every = np.arange(27 * len(MORE_KINDS))
    if not counts:
        return dict.fromkeys(every.tolist(), 0.0)
    pattern, n = np.array(list(counts)), np.array(list(counts.values()), float)
    share, _ = label_reliability(votes(pattern)[1], n)
    x, weights = _features(pattern), np.zeros(_features(every).shape[1])
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (share - p)) - weights
        weights += np.linalg.solve((x * (n * p * (1 - p) + 1e-9)[:, None]).T @ x + np.eye(len(weights)), slope)
    return dict(zip(every.tolist(), (1 / (1 + np.exp(-np.clip(_features(every) @ weights, -30, 30)))).tolist(), strict=True))


def pattern_counts(docs: DataFrame) -> dict[int, int]:
    """How often each vote pattern occurs in ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if value := text.as_py():
                    seen.update(p for _, p in candidates(value, pattern_spans(value)))
        yield pa.RecordBatch.from_pydict({"pattern": pa.array(list(seen), pa.int64()), "n": pa.array(list(seen.values()), pa.int64())})
    rows = docs.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    return {r["pattern"]: r["n"] for r in rows}


def find(text: str | None, model: dict[int, float], least: float = 0.5) -> list[Span]:
    """All personal data of a text: the patterns' spans, then those the classifier adds."""
    base = pattern_spans(text or "")
    return base + [s for s, p in candidates(text or "", base) if model[p] >= least]


def redacted(text: str | None, model: dict[int, float]) -> str | None:
    """``text`` with every span of personal data replaced by its kind in angle brackets."""
    if text is None:
        return None
    parts, done = [], 0
    for kind, start, end in sorted(find(text, model), key=lambda s: (s.start, -s.end)):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted_parts(batches: Iterator[pa.RecordBatch], model: dict[int, float]) -> Iterator[pa.RecordBatch]:
    """The batches with their ``text`` redacted, ``TOGETHER`` rows at a time, so that a task never
    holds the new texts of a whole batch beside the old ones."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for first in range(0, len(batch), TOGETHER):
            part = batch.slice(first, TOGETHER)
            texts = pa.array((redacted(text.as_py(), model) for text in part.column(at)), batch.schema.field(at).type)
            yield part.set_column(at, "text", texts)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets, as in
    ``<email>``, and ``n_chars``, where there is one, brought up to date."""
    model = train(pattern_counts(docs))
    changed = docs.mapInArrow(lambda batches: redacted_parts(batches, model), docs.schema)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by pattern, digest of their spans, all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    every = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.int32())])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                base = pattern_spans(value := text.as_py() or "")
                out.append([{"kind": KINDS.index(s.kind), "start": s.start, "end": s.end, "pattern": -1} for s in base]
                           + [{"kind": len(KINDS) + MORE_KINDS.index(s.kind), "start": s.start, "end": s.end, "pattern": p} for s, p in candidates(value, base)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.list_(every))], ["doc_id", "spans"])
    found = cut_lineage(docs.mapInArrow(spans, "doc_id long, spans array<struct<kind:int,start:long,end:long,pattern:int>>"))
    seen = found.select(F.explode("spans").alias("s")).filter("s.pattern >= 0").groupBy("s.pattern").count().collect()
    model = train({r["pattern"]: r["count"] for r in seen})
    good = F.array(*[F.lit(p) for p, chance in model.items() if chance >= 0.5]).cast("array<int>")
    names = F.array(*map(F.lit, KINDS + MORE_KINDS))
    base = F.filter("spans", lambda s: s["pattern"] < 0)
    kept = F.filter("spans", lambda s: (s["pattern"] < 0) | F.array_contains(good, s["pattern"]))
    listed = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    number = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[number(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(kept).alias("spans"))
