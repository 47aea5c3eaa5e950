"""Pattern spans against plain regular expressions, reliabilities, and redaction."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tessera.llm import personal_data
from tessera.llm.personal_data import document_personal_data, label_reliability, redact

# Made-up texts on the edges of the patterns.
EDGES = ["@@a@b.c@d.e a@b-.c- .@.a.b %@a.b.c.", "1.2.3.4.5.6.7.8 1.2.3 .1.2.3.4 999.1.1.1.1.1.1 0000255.1.1.1 1.1.1.256",
         "4111-1111 1111-1111  4111111111111111-1 - 4012888888881881", "+1 +12345678 ++12345678+12345678 +1().-2 3 4 5 6 7 8. +" + "1 " * 30,
         "9" * 60_000, "a" * 60_000 + "@", "1." * 30_000, "é+49 30 1234567é ٣٣@٣.٣ u@ex.comé"]


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [(k, m.start(), m.end()) for k, (p, good) in kinds.items() for m in re.finditer(p, text or "") if good(m)]


def test_reliable_labelers_are_found():
    # Two labelers that are right nine times in ten and one that guesses.
    draw = np.random.default_rng(3)
    truth = draw.random(4000) < 0.4
    vote = np.stack([np.where(draw.random(4000) < right, truth, ~truth) for right in (0.9, 0.9, 0.5)], axis=1) * 2 - 1
    patterns, n = np.unique(vote, axis=0, return_counts=True)
    share, rate = label_reliability(patterns, n.astype(float))
    assert abs(rate[1, 0, 2] - 0.9) < 0.05 and abs(rate[1, 2, 2] - 0.5) < 0.05
    said = {tuple(p): s for p, s in zip(patterns.tolist(), share, strict=True)}
    assert np.mean([(said[tuple(v)] > 0.5) == t for v, t in zip(vote.tolist(), truth, strict=True)]) > 0.85


def test_redaction(spark):
    # People, numbers and addresses made up for the test.
    texts = ["mail a@b.example now", None, "", "call (212) 555-0143, phone 415-555-0188", "nothing here"] + ["please call (212) 555-0143"] * 5
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, spans string")
    clean = redact(docs)
    rows = clean.orderBy("doc_id").collect()
    assert clean.columns == docs.columns and [r["text"] for r in rows[:3]] == ["mail <email> now", None, ""]
    assert rows[3]["text"] == "call <local_phone>, phone <local_phone>" and rows[4]["text"] == "nothing here"
    assert rows[0]["n_chars"] == len("mail <email> now")


def test_texts_are_redacted_a_few_at_a_time():
    texts = [None if i % 7 == 0 else f"write to made-up{i}@example.com" for i in range(1000)]  # made up for the test
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": texts, "lang": ["en"] * 1000})
    parts = list(personal_data.redacted_parts(iter([batch, batch.slice(0, 0)]), personal_data.train({})))
    assert max(map(len, parts)) <= personal_data.TOGETHER < len(batch)
    whole = pa.Table.from_batches(parts, batch.schema)
    assert whole["doc_id"].to_pylist() == list(range(1000))
    assert whole["text"].to_pylist() == [None if text is None else "write to <email>" for text in texts]
