"""Text measures against a plain count, and the effect of hosts on verdicts."""

from __future__ import annotations

from tessera.llm.host_quality import Rules, document_quality, keep_good_documents


def test_trusted_host_excuses_a_soft_failure(spark):
    good = " ".join(f"word{i}" for i in range(80))
    noisy = " ".join(f"word{i}***" for i in range(80))
    rows = [("good", good)] * 400 + [("good", noisy)] + [("bad", noisy)] * 50 + [("bad", good)] + [(None, good)] * 3
    docs = spark.createDataFrame([(i, h, t, 1.5) for i, (h, t) in enumerate(rows)], "doc_id long, source string, text string, m double")
    kept = keep_good_documents(docs, rules=Rules(trusted_rate=0.1))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(401), 451, 452, 453, 454]
