"""Quality rules per document, with hosts judged by how often their documents fail.

A document's text is measured once (words, symbols, repeated lines and word windows). Rule
failures are summed per host, each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to the hosts themselves, and the host's verdict goes back to
its documents: one that breaks a rule is kept only from a host that rarely breaks any.

Nulls: a null text has no words, a null host is one host of its own. Repeated rows count
each time they appear. Empty tables give empty results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import blank_words, joinable, let, stored, whole_text
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

WINDOW = 3


class Rules(NamedTuple):
    """Limits of the rules. ``trusted_rate``: a host whose shrunk failure rate is at most
    this keeps documents that break one of the softer rules."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbols_per_word: float = 0.2
    max_dup_line_share: float = 0.3
    max_capital_share: float = 0.4
    max_mean_word: float = 15.0
    trusted_rate: float = 0.02


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three that occur at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))), lambda x, i: F.struct(
            F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("hash"), i.alias("at")))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, k: (x["hash"] == F.get(s, k - 1)["hash"]) | (x["hash"] == F.get(s, k + 1)["hash"]))

    starts = F.sort_array(F.transform(let(F.sort_array(let(hashes, windows)), repeated), lambda x: x["at"]))
    return F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n")),
        lambda acc: acc["n"])


def measure(text: Column) -> Column:
    """The measures of one text as a struct of longs."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    only = lambda characters: F.char_length(F.regexp_replace(text, f"[^{characters}]+", ""))

    def of(words: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.aggregate(words, F.lit(0), lambda n, w: n + F.char_length(w)),
            "n_symbols": only("#*$%&|<>"),
            "n_repeat_words": _repeated_words(words),
            "n_capitals": only("A-Z"),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in values.items()], let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"))
    return let(blank_words(text), of)


def broken_rules(m: Column, rules: Rules) -> tuple[Column, Column]:
    """``(hard, soft)``: whether a document breaks a rule that no host excuses, and one that a
    trusted host excuses."""
    hard = (m["n_words"] < rules.min_words) | (m["n_repeat_words"] > rules.max_repeat_share * m["n_words"])
    soft = ((m["n_symbols"] > rules.max_symbols_per_word * m["n_words"])
            | (m["lines"]["dup"] > rules.max_dup_line_share * m["lines"]["n"])
            | (m["n_capitals"] > rules.max_capital_share * m["word_chars"])
            | (m["word_chars"] > rules.max_mean_word * m["n_words"]))
    return hard, soft


def host_rates(judged: DataFrame) -> DataFrame:
    """Shrunk failure rate per host from rows of ``host`` and ``failed``.

    The beta prior is fitted by moments to the hosts' own rates: alike hosts give a strong
    prior, so a host with few documents is judged by the others."""
    hosts = cut_lineage(judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")))
    rate = F.col("bad") / F.col("n")
    fit = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean = min(max((fit["bad"] or 0) / max(fit["n"] or 1, 1), 1e-4), 1 - 1e-4)
    strength = min(max(mean * (1 - mean) / max(fit["spread"] or 0.0, 1e-6) - 1, 2.0), 1000.0)
    return hosts.select("host", ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))


def _with_host_rate(judged: DataFrame) -> DataFrame:
    """``judged`` (host, severity and more) with its hosts' ``host_rate``. ``severity`` is 2 for a
    failure that no host excuses, 1 for one that a trusted host excuses, else 0."""
    rates = joinable(host_rates(judged.select("host", (F.col("severity") > 0).alias("failed"))))
    joined = judged.alias("d").join(rates.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")), "left")
    return joined.select("d.*", "host_rate").drop("host")


def _severity(m: Column, rules: Rules) -> Column:
    hard, soft = broken_rules(m, rules)
    return F.when(hard, 2).when(soft, 1).otherwise(0)


def _excused(rules: Rules) -> Column:
    return F.when(F.col("host_rate") <= rules.trusted_rate, 1).otherwise(0)


def keep_good_documents(docs: DataFrame, host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with the columns they came with.

    Texts are measured once: the judged documents are stored and read again for their hosts'
    verdict, and never shuffled while the hosts fit a broadcast."""
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), whole_text().alias("text"))
    judged = stored(rows.select("row", "host", let(measure(F.col("text")), lambda m: _severity(m, rules)).alias("severity")))
    return _with_host_rate(judged).filter(F.col("severity") <= _excused(rules)).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, hosts taken from its source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = docs.select("doc_id", F.col("source").alias("host"), whole_text().alias("text"))
    measured = cut_lineage(measured.select("doc_id", "host", measure(F.col("text")).alias("m")))
    judged = _with_host_rate(measured.withColumn("severity", _severity(F.col("m"), Rules())))
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.dup").alias("n_dup_lines"), "m.n_repeat_words",
                         (F.col("severity") == 2).alias("base_failed"), (F.col("severity") <= _excused(Rules())).alias("kept"), "host_rate")
