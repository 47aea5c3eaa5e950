"""Ordered event sequences: label-change journals and chat prompt contexts.

Both are keyed sequential logic (per session, per conversation) expressed as relational
steps: positions come from the skew-proof :func:`number_within`, "previous row" is an
equi-join on ``(key, position - 1)``, and running text is a window over one bounded
conversation window. No key is ever funnelled into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import cumulative_within, number_within

EOS = "</s>"
CONTEXT_RESET = 10


def label_changes(frames: DataFrame, key: str, order: Sequence[Column], label: str,
                  no_detection: str | None = None) -> DataFrame:
    """Entries where the label differs from the previous kept frame's label (the first frame
    always emits). Frames with ``no_detection`` (or a NULL label) are skipped without
    resetting the state. Returns the emitting frames with ``seq`` = 1, 2, ... per key."""
    kept = frames.where(F.col(label).isNotNull())
    if no_detection is not None:
        kept = kept.where(F.col(label) != F.lit(no_detection))
    pos = number_within(kept, [key], order, out="__pos")
    prev = pos.select(F.col(key).alias("__pk"), (F.col("__pos") + 1).alias("__pp"), F.col(label).alias("__prev"))
    j = pos.join(prev, pos[key].eqNullSafe(prev["__pk"]) & (pos["__pos"] == prev["__pp"]), "left")
    changes = j.where(F.col("__prev").isNull() | (F.col("__prev") != F.col(label))).drop("__pk", "__pp", "__prev")
    return number_within(changes, [key], [F.col("__pos").asc()], out="seq").drop("__pos")


def trigger_captures(entries: DataFrame, key: str, label: str, trigger: str,
                     prefix: str = "palm_", suffix: str = ".png") -> DataFrame:
    """Numbers each entry into ``trigger`` per key (n = 1, 2, ...) and names its capture
    record ``<prefix><trigger>___<n><suffix>``."""
    hits = entries.where(F.col(label) == F.lit(trigger))
    numbered = number_within(hits, [key], [F.col("seq").asc()], out="n")
    return numbered.withColumn("n", F.col("n").cast("int")).withColumn(
        "capture", F.concat(F.lit(f"{prefix}{trigger}___"), F.col("n").cast("string"), F.lit(suffix)))


def journal(entries: DataFrame, key: str, label: str, trigger: str) -> DataFrame:
    """Entries with their capture name (NULL except on trigger entries)."""
    caps = trigger_captures(entries, key, label, trigger).select(
        F.col(key).alias("__ck"), F.col("seq").alias("__cs"), "capture")
    return entries.join(caps, entries[key].eqNullSafe(caps["__ck"]) & (entries["seq"] == caps["__cs"]), "left").drop(
        "__ck", "__cs")


def token_count(text: str | Column) -> Column:
    """Number of whitespace-separated pieces (Unicode whitespace)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.size(F.filter(F.split(t, r"(?U)\s+"), lambda s: s != F.lit(""))), F.lit(0)).cast("int")


def length_bucket(tokens: Column) -> Column:
    return F.when(tokens <= 15, "1").when(tokens <= 50, "2").when(tokens <= 256, "3").otherwise("-")


def is_command(text: str | Column) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_like(t, F.lit(r"(?U)^\s*/")), F.lit(False))


def format_prompts(messages: DataFrame, text: str = "text", role: str = "role", user: str = "user",
                   eos: str = EOS) -> DataFrame:
    """User messages as model prompts ``|0|<bucket>|<text><eos>|1|1|``; commands are skipped."""
    m = messages.where((F.col(role) == F.lit(user)) & F.col(text).isNotNull() & ~is_command(text))
    tokens = token_count(text)
    return m.withColumn("tokens", tokens).withColumn("bucket", length_bucket(F.col("tokens"))).withColumn(
        "prompt", F.concat(F.lit("|0|"), F.col("bucket"), F.lit("|"), F.col(text), F.lit(eos), F.lit("|1|1|")))


def conversation_context(messages: DataFrame, key: str = "conv_id", order: str = "turn",
                         reset: int = CONTEXT_RESET, eos: str = EOS) -> DataFrame:
    """Context of every user turn: the earlier prompts and replies of the same conversation
    window, then this prompt. Windows restart every ``reset`` user turns.

    A reply (assistant text + ``eos``) belongs to the latest preceding user turn; system
    rows and commands are skipped; conversations never share state.
    """
    prompts = format_prompts(messages).select(key, order, F.lit(1).alias("__is_user"),
                                              F.col("prompt").alias("__piece"))
    replies = messages.where(F.col("role") == "assistant").select(
        key, order, F.lit(0).alias("__is_user"), F.concat(F.col("text"), F.lit(eos)).alias("__piece"))
    rows = prompts.unionByName(replies)
    run = cumulative_within(rows, [key], [F.col(order).asc(), F.col("__is_user").desc(), F.col("__piece").asc()],
                            {"__u": "__is_user"}, count=None)
    run = run.where(F.col("__u") > 0).withColumn("__win", F.floor((F.col("__u") - 1) / reset))
    w = Window.partitionBy(key, "__win").orderBy(order, F.col("__is_user").desc(), "__piece").rowsBetween(
        Window.unboundedPreceding, -1)
    ctx = F.concat(F.array_join(F.collect_list("__piece").over(w), ""), F.col("__piece"))
    return (run.withColumn("context", ctx).where(F.col("__is_user") == 1)
            .select(key, order, F.col("__u").cast("int").alias("user_turn"), "context"))
