"""Session and conversation jobs over ``events`` and ``conversations``.

Gesture frames: one session per ``user_id``, frames ordered by ``(ts, event_id)`` (then
``event_type``), label ``event_type``; ``error`` means no detection and ``purchase`` is the
trigger label. Chat: ``user`` rows are prompts, ``assistant`` rows replies, ``system`` rows
are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sequences as seq
from tessera.session import cut_lineage, scratch_dir
from tessera.sources.files import write_text
from tessera.sources.tables import Tables

NO_DETECTION = "error"
TRIGGER = "purchase"
FRAME_ORDER = ("ts", "event_id", "event_type")


def frames(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event rows as gesture frames."""
    return Tables(spark, folder).events.dropDuplicates()


def label_change_entries(events: DataFrame) -> DataFrame:
    order = [F.col(c).asc() for c in FRAME_ORDER]
    return seq.label_changes(events.select("user_id", *FRAME_ORDER), "user_id", order, "event_type", NO_DETECTION)


def label_changes(spark: SparkSession, folder: str) -> DataFrame:
    e = label_change_entries(frames(spark, folder))
    return e.select("user_id", F.col("seq").cast("int"), F.col("event_type").alias("label"), "ts")


_ENTRIES_SQL = """
WITH f AS (SELECT DISTINCT * FROM events),
k AS (SELECT user_id, ts, event_id, event_type,
             row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type) AS p
      FROM f WHERE event_type IS NOT NULL AND event_type <> 'error'),
c AS (SELECT k.* FROM k LEFT JOIN k q ON q.user_id IS NOT DISTINCT FROM k.user_id AND q.p = k.p - 1
      WHERE q.event_type IS NULL OR q.event_type <> k.event_type)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY p) AS INTEGER) AS seq,
       event_type AS label, ts FROM c
"""

LABEL_CHANGES_SQL = _ENTRIES_SQL


def trigger_captures(spark: SparkSession, folder: str) -> DataFrame:
    e = label_change_entries(frames(spark, folder))
    return seq.trigger_captures(e, "user_id", "event_type", TRIGGER).select(
        "user_id", "n", F.col("seq").cast("int"), "capture")


TRIGGER_CAPTURES_SQL = f"""
WITH e AS ({_ENTRIES_SQL}),
t AS (SELECT user_id, seq, CAST(row_number() OVER (PARTITION BY user_id ORDER BY seq) AS INTEGER) AS n
      FROM e WHERE label = 'purchase')
SELECT user_id, n, seq, 'palm_purchase___' || n || '.png' AS capture FROM t
"""


def gesture_journal(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The label-change journal with numbered captures on the trigger label.

    Its labels are also written as UTF-8 text to ``out``, by default a new folder in shared scratch
    storage: one a line, ordered by session and seq when the part files are read in name order."""
    e = label_change_entries(frames(spark, folder))
    journal = cut_lineage(seq.journal(e, "user_id", "event_type", TRIGGER).select(
        "user_id", F.col("seq").cast("int"), F.col("event_type").alias("label"), "ts", "capture"))
    write_text(journal, out or scratch_dir(spark, "journal"), "label", ["user_id", "seq"])
    return journal


GESTURE_JOURNAL_SQL = f"""
WITH e AS ({_ENTRIES_SQL}), t AS ({TRIGGER_CAPTURES_SQL})
SELECT e.user_id, e.seq, e.label, e.ts, t.capture FROM e LEFT JOIN t ON t.user_id IS NOT DISTINCT FROM e.user_id AND t.seq = e.seq
"""


def format_prompts(spark: SparkSession, folder: str) -> DataFrame:
    c = Tables(spark, folder).conversations.dropDuplicates()
    return seq.format_prompts(c).select("conv_id", "turn", "tokens", "bucket", "prompt")


def conversation_context(spark: SparkSession, folder: str) -> DataFrame:
    c = Tables(spark, folder).conversations.dropDuplicates()
    return seq.conversation_context(c)


FORMAT_PROMPTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM conversations),
t AS (SELECT *, CAST(len(list_filter(regexp_split_to_array(text, '\\s+'), lambda x: x <> '')) AS INTEGER) AS tokens
      FROM c WHERE role = 'user' AND text IS NOT NULL AND NOT regexp_matches(text, '^\\s*/')),
b AS (SELECT *, CASE WHEN tokens <= 15 THEN '1' WHEN tokens <= 50 THEN '2' WHEN tokens <= 256 THEN '3' ELSE '-' END
      AS bucket FROM t)
SELECT conv_id, turn, tokens, bucket, '|0|' || bucket || '|' || text || '</s>|1|1|' AS prompt FROM b
"""

CONVERSATION_CONTEXT_SQL = f"""
WITH p AS (SELECT conv_id, turn, 1 AS is_user, prompt AS piece FROM ({FORMAT_PROMPTS_SQL})),
r AS (SELECT conv_id, turn, 0 AS is_user, text || '</s>' AS piece
      FROM (SELECT DISTINCT * FROM conversations) WHERE role = 'assistant'),
x AS (SELECT * FROM p UNION ALL SELECT * FROM r),
o AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, is_user DESC, piece) AS o FROM x),
u AS (SELECT *, sum(is_user) OVER (PARTITION BY conv_id ORDER BY o ROWS UNBOUNDED PRECEDING) AS u FROM o),
v AS (SELECT *, (u - 1) // 10 AS win FROM u WHERE u > 0)
SELECT a.conv_id, a.turn, CAST(a.u AS INTEGER) AS user_turn,
       coalesce((SELECT string_agg(b.piece, '' ORDER BY b.o) FROM v b
                 WHERE b.conv_id IS NOT DISTINCT FROM a.conv_id AND b.win = a.win AND b.o < a.o), '') || a.piece
         AS context
FROM v a WHERE a.is_user = 1
"""
