r"""Chat records of many layouts as one training format.

A record is a VARIANT. The nested field paths of its value are hashed into a fingerprint,
which selects a declarative mapping from that layout (message lists, instruction, prompt or
question pairs) to canonical turns of role and text. New layouts are new rows of ``LAYOUTS``.

Turns are written as ``<|turn|>role<|text|>text<|end|>``; text to be learnt follows
``<|learn|>`` instead. Inside roles and texts, ``<|`` gains a backslash (``<\|``), and one that
already has some gains another, so no text can hold a control string and reading back restores
it exactly.

Null texts and roles are empty. A record of an unknown layout has null turns and text.
"""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import running_totals

TURN, TEXT, LEARN, END = "<|turn|>", "<|text|>", "<|learn|>", "<|end|>"
TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """``example`` has the fields of the layout. Either ``turns`` is the path of a list whose
    items hold ``role`` and ``text``, or ``pairs`` lists (role, field) in speaking order."""

    example: dict[str, Any]
    turns: str = ""
    role: str = ""
    text: str = ""
    pairs: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout({"messages": [{"role": "", "content": ""}]}, "messages", "role", "content"),
    Layout({"turns": [{"role": "", "text": ""}]}, "turns", "role", "text"),
    Layout({"conversations": [{"from": "", "value": ""}]}, "conversations", "from", "value"),
    Layout({"instruction": "", "input": "", "output": ""}, pairs=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout({"instruction": "", "output": ""}, pairs=(("user", "instruction"), ("assistant", "output"))),
    Layout({"system": "", "prompt": "", "response": ""}, pairs=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout({"prompt": "", "response": ""}, pairs=(("user", "prompt"), ("assistant", "response"))),
    Layout({"prompt": "", "completion": ""}, pairs=(("user", "prompt"), ("assistant", "completion"))),
    Layout({"question": "", "answer": ""}, pairs=(("user", "question"), ("assistant", "answer"))),
)
#: Names by which sources call the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _shape(value: Any) -> str:
    if isinstance(value, dict):
        return "OBJECT<" + ", ".join(k + _shape(value[k]) for k in sorted(value)) + ">"
    return f"ARRAY<{_shape(value[0])}>" if isinstance(value, list) else ""


def fingerprint(record: Column) -> Column:
    """Hash of the record's nested field paths, whatever the types of their values."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?=OBJECT|ARRAY)|: [A-Z]+(\(\d+,\d+\))?", "")
    return F.xxhash64(paths)


def canonical_turns(record: Column) -> Column:
    """The record's turns as ``array<struct<role, text>>``; null if its layout is unknown."""
    def turns(layout: Layout) -> Column:
        if layout.pairs:
            return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(
                F.variant_get(record, f"$.{field}", "string"), F.lit("")).alias("text")) for role, field in layout.pairs])
        items = F.variant_get(record, f"$.{layout.turns}", f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
        names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.transform(items, lambda t: F.struct(
            F.coalesce(F.get(F.map_values(F.map_filter(names, lambda k, _: k == t[layout.role])), F.lit(0)) if layout.role == "from" else t[layout.role],
                       t[layout.role], F.lit("")).alias("role"), F.coalesce(t[layout.text], F.lit("")).alias("text")))
    found = F.lit(None).cast(TURNS)
    for layout in reversed(LAYOUTS):
        found = F.when(F.col("fingerprint") == F.xxhash64(F.lit(_shape(layout.example))), turns(layout)).otherwise(found)
    return found


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Adds ``fingerprint``, ``turns``, ``formatted`` and ``loss_spans``: the code points of
    ``formatted`` (start, end) that hold text to be learnt, which is what assistants say."""
    chats = records.withColumn("fingerprint", fingerprint(F.col(record)))
    chats = chats.withColumn("turns", canonical_turns(F.col(record)))
    pieces = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("learn"), escape(t["text"]).alias("body"),
        F.concat(F.lit(TURN), escape(t["role"]), F.when(t["role"] == "assistant", LEARN).otherwise(TEXT)).alias("head")))
    chats = chats.withColumn("pieces", pieces)
    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    ends = running_totals(F.transform("pieces", lambda p: F.char_length(p["head"]) + F.char_length(p["body"]) + len(END)))
    spans = F.filter(F.zip_with("pieces", ends, lambda p, end: F.when(p["learn"], F.struct(
        (end - len(END) - F.char_length(p["body"])).alias("start"), (end - len(END)).alias("end")))), lambda s: s.isNotNull())
    return chats.withColumns({"formatted": whole, "loss_spans": F.when(F.size("pieces") > 0, spans)}).drop("pieces")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted chat as ``array<struct<role, text, learn>>``."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda t: t != "")

    def turn(t: Column) -> Column:
        parts = F.split(t, r"<\|(?:text|learn|end)\|>", -1)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"), t.contains(LEARN).alias("learn"))
    return F.transform(turns, turn)


def chat_records(rows: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as one record per conversation, in order of turn.

    Rows that repeat a turn are turns of their own, in order of role and text."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    messages = F.transform("said", lambda s: F.struct(s["role"].alias("role"), s["text"].alias("content")))
    return grouped.select("conv_id", F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Formats conversations given by rows and reports, per conversation, what reading the
    formatted text back gives."""
    chats = format_chats(chat_records(rows)).select("conv_id", "formatted")
    chats = chats.withColumn("back", read_back(F.col("formatted")))
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("back", lambda t: t["learn"]), lambda t: t["text"]), "")
    return chats.select("conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
