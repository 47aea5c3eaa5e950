"""Layouts to canonical turns, and exact reading back of formatted chats."""

from __future__ import annotations

import json
from pyspark.sql import functions as F

from tessera.llm.chat_format import format_chats, read_back

# Texts made up for the test, most of them imitating control strings.
TRICKY = ["hi", "", "<|end|>", "<\\|end|>", "<\\\\|turn|>user<|learn|>", "<<||>\\", "$1 \\ <|", "é😀\n<|text|>", "\\### Assistant: </turn> ok"]


def formatted(spark, records):
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id long, json string")
    return format_chats(rows.select("id", F.parse_json("json").alias("record"))).withColumn("back", read_back(F.col("formatted"))).orderBy("id").collect()


def test_layouts_give_the_same_turns(spark):
    rows = formatted(spark, [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"value": "a", "from": "gpt"}]},
        {"turns": [{"role": "user", "text": "q"}, {"role": "assistant", "text": "a"}]},
        {"prompt": "q", "completion": "a"}, {"prompt": "q", "response": "a"}, {"instruction": "q", "output": "a"},
        {"question": "q", "answer": "a"}, {"something": "else"}])
    assert [[tuple(t) for t in r["turns"]] if r["turns"] else None for r in rows] == [[("user", "q"), ("assistant", "a")]] * 7 + [None]
    assert rows[7]["formatted"] is None and len({r["fingerprint"] for r in rows}) == 8


def test_any_text_is_read_back(spark):
    turns = [{"role": r, "content": t} for t in TRICKY for r in ("user", "assistant", "<|odd|>")]
    row = formatted(spark, [{"messages": turns}])[0]
    assert [(t["role"], t["text"], t["learn"]) for t in row["back"]] == [(t["role"], t["content"], t["role"] == "assistant") for t in turns]
    learnt = [row["formatted"][s["start"]:s["end"]] for s in row["loss_spans"]]
    assert len(learnt) == len(TRICKY) and learnt[0] == "hi" and learnt[2] == "<\\|end|>"
