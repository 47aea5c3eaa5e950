"""Structured Streaming forms of the stateful jobs.

Each builder takes a streaming DataFrame (plus static lookups) and returns a streaming
DataFrame; :func:`run_to_table` drives it into a Parquet table with a checkpoint, so a
stopped job restarts where it left off with exactly-once output. State is kept per key
with ``applyInPandasWithState``; within a micro-batch each key's rows are sorted, and rows
at or before the key's last processed position are dropped (and counted where asked).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators.sequences import CONTEXT_RESET, EOS, is_command, length_bucket, token_count


def _arrays(batches: Iterator[pd.DataFrame], names: Sequence[str]) -> dict[str, np.ndarray]:
    """The columns of all batches of a key."""
    parts = [[batch[name].to_numpy() for name in names] for batch in batches]
    return {name: values[0] if len(values) == 1 else np.concatenate(values) for name, values in zip(names, zip(*parts))}


# --- bids -----------------------------------------------------------------------------

_BID_OUT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("who_try_to_buy", T.LongType()), T.StructField("bid_cents", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("status", T.StringType())])
_BID_STATE = T.StructType([T.StructField("max_ok_cents", T.LongType()), T.StructField("last_id", T.LongType())])


def _judge_bids(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    max_ok, last_id = (state.get if state.exists else (None, None))
    # Plain arrays: most lots have a few new bids, and table operations would cost far more than judging those.
    new = _arrays(batches, ("id", "item_id", "who_try_to_buy", "bid_cents", "created_at", "active", "known", "eligible"))
    at = np.unique(new["id"], return_index=True)[1]
    if last_id is not None:
        at = at[new["id"][at] > last_id]
    if not len(at):
        return
    new = {name: values[at] for name, values in new.items()}
    bid = new["bid_cents"].astype("int64")
    eligible, closed, unknown = new["eligible"].astype(bool), ~new["active"].astype(bool), ~new["known"].astype(bool)
    floor = np.iinfo("int64").min if max_ok is None else max_ok
    masked = np.where(eligible, bid, np.iinfo("int64").min)
    prior = np.maximum(np.concatenate([[floor], np.maximum.accumulate(masked)[:-1]]), floor)
    has_prior = prior != np.iinfo("int64").min
    invalid = (bid <= 0) | (has_prior & (bid <= prior))
    status = np.where(closed, "trading closed", np.where(unknown, "unknown bidder",
                      np.where(invalid, "invalid value of bid", "ok")))
    ok_bids = bid[status == "ok"]
    new_max = max_ok if len(ok_bids) == 0 else int(max(ok_bids.max(), floor))
    state.update((new_max, int(np.nanmax(new["id"]))))
    yield pd.DataFrame({"id": new["id"], "item_id": new["item_id"], "who_try_to_buy": new["who_try_to_buy"],
                        "bid_cents": bid, "created_at": new["created_at"], "status": status})


def bid_intake_stream(attempts: DataFrame, lots: DataFrame, members: DataFrame) -> DataFrame:
    """Judge arriving bid attempts: per-lot state holds the highest accepted bid (in cents)
    and the last processed id, so a re-delivered id produces no second row."""
    status = lots.select(F.col("id").alias("__lot"), (F.col("is_active") == "active").alias("active"))
    known = members.select(F.col("id").alias("__m"), F.lit(True).alias("known"))
    j = (attempts.join(status, attempts.item_id == status["__lot"], "left")
         .join(known, attempts.who_try_to_buy == known["__m"], "left")
         .select("id", "item_id", "who_try_to_buy", (F.col("bid") * 100).cast("long").alias("bid_cents"),
                 "created_at", F.coalesce("active", F.lit(False)).alias("active"),
                 F.coalesce("known", F.lit(False)).alias("known")))
    j = j.withColumn("eligible", F.col("active") & F.col("known"))
    judged = j.groupBy("item_id").applyInPandasWithState(
        _judge_bids, _BID_OUT, _BID_STATE, "append", GroupStateTimeout.NoTimeout)
    return judged.select("id", "item_id", "who_try_to_buy",
                         (F.col("bid_cents") / 100).cast("decimal(11,2)").alias("bid"), "created_at", "status")


# --- gesture journal ------------------------------------------------------------------

_JOURNAL_OUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("user_id", T.LongType()), T.StructField("seq", T.IntegerType()),
    T.StructField("label", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("capture", T.StringType()), T.StructField("dropped", T.LongType())])
_JOURNAL_STATE = T.StructType([
    T.StructField("last_label", T.StringType()), T.StructField("seq", T.IntegerType()),
    T.StructField("triggers", T.IntegerType()), T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("last_event", T.LongType()), T.StructField("dropped", T.LongType())])


_NO_TIME = np.iinfo("int64").min  # how a missing time reads as a number


def _journal_fn(no_detection: str, trigger: str, capture_prefix: str):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            last_label, seq, triggers, last_ts, last_event, dropped = state.get
        else:
            last_label, seq, triggers, last_ts, last_event, dropped = None, 0, 0, None, None, 0
        new = _arrays(batches, ("ts", "event_id", "event_type"))
        frames = {(None if ts == _NO_TIME else ts, None if event_id != event_id else event_id, label)
                  for ts, event_id, label in zip(new["ts"].astype("datetime64[ns]").astype("int64").tolist(), new["event_id"].tolist(), new["event_type"].tolist())}
        last_ts = None if last_ts is None else pd.Timestamp(last_ts).value
        rows = []
        newly_dropped = 0
        for ts, event_id, label in sorted(frames, key=lambda frame: [(value is not None, value) for value in frame]):
            if last_ts is not None and ts is not None and (ts < last_ts or ts == last_ts and None not in (event_id, last_event) and event_id <= last_event):
                newly_dropped += 1
                continue
            last_ts, last_event = ts, event_id
            if label is None or label == no_detection:
                continue
            if label != last_label:
                seq += 1
                capture = None
                if label == trigger:
                    triggers += 1
                    capture = f"{capture_prefix}{trigger}___{triggers}.png"
                rows.append(("entry", key[0], seq, label, None if ts is None else pd.Timestamp(ts), capture, None))
                last_label = label
        if newly_dropped:
            dropped += newly_dropped
            rows.append(("dropped", key[0], None, None, None, None, dropped))
        state.update((last_label, seq, triggers, None if last_ts is None else pd.Timestamp(last_ts), last_event, dropped))
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in _JOURNAL_OUT.fields])

    return run


def gesture_journal_stream(frames: DataFrame, no_detection: str = "error", trigger: str = "purchase",
                           capture_prefix: str = "palm_") -> DataFrame:
    """Label-change journal on arriving frames; state per session is the last emitted label,
    the entry and trigger counters and the last processed ``(ts, event_id)``. Output rows of
    kind ``entry`` are journal lines; kind ``dropped`` carries the running count of
    out-of-order rows for the session."""
    f = frames.select("user_id", "ts", "event_id", "event_type")
    return f.groupBy("user_id").applyInPandasWithState(
        _journal_fn(no_detection, trigger, capture_prefix), _JOURNAL_OUT, _JOURNAL_STATE, "append",
        GroupStateTimeout.NoTimeout)


# --- chat contexts --------------------------------------------------------------------

_CHAT_OUT = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("user_turn", T.IntegerType()), T.StructField("context", T.StringType())])
_CHAT_STATE = T.StructType([
    T.StructField("user_turns", T.IntegerType()), T.StructField("history", T.StringType()),
    T.StructField("last_turn", T.LongType())])


def _chat_fn(reset: int):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        u, history, last_turn = state.get if state.exists else (0, "", None)
        pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates(["row_hash", "turn", "is_user", "piece"])
        pdf = pdf.sort_values(
            ["turn", "is_user", "piece"], ascending=[True, False, True], na_position="first").reset_index(drop=True)
        out = []
        for turn, is_user, piece in zip(pdf["turn"], pdf["is_user"], pdf["piece"]):
            if last_turn is not None and turn is not None and turn <= last_turn:
                continue
            if is_user:
                u += 1
                if (u - 1) % reset == 0:
                    history = ""
                out.append((key[0], turn, u, history + piece))
                history += piece
            elif u > 0:
                history += piece
        if len(pdf):
            turns = pdf["turn"].dropna()
            if len(turns):
                last_turn = int(max(turns.max(), last_turn if last_turn is not None else turns.max()))
        state.update((u, history, last_turn))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in _CHAT_OUT.fields])

    return run


def chat_context_stream(messages: DataFrame, reset: int = CONTEXT_RESET, eos: str = EOS) -> DataFrame:
    """Conversation contexts on arriving messages; state per conversation is the user-turn
    counter, the current window's history and the last processed turn. A message repeated
    verbatim counts once (its whole-row hash travels with the piece)."""
    text = F.col("text")
    user = (F.col("role") == "user") & text.isNotNull() & ~is_command("text")
    prompt = F.concat(F.lit("|0|"), length_bucket(token_count("text")), F.lit("|"), text, F.lit(eos), F.lit("|1|1|"))
    pieces = messages.select(
        "conv_id", "turn", user.alias("is_user"), F.xxhash64(*messages.columns).alias("row_hash"),
        F.when(user, prompt).when(F.col("role") == "assistant", F.concat(text, F.lit(eos))).alias("piece")
    ).where(F.col("piece").isNotNull())
    return pieces.groupBy("conv_id").applyInPandasWithState(
        _chat_fn(reset), _CHAT_OUT, _CHAT_STATE, "append", GroupStateTimeout.NoTimeout)


def run_to_table(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Process everything currently available into a Parquet table (exactly once through
    the checkpoint), then stop. Calling it again later resumes from the checkpoint."""
    q = (stream.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
