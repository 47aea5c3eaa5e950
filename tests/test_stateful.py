"""State functions of the streams on many small groups, against plain loops over one row at a time."""

from __future__ import annotations

import random

import pandas as pd

from tessera.streaming import stateful


class State:
    """Keeps what a group's function stores between its calls."""

    def __init__(self):
        self.get = None

    exists = property(lambda self: self.get is not None)

    def update(self, value):
        self.get = value


def _waves(rows: list[tuple], columns: list[str], draw: random.Random):
    """The rows in three calls of one or two tables each."""
    for part in (rows[:5], rows[5:6], rows[6:]):
        cut = draw.randrange(len(part))
        yield [pd.DataFrame(p, columns=columns) for p in (part[:cut], part[cut:]) if p]


def test_bids_of_small_lots_are_judged_as_one_by_one():
    draw = random.Random(3)
    columns = ["id", "item_id", "who_try_to_buy", "bid_cents", "created_at", "active", "known", "eligible"]
    for _ in range(40):
        bids = [(i, 7, 1, draw.randrange(-50, 900), pd.Timestamp(2024, 1, 1 + i), True, known, known)
                for i in range(12) for known in [draw.random() < 0.8]]
        expected, best = [], None
        for i, _, _, cents, _, _, known, _ in bids:
            good = cents > 0 and (best is None or cents > best)
            expected.append((i, "unknown bidder" if not known else "ok" if good else "invalid value of bid"))
            best = cents if known and good else best
        again = bids[:6] + bids[2:4] + bids[6:] + bids[:1]  # some are delivered twice
        state, found = State(), []
        for wave in _waves(again, columns, draw):
            for out in stateful._judge_bids((7,), iter(wave), state):
                found += zip(out["id"], out["status"])
        assert found == expected


def test_journal_of_short_sessions_counts_late_and_missing_times():
    columns = ["user_id", "ts", "event_id", "event_type"]
    at = lambda minute: pd.Timestamp(2024, 1, 1, 0, minute)
    waves = [[(1, at(2), 5, "view"), (1, at(1), 4, "purchase"), (1, at(1), 4, "purchase")],
             [(1, at(2), 5, "click"), (1, at(1), 9, "view"), (1, at(2), 6, None), (1, at(3), 1, "purchase")],
             [(1, at(3), 1, "view"), (1, at(4), 0, "error"), (1, at(5), 0, "purchase"), (1, at(6), 0, "view")]]
    run, state, found = stateful._journal_fn("error", "purchase", "palm_"), State(), []
    for wave in waves:
        for out in run((1,), iter([pd.DataFrame(wave, columns=columns)]), state):
            found += [(r.kind, r.ts if r.kind == "entry" else r.dropped, r.capture) for r in out.itertuples()]
    assert found == [
        ("entry", at(1), "palm_purchase___1.png"), ("entry", at(2), None),
        ("entry", at(3), "palm_purchase___2.png"), ("dropped", 2, None),
        ("entry", at(6), None), ("dropped", 3, None)]
