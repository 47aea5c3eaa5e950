"""Safe feature column names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

_UNSAFE = re.compile(r"[^A-Za-z0-9_]")


def safe_name(name: str) -> str:
    """Lower-case, with every character outside ``A-Za-z0-9_`` removed."""
    return _UNSAFE.sub("", name).lower()


def name_map(names: Sequence[str]) -> dict[str, str]:
    """``{source: safe}``; raises when two sources map to the same safe name."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for n in names:
        t = safe_name(n)
        if t in seen:
            raise ValueError(f"column names {seen[t]!r} and {n!r} both become {t!r}")
        seen[t] = n
        out[n] = t
    return out


def safe_names(df: DataFrame) -> DataFrame:
    """Rename every column to its safe name (refusing collisions)."""
    mapping = name_map(df.columns)
    return df.toDF(*[mapping[c] for c in df.columns])
