"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")
_checkpoint_lock = threading.Lock()

# Settings every job relies on: adaptive execution (coalescing and skew-join splitting),
# UTC session time and Arrow transfer for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep streaming state below this folder, so on a cluster it
    must be shared storage. A session that names none falls back to ``_checkpoints`` below
    its SQL warehouse, which is the session's other shared location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc = spark.sparkContext
    # Set once per context: every call would otherwise start a new subfolder, and fold
    # jobs running side by side share the context.
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return a DataFrame over it.

    Used between the rounds of iterative jobs, where plans would otherwise grow with every
    round; a lost executor then recomputes from the checkpoint, not from the first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def fold_parallelism(spark: SparkSession, default: int = 3) -> int:
    """How many folds a cross-validated job fits at once: ``tessera.fold.parallelism``.

    Every concurrent fit caches its own training rows, so on inputs close to the cluster's
    memory set it to 1 (one fold after another)."""
    return max(1, int(spark.conf.get("tessera.fold.parallelism", str(default))))


def _activate(spark: SparkSession) -> None:
    # Plans remember the JVM's active session of the thread that builds them, and a new
    # Python thread's JVM peer starts without one; pandas-backed plan nodes need it.
    SparkSession._get_j_spark_session_class(spark._jvm).setActiveSession(spark._jsparkSession)


def run_side_by_side(spark: SparkSession, fn: Callable[[T], R], items: Iterable[T], parallelism: int) -> list[R]:
    """``[fn(x) for x in items]`` with up to ``parallelism`` calls running at once.

    Each call submits its own Spark jobs (as ``CrossValidator(parallelism=...)`` does for
    its fits), so small per-fold fits overlap instead of leaving the cluster idle between
    their many short jobs. Every worker thread makes ``spark`` its active session first.
    Results keep the order of ``items``.
    """
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items)), initializer=_activate,
                            initargs=(spark,)) as pool:
        return list(pool.map(fn, items))
