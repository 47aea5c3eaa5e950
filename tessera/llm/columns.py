"""Column expressions and table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_dir

BLANKS = r"[\x20\x09-\x0D]+"
BROADCAST_ROWS = 100_000
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(column: str = "text") -> Column:
    """The text, a null one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def blank_words(text: Column) -> Column:
    """The words between blanks (space, tab, line breaks), in order."""
    return F.array_remove(F.split(text, BLANKS, -1), "")


def _sums(values: Column, first: Column) -> Column:
    zero = F.struct(first.cast("int").alias("total"), F.array().cast("array<int>").alias("seen"))
    return F.aggregate(
        values, zero,
        lambda acc, x: F.struct((acc["total"] + x).cast("int").alias("total"),
                                F.concat(acc["seen"], F.array((acc["total"] + x).cast("int"))).alias("seen")),
        lambda acc: acc["seen"])


def running_totals(values: Column, block: int = 256) -> Column:
    """Running sums of a non-empty array of ints.

    Appending copies the array built so far, so the sums are built per block of ``block``
    items and then joined; a row with very many items stays far from quadratic work."""
    def joined(v: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(v), F.lit(block))
        totals = F.transform(starts, lambda s: F.aggregate(F.slice(v, s, F.lit(block)), F.lit(0), lambda a, x: a + x))
        offsets = let(totals, lambda t: F.zip_with(_sums(t, F.lit(0)), t, lambda end, x: end - x))
        return F.flatten(F.zip_with(starts, offsets, lambda s, o: _sums(F.slice(v, s, F.lit(block)), o)))
    return let(values, joined)


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, end, value>>`` in code points.

    ``text`` must be a plain column, as it is named more than once."""
    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        steps = F.zip_with(gaps, values, lambda g, v: F.char_length(g) + F.char_length(v))
        return F.zip_with(running_totals(steps), values, lambda end, v: F.struct(
            (end - F.char_length(v)).alias("start"), end.alias("end"), v.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda values: F.when(F.size(values) > 0, located(values)).otherwise(none))


def stored(table: DataFrame) -> DataFrame:
    """``table`` written below the shared checkpoint folder and read back.

    Unlike a checkpoint it keeps columns apart and tells its true size, which matters to tables
    that are joined round after round. A lost executor costs no more than a reread."""
    spark = table.sparkSession
    path = scratch_dir(spark, "table")
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def distilled(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build()``, stored, without the tables that ``build`` stored on its way.

    For work of many steps whose result is small: what the steps wrote is deleted."""
    made: list[str] = []
    outer = _passing.set(made)
    try:
        try:
            table = build()
        finally:
            _passing.reset(outer)
        return stored(table)
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def joinable(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` made ready for a lookup join from a much larger side.

    It is materialised and counted: up to ``rows`` rows it is broadcast, beyond that the join
    shuffles both sides and adaptive execution splits hot keys. The result is the same."""
    table = stored(table)
    return F.broadcast(table) if table.count() <= rows else table
