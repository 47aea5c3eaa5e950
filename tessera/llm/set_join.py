"""Documents whose sets of word shingles overlap: an exact Jaccard join.

Documents with the same set are one class from the start; classes are compared as follows.

1. Tiles. Two sets of a given size band that are similar enough differ in at most ``k``
   shingles. Each set is dealt into more than ``k`` buckets by hash, so similar sets agree
   completely in at least a few buckets: a tile holds the sets that agree in one bucket of one
   band. No similar pair is without a common tile, and unlike a single shingle, a whole bucket
   is rarely shared by chance.
2. Bitmaps. Each set has a bitmap of hashed parities, one to two bits for each shingle. Bits in
   which two bitmaps differ are shingles in which the sets differ, which bounds their overlap
   from above.
3. Sorted arrays. What the bound leaves is intersected exactly.

Groups are found without listing their pairs. First every set is compared with the most similar
of the sets that lead its tiles, and once more with one that is still in another group, which
joins nearly all of a large group of copies. Then the sets of a tile that are still in different
groups are compared, large tiles in blocks that go to different tasks. Bitmaps tell which sets
have a possible partner at all; only those are compared exactly, and a tile gives no more links
than join its groups. No link between groups is missed, and nothing is capped.

Texts without words have no shingles and link with nothing. A text with fewer words than a
shingle is one shingle of them all. Rows that share an id keep their own sets, and so do
rows without one; a null id never names a group that has another. Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import distilled, joinable, stored, whole_text
from tessera.llm.components import components
from tessera.llm.words import Separators, mix, pieces, split_words, windows
from tessera.sources.tables import read_table

BAND_RATIO = 1.3
EMPTY_BUCKETS = 2
COMMON_TILES = 3
BLOCK_SETS = 2048
BLOCK_SHINGLES = 1 << 21
LEAD_ROUNDS = 2
NO_ID = -(1 << 63)


class Similarity(NamedTuple):
    """Shingles of ``width`` words; linked when 100 * overlap >= ``percent`` * union."""

    width: int
    percent: int


class Band(NamedTuple):
    """Sizes from ``least`` up to the next band's; ``buckets`` is 0 where only equal sets link."""

    least: int
    buckets: int


@cache
def bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First size and number of buckets of each band. The smaller of two linked sets has ``s``
    shingles, and they differ in at most ``s * (100 - percent) / percent``."""
    found, size = [], 1
    while size < 1 << 32:
        after = max(size + 1, int(size * BAND_RATIO))
        differ = (after - 1) * (100 - percent) // percent
        found.append(Band(size, differ + EMPTY_BUCKETS + COMMON_TILES if differ else 0))
        size = after
    return np.array([b.least for b in found]), np.array([b.buckets for b in found])


class Sets(NamedTuple):
    """Shingle sets of some texts: sorted ``shingles`` of all, each text's part begins at
    ``first``, and ``id`` identifies each text's set."""

    shingles: np.ndarray
    text: np.ndarray
    first: np.ndarray
    id: np.ndarray


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Sets:
    words = split_words(data, bounds, Separators.BLANKS)
    hashes, at = windows(words, width, short=True)
    text = words.text[at]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    first = np.searchsorted(text, np.arange(len(bounds)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    return Sets(hashes, text, first, mix(sums[first[1:]] - sums[first[:-1]]).astype(np.int64))


def _key() -> dict[str, Column]:
    """``doc_id`` and ``copy``, alike only in rows with the same id and text. ``doc_id`` is never
    null, so that it can be joined."""
    return {"doc_id": F.coalesce("doc_id", F.lit(NO_ID)), "copy": F.xxhash64(F.col("doc_id").isNull(), whole_text())}


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(*(column.alias(name) for name, column in _key().items()), whole_text().alias("text"))


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, copy, n_shingles, set`` of every document; ``set`` is null where there are none."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in pieces(batch.column(2)):
                sets = shingle_sets(data, bounds, width)
                n = np.diff(sets.first)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[lo:hi], "copy": batch.column(1)[lo:hi], "n_shingles": n, "set": pa.array(sets.id, mask=n == 0)})
    return _keyed(docs).mapInArrow(measure, "doc_id long, copy long, n_shingles long, set long")


def bucket_keys(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(key, text)``: the tiles of every set."""
    least, buckets = bands(percent)
    size = np.diff(sets.first)
    top = np.searchsorted(least, size, "right") - 1
    low = np.searchsorted(least, -(-size * percent // 100), "right") - 1
    keys, texts = [], []
    for step in range(int((top - low).max(initial=-1)) + 1):
        band = top - step
        n = np.where((band >= low) & (size > 0), buckets[band], 0)
        base = np.concatenate([[0], np.cumsum(n)])
        used = n[sets.text] > 0
        text = sets.text[used]
        slot = base[text] + ((sets.shingles[used] >> np.uint64(32)) % n[text].astype(np.uint64)).astype(np.int64)
        held = np.zeros(base[-1], np.uint64)
        np.add.at(held, slot, mix(sets.shingles[used] ^ np.uint64(0x5851F42D4C957F2D)))
        owner = np.repeat(np.arange(len(n)), n)
        empty = np.bincount(slot, minlength=base[-1]) == 0
        # At least EMPTY_BUCKETS + COMMON_TILES buckets of similar sets agree: empty ones, which
        # many sets share, only matter to sets that have more than EMPTY_BUCKETS of them.
        keep = ~empty | (np.bincount(owner[empty], minlength=len(n)) > EMPTY_BUCKETS)[owner]
        place = (band[owner] << 32) + np.arange(base[-1]) - base[owner]
        keys.append(mix(held + mix(place.astype(np.uint64)))[keep])
        texts.append(owner[keep])
    return (np.concatenate(keys), np.concatenate(texts)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def shared_tiles(docs: DataFrame, like: Similarity) -> DataFrame:
    """``tile, set, lead`` of all tiles with more than one set; ``lead`` is the tile's first set.

    Copies within a task give their tiles once. Tiles are streamed in order, so one that holds a
    large part of all sets takes no memory."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, bounds in pieces(batch.column(0)):
                sets = shingle_sets(data, bounds, like.width)
                new = np.zeros(len(sets.id), bool)
                new[np.unique(sets.id, return_index=True)[1]] = True
                new &= ~np.isin(sets.id, seen)
                seen = np.concatenate([seen, sets.id[new]])
                key, text = bucket_keys(sets, like.percent)
                key, text = key[new[text]], text[new[text]]
                yield pa.RecordBatch.from_pydict({"tile": key.astype(np.int64), "set": sets.id[text]})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, sets, lead, joined = np.zeros(0, np.int64), np.zeros(0, np.int64), None, False
        row = lambda t, s, first: pa.RecordBatch.from_pydict({"tile": t, "set": s, "lead": first})
        for batch in batches:
            tile, sets = (np.concatenate([old, c.to_numpy()]) for old, c in zip((tile, sets), batch.columns, strict=True))
            if not len(tile):
                continue
            new = np.ones(len(tile), bool)
            new[1:] = (tile[1:] != tile[:-1]) | (sets[1:] != sets[:-1])
            tile, sets = tile[new], sets[new]
            same = tile[1:] == tile[:-1]
            start = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(tile)), 0))
            first = sets[start]
            if lead is not None:
                first[start == 0] = lead
            out = np.concatenate([[joined], same]) | np.concatenate([same, [False]])
            yield row(tile[:-1][out[:-1]], sets[:-1][out[:-1]], first[:-1][out[:-1]])
            tile, sets, lead, joined = tile[-1:], sets[-1:], first[-1], bool(out[-1])
        if joined:
            yield row(tile, sets, np.array([lead]))
    dealt = docs.select("text").mapInArrow(deal, "tile long, set long")
    parts = dealt.repartition("tile").sortWithinPartitions("tile", "set")
    return stored(parts.mapInArrow(shared, "tile long, set long, lead long"))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles that hash to each bit, one to two bits a shingle. Its length is a
    power of two, so a longer one folds into a shorter one."""
    size = 1 << max(int(len(shingles) - 1).bit_length() - 6, 2)
    bits = np.zeros(size, np.uint64)
    np.bitwise_xor.at(bits, (shingles >> np.uint64(6)) & np.uint64(size - 1), np.uint64(1) << (shingles & np.uint64(63)))
    return bits


def folded(bitmaps: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` words for each of the ``bitmaps``, none of which is shorter."""
    rows = np.empty((len(bitmaps), size), np.uint64)
    lengths = np.array([len(b) for b in bitmaps])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows[at] = np.bitwise_xor.reduce(np.frombuffer(b"".join(bitmaps[at]), np.uint64).reshape(len(at), -1, size), axis=1)
    return rows


def set_data(docs: DataFrame, first: DataFrame, sets: DataFrame, width: int, bitmaps: bool) -> DataFrame:
    """``set, n, data`` of the chosen ``sets``: their bitmaps, or else their sorted shingles.

    ``first`` names one document of each set, and only those texts are read."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in pieces(batch.column(1)):
                found = shingle_sets(data, bounds, width)
                good = np.flatnonzero(found.id == batch.column(0)[lo:hi].to_numpy())
                parts = (found.shingles[found.first[i]:found.first[i + 1]] for i in good)
                yield pa.RecordBatch.from_pydict({"set": found.id[good], "n": np.diff(found.first)[good],
                                                  "data": pa.array([(bitmap(x) if bitmaps else x).tobytes() for x in parts], pa.binary())})
    chosen = joinable(first.join(sets.select("set").distinct(), "set").select("set", "doc_id", "copy"))
    rows = _keyed(docs).join(chosen, ["doc_id", "copy"]).select("set", "text")
    return stored(rows.mapInArrow(collect, "set long, n long, data binary").dropDuplicates(["set"]))


def _with_data(pairs: DataFrame, data: DataFrame) -> DataFrame:
    side = lambda s: data.select(F.col("set").alias(s), F.col("n").alias(f"n_{s}"), F.col("data").alias(f"data_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def near_pairs(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that bitmaps don't rule out, with the bits that ``differ``."""
    @F.arrow_udf("long")
    def differ(a: pa.Array, b: pa.Array) -> pa.Array:
        both = (np.array([x.as_py(), y.as_py()], object) for x, y in zip(a, b, strict=True))
        rows = (folded(x, min(map(len, x)) // 8) for x in both)
        return pa.array([int(np.bitwise_count(x ^ y).sum()) for x, y in rows], pa.int64())
    near = _with_data(pairs, bitmaps).select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), differ("data_a", "data_b").alias("differ"))
    return stored(near.filter((100 + percent) * F.col("differ") <= (100 - percent) * F.col("total")).select("a", "b", "differ"))


def linked(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets overlap enough."""
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        sides = ([np.frombuffer(x.as_py(), np.uint64) for x in side] for side in (a, b))
        return pa.array([overlap_enough(x, y, percent) for x, y in zip(*sides, strict=True)], pa.bool_())
    return stored(_with_data(pairs, shingles).filter(similar("data_a", "data_b")).select("a", "b"))


def overlap_enough(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def open_cells(tiles: DataFrame, roots: DataFrame, first: DataFrame) -> DataFrame:
    """``cell, left, alone, set, root``: the sets to compare, of tiles that hold several groups.

    Similar sets share at least ``COMMON_TILES`` tiles, so each set can leave out all but one of
    that many, and leaves out its largest. A tile of many or long sets is cut into blocks, and
    every two blocks meet in a cell of their own: those on its ``left`` meet the others, and in a
    cell that is ``alone`` all meet each other."""
    grouped = tiles.join(roots, F.col("set") == F.col("node"), "left").select("tile", "set", F.coalesce("root", "set").alias("root"))

    def several(rows: DataFrame, *also: Column) -> DataFrame:
        found = rows.groupBy("tile").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"), *also)
        return found.filter("low <> high").drop("low", "high")
    largest = Window.partitionBy("set").orderBy(F.desc("n"), "tile")
    rows = grouped.join(several(grouped), "tile").join(first.select("set", "n_shingles"), "set")
    rows = stored(rows.withColumn("place", F.row_number().over(largest)).filter(F.col("place") >= COMMON_TILES).drop("n", "place"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    rows = rows.join(several(rows, F.sum("n_shingles").alias("total")).select("tile", blocks.alias("blocks")), "tile")
    cells = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.least("block", j).alias("i"), F.greatest("block", j).alias("j"))))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int")).select("tile", "block", "set", "root", cells.alias("at"))
    return rows.select(F.xxhash64("tile", "at.i", "at.j").alias("cell"), (F.col("block") == F.col("at.i")).alias("left"),
                       (F.col("at.i") == F.col("at.j")).alias("alone"), "set", "root")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of one or more whole cells at a time, from rows sorted by cell."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        now = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        held = {c: np.concatenate([held[c], v]) for c, v in now.items()} if held else now
        last = np.searchsorted(held["cell"], held["cell"][-1])
        if last:
            yield {c: v[:last] for c, v in held.items()}
        held = {c: v[last:] for c, v in held.items()}
    if held:
        yield held


def near_places(rows: dict[str, np.ndarray], bits: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of sets that meet in a cell, are in different groups and pass the bitmap bound.

    Each row is compared with the next, then with the one after it, and so on to its cell's end;
    groups that are joined meanwhile (``root``) are not compared again."""
    cell, root, left, n = (rows[c] for c in ("cell", "root", "left", "n"))
    i, step = np.arange(len(cell) - 1), 1
    while len(i):
        i = i[cell[i] == cell[i + step]]
        a = i[(root[i] != root[i + step]) & (rows["alone"][i] | (left[i] != left[i + step]))]
        b = a + step
        near = (100 + percent) * np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64) <= (100 - percent) * (n[a] + n[b])
        yield a[near], b[near]
        step += 1
        i = i[i + step < len(cell)]


def near_sets(cells: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The rows of ``cells`` whose set may be similar to one of another group in its cell.

    Similar sets share many tiles. Cells are named anew by the sets left in them, so those with
    the same sets become one."""
    names = cells.columns

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            words = np.array([len(b) // 8 for b in rows["data"]])
            starts = np.flatnonzero(np.diff(rows["cell"], prepend=rows["cell"][0] - 1))
            shortest = np.repeat(np.minimum.reduceat(words, starts), np.diff(starts, append=len(words)))
            for size in np.unique(shortest):
                some = {c: v[shortest == size] for c, v in rows.items()}
                found = np.zeros(len(some["cell"]), bool)
                for a, b in near_places(some, folded(some["data"], size), percent):
                    found[a] = found[b] = True
                kept = {c: some[c][found] for c in names}
                if found.any():
                    starts = np.flatnonzero(np.diff(kept["cell"], prepend=kept["cell"][0] - 1))
                    sums = np.add.reduceat(mix(kept["set"].astype(np.uint64) ^ kept["left"].astype(np.uint64)), starts)
                    kept["cell"] = np.repeat(sums, np.diff(starts, append=len(kept["cell"]))).astype(np.int64)
                    yield pa.RecordBatch.from_pydict(kept)
    rows = cells.join(bitmaps, "set").select(*names, "n", "data")
    found = rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(near, cells.schema)
    return stored(found.dropDuplicates(["cell", "set"]))


def joining_links(cells: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Similar sets ``a, b`` that join the groups of each cell: fewer than the cell has sets.

    Cells share many sets, so a task remembers which groups it has joined."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, int] = {}

        def top(root: int) -> int:
            while root in joined:
                joined[root] = joined.get(joined[root], joined[root])
                root = joined[root]
            return root
        for rows in whole_cells(batches):
            found = []
            edges = [*np.flatnonzero(np.diff(rows["cell"], prepend=rows["cell"][0] - 1)).tolist(), len(rows["cell"])]
            for lo, hi in zip(edges, edges[1:], strict=False):
                root = np.array([top(r) for r in rows["root"][lo:hi].tolist()])
                if (root == root[0]).all():
                    continue
                sets = [np.frombuffer(b, np.uint64) for b in rows["data"][lo:hi]]
                maps = np.array([bitmap(x).tobytes() for x in sets], object)
                one = {c: v[lo:hi] for c, v in rows.items()} | {"root": root}
                for places in near_places(one, folded(maps, min(map(len, maps)) // 8), percent):
                    for x, y in zip(*places, strict=True):
                        if root[x] != root[y] and overlap_enough(sets[x], sets[y], percent):
                            found.append((one["set"][x], one["set"][y]))
                            joined[int(root[y])] = int(root[x])
                            root[root == root[y]] = root[x]
            both = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": both[:, 0], "b": both[:, 1]})
    rows = cells.join(shingles, "set").select(*cells.columns, "n", "data")
    return stored(rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(links, "a long, b long"))


def set_groups(docs: DataFrame, members: DataFrame, like: Similarity) -> DataFrame:
    """``set, root`` of every set: sets that links connect have the same ``root``."""
    tiles = shared_tiles(docs, like)
    first = stored(members.filter("set is not null").groupBy("set", "n_shingles").agg(
        F.min(F.struct("doc_id", "copy")).alias("one")).select("set", "n_shingles", "one.*"))
    ends = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("set"))
    bitmaps = set_data(docs, first, tiles, like.width, bitmaps=True)
    leads = tiles.filter("set <> lead").groupBy(F.col("lead").alias("a"), F.col("set").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    leads = near_pairs(leads.filter(F.col("n") >= COMMON_TILES), bitmaps, like.percent)
    links, roots = None, None
    for _ in range(LEAD_ROUNDS):
        apart = leads
        if roots is not None:
            group = lambda s: roots.select(F.col("node").alias(s), F.col("root").alias(f"root_{s}"))
            apart = leads.join(group("a"), "a", "left").join(group("b"), "b", "left").filter(
                F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
        best = stored(apart.groupBy("b").agg(F.min_by("a", F.struct("differ", "a")).alias("a")))
        found = linked(best, set_data(docs, first, ends(best), like.width, bitmaps=False), like.percent)
        links = found if links is None else links.unionByName(found)
        roots = components(links)
    cells = stored(open_cells(tiles, roots, first))
    near = near_sets(cells, bitmaps, like.percent)
    rest = joining_links(near, set_data(docs, first, near, like.width, bitmaps=False), like.percent)
    roots = components(links.unionByName(rest))
    return first.join(roots, F.col("set") == F.col("node"), "left").select("set", F.coalesce("root", "set").alias("root"))


def similar_groups(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document: the least id that links reach."""
    def build() -> DataFrame:
        members = stored(document_sets(docs, like.width))
        least = members.filter("set is not null").groupBy("set").agg(F.min(F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))).alias("least"))
        sets = stored(set_groups(docs, members, like).join(least, "set"))
        named = sets.join(sets.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set", "component_id")
        own = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
        return members.join(named, "set", "left").select(own.alias("doc_id"), "n_shingles", F.coalesce("component_id", own).alias("component_id"))
    return distilled(docs.sparkSession, build)


def keep_one_of_each(docs: DataFrame, like: Similarity = Similarity(5, 80)) -> DataFrame:
    """``docs`` without near duplicates: of each group one row stays, that with the least id.

    Rows are told apart by id and text, so different texts under one id are judged each on its
    own, and of equal rows one stays. Texts without words all stay."""
    def build() -> DataFrame:
        members = stored(document_sets(docs, like.width))
        key = F.struct(F.col("doc_id") == NO_ID, "doc_id", "copy")
        least = members.filter("set is not null").groupBy("set").agg(F.min(key).alias("least"))
        sets = stored(set_groups(docs, members, like).join(least, "set"))
        best = sets.join(sets.groupBy("root").agg(F.min("least").alias("best")), "root").select("set", "best")
        rows = members.groupBy("set", "doc_id", "copy").agg(F.count(F.lit(1)).alias("n")).join(best, "set")
        stays = F.col("best") == key
        return rows.filter(~stays | (F.col("n") > 1)).select("doc_id", "copy", stays.alias("stays"))
    marked = distilled(docs.sparkSession, build)
    rows = docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in _key().items()))
    kept = rows.join(joinable(marked), ["doc_id", "copy"], "left_anti")
    repeated = marked.filter("stays")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(joinable(repeated.drop("stays")), ["doc_id", "copy"]).dropDuplicates(["doc_id", "copy"]))
    return kept.select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, folder, "documents"), Similarity(3, 90))
