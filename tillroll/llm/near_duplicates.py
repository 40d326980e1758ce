"""Similarity join of documents on their word shingles, by set size.

Two documents link when the Jaccard similarity of their shingle sets is at least a
threshold. Small and large sets take different ways, and the corpus decides where the
boundary lies, by the cost of both:

* A small set lists its subsets of every size that an overlap with a partner can have.
  Sets that share such a subset link without looking at the sets again, if what they have
  besides it is little enough.
* A large set lists one shingle more than it can lack in common with a partner, the first
  ones in an order that is the same for all sets. Linked sets then list a shingle that both
  have. Passages that many documents share come last in that order, so that they bring few
  documents together. The inverted lists give the candidates, and whole sets are compared.

Documents with equal sets are one set from the start, and groups are linked through one
member each, so that a group of any number of copies costs as much as its size.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_words import mix, slices, utf8, word_hashes
from tillroll.llm.components import connected_components
from tillroll.llm.shared import bitmap, passed, passing, saved, with_package

# A listed shingle is shuffled, sorted and perhaps verified; a subset is only counted.
SCAN_COST = 8
# Shingles that a task deals out at once, and parts of the hash range that count them.
CHUNK_SHINGLES = 4_000_000
PARTS = 1024
# A shingle gets a higher level if more texts than this have it.
LEVELS = (1, 3, 15)
# Most shingles that one side of a comparison holds in memory, unless one set has more.
BLOCK_SHINGLES = 1_000_000
# Most places of sets that go to every task, to save a shuffle of the texts.
FEW_PLACES = 200_000
# Most sets whose copies are so many that their group goes to every task.
HOT_SETS = 10_000

_ONE, _TWO, _THREE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def shingle_sets(body: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each row, ascending, and their number.

    A row with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, per_row = word_hashes(body, bounds)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        sums += padded[k : k + len(hashes)] * factors[k]
    ends = np.cumsum(per_row)
    sets = []
    for last, n in zip(ends, per_row, strict=True):
        if n >= width:
            own = np.sort(mix(sums[last - n : last - width + 1]))
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif n:
            # The number of words is mixed in, so that this is never the hash of a full shingle.
            sets.append(mix((hashes[last - n : last] * factors[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(hashes[:0])
    return np.concatenate([*sets, hashes[:0]]), np.array([len(s) for s in sets], np.int64)


def most_left_out(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Most shingles of a set of ``size`` that a linked set can lack."""
    return size * (100 - percent) // 100


def subset_keys(own: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Keys of the subsets that ``own`` can share with a partner, and what each leaves out."""
    n = len(own)
    salted = mix(own + _THREE)
    total = salted.sum()
    for out in range(most_left_out(n, percent) + 1):
        kept = np.array([total])
        if out == 1:
            kept = total - salted
        elif out == 2:
            a, b = np.triu_indices(n, 1)
            kept = total - salted[a] - salted[b]
        elif out > 2:
            raise ValueError("sets this large take the inverted lists")
        yield from ((int(k), out) for k in mix(kept ^ np.uint64(n - out)).view(np.int64))


def subset_count(size: int, percent: int) -> int | None:
    """Number of subsets that a set of ``size`` lists; None beyond two shingles left out."""
    out = most_left_out(size, percent)
    return None if out > 2 else 1 + (out > 0) * size + (out > 1) * size * (size - 1) // 2


def boundary(percent: int) -> int:
    """The smallest set size for which inverted lists cost less than subsets.

    The largest partner of every smaller set must be able to list its subsets too. Beyond
    some size all thresholds take the lists, even one that only links equal sets.
    """
    size = 1
    while (
        size < 64
        and subset_count(size * 100 // percent, percent)
        and subset_count(size, percent) <= SCAN_COST * (most_left_out(size, percent) + 1)
    ):
        size += 1
    return size


def rarity(rows: DataFrame, width: int, least: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the level of shingles: 0 if one text has it, up to 3 if very many do.

    Every text counts once, however many copies it has, and only sets of ``least`` or more
    shingles do. Each shingle is sent as 32 bits to the part of the hash range that counts
    it. The levels are kept in a table of bounded size, where a shingle may get that of a
    more frequent one, but never a lower one. So a shingle at level 0 has no second text.
    Most places have level 0, so the parts reach the driver compressed.
    """
    texts = saved(rows.groupBy(F.xxhash64("text")).agg(F.min("row").alias("row"), F.first(F.octet_length("text")).alias("size")))
    size = texts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Places of one part; more for a large corpus, up to 128 MB for the whole table.
    bits = min(max(int(size).bit_length() - 13, 17), 19)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def dealt() -> pa.RecordBatch:
            shingles = np.concatenate([*held, np.zeros(0, np.uint64)])
            part = (shingles % np.uint64(PARTS)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(PARTS + 1)).astype(np.int32)
            rest = (shingles[order] // np.uint64(PARTS)).astype(np.uint32)
            lists = pa.LargeBinaryArray.from_buffers(pa.large_binary(), PARTS, [None, pa.py_buffer(cuts.astype(np.int64) * 4), pa.py_buffer(rest)])
            return pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), lists.cast(pa.binary())], ["part", "shingles"])

        for batch in batches:
            body, bounds = utf8(passed(batch, "row", once)["text"])
            for a, b in slices(bounds):
                sets, sizes = shingle_sets(body, bounds[a : b + 1], width)
                held.append(sets[np.repeat(sizes >= least, sizes)])
                n += len(held[-1])
                if n >= CHUNK_SHINGLES:
                    yield dealt()
                    held, n = [], 0
        if n:
            yield dealt()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part, own) for batch in batches for part, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for part, own in groupby(rows, key=lambda r: r[0]):
            shingles = np.sort(np.frombuffer(b"".join(x for _, x in own), np.uint32))
            starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]])[: len(shingles)])
            times = np.diff(np.append(starts, len(shingles)))
            levels = np.zeros(1 << bits, np.uint8)
            for level, more_than in enumerate(LEVELS, 1):
                levels[shingles[starts[times > more_than]] & np.uint32((1 << bits) - 1)] = level
            four = levels.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
            packed = zlib.compress(np.bitwise_or.reduce(four, axis=1), 1)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], ["part", "levels"])

    once = bitmap(texts, "row")
    parts = with_package(rows.select("row", "text")).mapInArrow(deal, "part int, shingles binary").repartition("part").sortWithinPartitions("part")
    found = parts.mapInArrow(count, "part int, levels binary").toArrow()
    table = np.zeros((PARTS, 1 << bits - 2), np.uint8)
    for part, levels in zip(found["part"].to_pylist(), found["levels"], strict=True):
        table[part] = np.frombuffer(zlib.decompress(levels.as_buffer()), np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def level(shingles: np.ndarray) -> np.ndarray:
        place = (shingles // np.uint64(PARTS)) & np.uint64((1 << bits) - 1)
        four = shared.value[shingles % np.uint64(PARTS), place >> np.uint64(2)]
        return four >> (place.astype(np.uint8) % 4 * 2) & 3

    return level


def listed_shingles(
    sets: np.ndarray, sizes: np.ndarray, percent: int, least: int, level: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that each set of ``least`` or more lists, and how many these are.

    The order is by level, then by hash. Of two linked sets, each has all but
    ``most_left_out`` of its shingles in common with the other. So both list the first one,
    in that order, that they share. Shingles that no other text has are left out in the end.
    """
    of = np.repeat(np.arange(len(sizes)), sizes)
    begins = np.cumsum(sizes) - sizes
    levels = level(sets)
    place, passed = np.zeros(len(sets), np.int64), np.zeros(len(sizes), np.int64)
    for number in range(len(LEVELS) + 1):
        own = levels == number
        before = np.concatenate([[0], np.cumsum(own)])
        place[own] = (before[:-1] + (passed - before[begins])[of])[own]
        passed += before[begins + sizes] - before[begins]
    kept = (place <= most_left_out(sizes, percent)[of]) & (sizes >= least)[of] & (levels > 0)
    return sets[kept], np.bincount(of[kept], minlength=len(sizes))


SIGNATURES = "row long, doc long, n long, print long, listed array<long>, subsets array<struct<key:long,out:int>>"


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, fingerprint, listed shingles and subset keys of every document's shingle set."""
    least = boundary(percent)
    level = rarity(docs, width, least)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body, bounds = utf8(batch.column(2))
            for a, b in slices(bounds):
                sets, sizes = shingle_sets(body, bounds[a : b + 1], width)
                ends = np.cumsum(sizes)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets)])
                prints = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
                shingles, counts = listed_shingles(sets, sizes, percent, least, level)
                cuts = np.concatenate([[0], np.cumsum(counts)])
                listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(shingles.view(np.int64)))
                subsets = [
                    [{"key": k, "out": out} for k, out in subset_keys(sets[e - n : e], percent)]
                    if 0 < n and n * percent <= (least - 1) * 100
                    else []
                    for e, n in zip(ends, sizes, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        batch.column(1).slice(a, b - a),
                        pa.array(sizes),
                        pa.array(prints, pa.int64(), mask=sizes == 0),
                        listed,
                        pa.array(subsets, pa.list_(pa.struct([("key", pa.int64()), ("out", pa.int32())]))),
                    ],
                    ["row", "doc", "n", "print", "listed", "subsets"],
                )

    return with_package(docs).mapInArrow(sign, SIGNATURES)


def linked_inside(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set that it reaches by links."""
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [begin, begin + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - begin] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    links = 100 * common.astype(np.float64) >= percent * union
    root = np.arange(len(sets))
    while True:
        lower = np.where(links, root[None, :], len(sets)).min(axis=1)
        lower = np.minimum(lower, root)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def first_in_batch(rows: DataFrame, test: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The ``rows`` whose ``row`` key passes the test of a bitmap, one of those that share it in an Arrow batch."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = passed(batch, "row", test)
            _, first = np.unique(found["row"].to_numpy(), return_index=True)
            yield found.take(pa.array(first))

    return with_package(rows).mapInArrow(select, rows.schema)


def verified_links(rows: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the sets of each group, from their whole texts: columns ``a`` and ``b``.

    ``members`` has ``group``, ``print``, ``n`` and ``of``, the key in ``rows`` of a text with
    that set. A large group is dealt into blocks, and every two blocks meet in a task of
    their own. Texts join last, so that they are shuffled as few times as possible.
    """
    totals = members.groupBy(F.col("group").alias("whole")).agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / 2000)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    places = saved(
        members.join(totals, F.col("group") == F.col("whole"))
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("of", "group", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "print")
    )
    texts = first_in_batch(rows.select("row", "text"), bitmap(members, "of"))
    dealt = (
        texts.join(F.broadcast(places) if places.count() <= FEW_PLACES else places, F.col("row") == F.col("of"))
        .select("group", "x", "y", "print", "text")
        .repartition("group", "x", "y")
        .sortWithinPartitions("group", "x", "y")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                body, bounds = utf8(batch.column(4))
                tasks = list(zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True))
                for a, b in slices(bounds):
                    sets, sizes = shingle_sets(body, bounds[a : b + 1], width)
                    yield from zip(tasks[a:b], np.split(sets, np.cumsum(sizes)[:-1]), strict=True)

        for _, task in groupby(rows(), key=lambda r: r[0][:3]):
            # A repeated row brings its set again.
            own = {place[3]: shingles for place, shingles in task}
            root = linked_inside(list(own.values()), percent)
            found = np.flatnonzero(root != np.arange(len(root)))
            prints = np.array(list(own), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prints[found]), pa.array(prints[root[found]])], ["a", "b"])

    return with_package(dealt).mapInArrow(compare, "a long, b long")


def candidate_links(postings: DataFrame, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` that join all sets of a list whose sizes allow a link.

    Sizes are dealt into bands, so wide that partners are in one band or in neighbouring
    ones. Each band meets the next one, and all sets there hang on the one with the smallest print.
    """
    # A little wider than the largest ratio of sizes, as logarithms are rounded.
    width = max(math.log(100 / percent), 0.001) * 1.001
    band = F.floor(F.log("n") / width)
    met = postings.select("key", "print", F.explode(F.array(band, band + 1)).alias("band"))
    lists = met.groupBy(F.col("key").alias("of"), F.col("band").alias("at")).agg(
        F.min("print").alias("low"), F.max("print").alias("high")
    )
    return (
        met.join(lists.where("low < high"), (F.col("key") == F.col("of")) & (F.col("band") == F.col("at")))
        .where("print != low")
        .select(F.col("print").alias("a"), F.col("low").alias("b"))
    )


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Two documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more; words are told apart by ASCII space characters, and
    A-Z counts as a-z. One row for each row of ``docs``: ``key``, ``n_shingles`` and
    ``component_id``, the smallest key that it reaches over links, its own included.

    A null text, or one without words, has an empty set and links with nothing. A text of
    fewer than ``width`` words is one shingle. Repeated rows are in one group. Rows that share a
    key are judged each by its own text. A row with a null key links nothing; it gets the
    group of a row with an equal set, or else null. Other columns of ``docs`` are left out,
    whatever their names.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    rows = rows.select(F.xxhash64("doc", "text").alias("row"), "doc", "text")
    signed = saved(signatures(rows, width, percent))
    keyed = signed.where("print is not null and doc is not null")
    sets = saved(
        keyed.groupBy("print").agg(
            F.min("doc").alias("doc"), F.first("n").alias("n"), F.min("row").alias("row"), F.count("*").alias("copies")
        )
    )

    # Small sets: who shares a subset with the set that adds least to it, and fits, links.
    subsets = (
        keyed.select("print", "n", F.inline("subsets"))
        .select("key", "out", "print", ((F.col("n") - F.col("out")) * (100 - percent) / percent + 1e-9).cast("int").alias("room"))
        .distinct()
    )
    nearest = subsets.groupBy(F.col("key").alias("of")).agg(
        F.min(F.struct("out", "print")).alias("first"), F.max("print").alias("high"), F.min("print").alias("low")
    )
    small = (
        subsets.join(nearest.where("low < high").select("of", "first"), F.col("key") == F.col("of"))
        .where(F.col("out") + F.col("first.out") <= F.col("room"))
        .select(F.col("print").alias("a"), F.col("first.print").alias("b"))
        .where("a != b")
    )

    # Large sets: whoever is in an inverted list with others is a candidate.
    once = passing(keyed.where("size(listed) > 0").select("row", "print", "n", "listed"), "row", bitmap(sets, "row"))
    postings = once.select(F.explode("listed").alias("key"), "print", "n")
    groups = connected_components(candidate_links(postings, percent))
    members = saved(
        groups.join(sets, F.col("node") == F.col("print")).select(F.col("root").alias("group"), "print", "n", F.col("row").alias("of"))
    )
    links = small.union(verified_links(rows, members, width, percent))

    roots = connected_components(links).join(sets, F.col("node") == F.col("print")).select("root", "print", "doc")
    lowest = roots.groupBy(F.col("root").alias("of")).agg(F.min("doc").alias("lowest"))
    linked = roots.join(lowest, F.col("root") == F.col("of")).select(F.col("print").alias("linked"), "lowest")
    whole = sets.join(linked, F.col("print") == F.col("linked"), "left").select(
        F.col("print").alias("of"), F.coalesce("lowest", "doc").alias("component_id"), "copies"
    )
    return with_groups(signed.select("doc", "n", "print"), saved(whole)).select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )


def with_groups(signed: DataFrame, whole: DataFrame) -> DataFrame:
    """``signed`` with the ``component_id`` of each row's set.

    A set of very many copies would send them all to one task. No more than ``HOT_SETS`` sets can
    have over that share of all rows, so these go to every task instead, and their rows
    are spread over the join that the others need.
    """
    total = whole.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    hot = whole.where(F.col("copies") * HOT_SETS > F.lit(total)).where("copies > 1").select(F.col("of").alias("hot"), F.col("component_id").alias("hot_id"))
    found = signed.withColumn("spread", F.monotonically_increasing_id()).join(F.broadcast(hot), F.col("print") == F.col("hot"), "left")
    found = found.withColumn("seek", F.when(F.col("hot").isNull() & F.col("print").isNotNull(), F.col("print")).otherwise(F.col("spread")))
    return found.join(whole, F.col("seek") == F.col("of"), "left").withColumn(
        "component_id", F.when(F.col("seek") == F.col("print"), F.col("component_id")).otherwise(F.col("hot_id"))
    )
