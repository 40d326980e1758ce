"""Mixing sources to target weights by drawing fixed-length blocks of words.

The documents of a source are laid end to end and cut into blocks of one length. Each
output shard has a number of slots; a multinomial draw says how many of them go to each
source. The n-th slot of a source takes the block that a pseudorandom permutation of the
source's blocks puts in n-th place, and once all are used up the next permutation starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import running_start, saved, with_package, words

MOST_REPEATS = 3
# A source too small for this many blocks gets shorter ones, so that it can meet its target.
LEAST_BLOCKS = 16
# Slots that one task gives their blocks.
RUN = 50_000


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Words to take from each source.

    Sources, in code point order with null last, have the given weights in turn and share
    the sum of all sizes by weight. None is given over ``MOST_REPEATS`` times its size;
    what is left over is shared among the others by weight until all fit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_ones, out = float(sum(sizes.values())), list(order), {}
    while open_ones:
        unit = left / sum(weight[s] for s in open_ones)
        full = [s for s in open_ones if unit * weight[s] > MOST_REPEATS * sizes[s]]
        if not full:
            out |= {s: unit * weight[s] for s in open_ones}
            break
        for s in full:
            out[s] = float(MOST_REPEATS * sizes[s])
            left -= out[s]
        open_ones = [s for s in open_ones if s not in full]
    return {s: out[s] for s in order}


def draw_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots of each source (columns) in each output shard (rows).

    Every shard is a multinomial draw from what is left of the sources, so the shards
    differ by chance while each source comes out at exactly its number of ``slots``.
    """
    rng, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    counts = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        need = int(left.sum()) // (shards - shard)
        after = np.cumsum(left[::-1])[::-1] - left
        for s in range(len(slots)):
            if need == 0:
                break
            drawn = int(rng.binomial(need, left[s] / (left[s] + after[s]))) if left[s] else 0
            # A source never gives more than it has, and the ones after it can fill the rest.
            counts[shard, s] = min(max(drawn, need - int(after[s])), int(left[s]))
            need -= int(counts[shard, s])
        left -= counts[shard]
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of every ``index`` in a pseudorandom permutation of 0..size-1 chosen by ``key``.

    A four-round Feistel network permutes the smallest power of four that holds ``size``;
    an index that lands outside is sent through again until it lands inside.
    """
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    key, limit = key.astype(np.uint64), size.astype(np.uint64)
    while len(todo):
        x, h, m, k = out[todo], half[todo], low[todo], key[todo]
        left, right = x >> h, x & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= limit[todo]]
    return out.astype(np.int64)


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = 128,
    shards: int = 64,
    seed: int = 20,
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs``: one row for each document, and one for each piece taken.

    The first result has ``key``, ``size`` (words), ``source_size``, ``target`` and
    ``taken``, the words that the mix takes of the document, repeats counted. The second
    has ``key``, ``turn``, ``from_word`` and ``to_word`` (end exclusive), and the number
    of the output ``shard``; a document is in it once for each block and turn.

    Equal inputs give equal mixes. Null texts and texts without words have size 0 and are
    never taken; a null source is a source of its own. The driver holds one number for
    each source, as the weights are set by source. Rows that share a key are laid out one
    after the other, and their figures are those of both together.
    """
    spark = docs.sparkSession
    sized = saved(
        docs.select(
            F.col(key).alias("doc"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size")
        )
    )
    sizes = {r["source"]: r["total"] for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    targets = source_targets(sizes)
    names = list(targets)
    # No block is longer than ``block_words``, and the last one hardly shorter than the others.
    sums = np.array([sizes[s] for s in names], np.int64)
    lengths = -(-sums // np.maximum(np.maximum(-(-sums // block_words), np.minimum(sums, LEAST_BLOCKS)), 1))
    blocks = -(-sums // np.maximum(lengths, 1))
    # The last block may be shorter, so a block holds its share of the source on average.
    slots = np.array([round(targets[s] * n / max(sizes[s], 1)) for s, n in zip(names, blocks, strict=True)], np.int64)
    # A source whose target is under half a block still gives one, if it has any words.
    slots = np.where((slots == 0) & (blocks > 0), 1, slots)
    counts = draw_counts(slots, shards, seed)
    before = np.cumsum(counts, axis=0) - counts
    plan = [
        (int(s), shard, int(before[shard, s]), int(before[shard, s] + counts[shard, s]), int(blocks[s]))
        for shard in range(shards)
        for s in range(len(names))
        if counts[shard, s]
    ]
    per_source = spark.createDataFrame(
        [(n, i, int(sizes[n]), float(targets[n]), int(lengths[i])) for i, n in enumerate(names)],
        "name string, source_no int, source_size long, target double, block_words long",
    )
    drawn = spark.createDataFrame(plan, "source_no int, shard int, first long, last long, blocks long")

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            turn = b["slot"].to_numpy() // b["blocks"].to_numpy()
            chosen = (b["source_no"].to_numpy() * 1_000_003 + turn * 7919 + seed) & 0x7FFFFFFF
            at = permuted(b["slot"].to_numpy() % b["blocks"].to_numpy(), b["blocks"].to_numpy(), chosen)
            yield pd.DataFrame({"source_no": b["source_no"], "shard": b["shard"], "turn": turn, "block": at})

    # Slots are dealt out in runs, so that one large shard is not one task's work.
    taken = (
        with_package(drawn)
        .select("*", F.explode(F.expr(f"sequence(first, last - 1, {RUN}L)")).alias("begin"))
        .repartition(int(slots.sum()) // RUN + 1, "source_no", "shard", "begin")
        .select("source_no", "shard", "blocks", F.explode(F.expr(f"sequence(begin, least(begin + {RUN}, last) - 1)")).alias("slot"))
        .mapInPandas(places, "source_no int, shard int, turn long, block long")
    )
    known = sized.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    spans = running_start(known, ["source_no"], "doc", F.col("size"), "start")
    pieces = (
        spans.where(F.col("size") > 0)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(F.col("start") / F.col("block_words")),
                    F.floor((F.col("start") + F.col("size") - 1) / F.col("block_words")),
                )
            ),
        )
        # Spark takes the drawn slots for as few as the plan they come from, and would
        # broadcast them, though there are as many as blocks in the mix.
        .join(taken.hint("merge"), ["source_no", "block"])
        .select(
            "doc",
            "turn",
            "shard",
            F.greatest(F.col("block") * F.col("block_words") - F.col("start"), F.lit(0)).alias("from_word"),
            F.least((F.col("block") + 1) * F.col("block_words") - F.col("start"), F.col("size")).alias("to_word"),
        )
    )
    sums = pieces.groupBy(F.col("doc").alias("of")).agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    rows = known.join(sums, F.col("doc").eqNullSafe(F.col("of")), "left").select(
        F.col("doc").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return rows, pieces.withColumnRenamed("doc", key)


def unbroken(cuts: str) -> Column:
    """The cuts of an ascending array, with those that follow on each other joined to one."""
    every = F.col(cuts)
    first = F.filter(every, lambda c, i: ~F.get(every, i - 1)["to_word"].eqNullSafe(c["from_word"]))
    last = F.filter(every, lambda c, i: ~F.get(every, i + 1)["from_word"].eqNullSafe(c["to_word"]))
    return F.zip_with(first, last, lambda a, b: F.struct(a["from_word"], b["to_word"]))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The mix itself: a row of ``docs`` for each passage that the mix takes of it.

    Every turn through a source gives a row for each unbroken run of words that it takes of
    the document, so that no text joins words with a gap between them; a document that lies
    in its blocks as a whole keeps its text unchanged. All other columns stay as they are.
    ``key`` tells documents apart, and null is a key like any other; repeated rows are laid
    out once for each.
    """
    _, pieces = mix(docs, key, text, source, **settings)
    turns = (
        pieces.distinct()
        .groupBy(F.col(key).alias("_of"), "turn")
        .agg(F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("_cuts"))
        .select("_of", unbroken("_cuts").alias("_runs"))
    )
    # Each word with the spaces before it, so that a run of words reads as it did.
    tokens = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))

    def passage(tokens: Column, run: Column) -> Column:
        length = run["to_word"] - run["from_word"]
        words = F.slice(tokens, (run["from_word"] + 1).cast("int"), length.cast("int"))
        return F.when(F.size(tokens) == length, F.col(text)).otherwise(F.array_join(words, ""))

    def passages(tokens: Column) -> Column:
        return F.transform("_runs", lambda run: passage(tokens, run))

    taken = docs.join(turns, F.col(key).eqNullSafe(F.col("_of")))
    found = taken.withColumn("_passages", F.transform(F.array(tokens), passages)[0]).drop(text)
    return found.withColumn(text, F.explode("_passages")).select(*docs.columns)
