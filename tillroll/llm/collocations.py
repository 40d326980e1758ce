"""Phrases whose words occur together more often than apart, mined as relations (SETM).

An occurrence relation lists where each frequent phrase of one length begins, in order. It is
kept on disk. Joined with itself, each place with the next one, it gives the occurrences of
phrases one word longer; these are counted over all texts, and only the occurrences of
frequent ones go into the next relation. A phrase is never more frequent than its parts, so
none is missed.

Most phrases are rare, and their counts would fill the disk. So phrases are first counted by
short codes that some of them share. Only those whose code is frequent are counted by
themselves, which is exact, as a phrase is never more frequent than its code.

Which phrases are frequent is looked up in a bitmap of fixed size, that every task can hold.
The few that pass it by chance are counted like all others, and go then.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_words import mix
from tillroll.llm.shared import bitmap, saved, with_package
from tillroll.session import fresh_dir

# A-Z lower-cased, tab as space, and one mark for all that ends a piece of text.
_END = ord(".")
_PLAIN = bytes(_END if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
# Text that one row of a relation covers, unless a single document is longer.
CHUNK_BYTES = 3_000_000
# Most rows of a relation in one file.
FILE_ROWS = 8

# Phrases whose codes a task deals out at once, and parts of the range of codes that count them.
DEALT_PHRASES = 2_000_000
PARTS = 1024

# Places are stored as steps from the one before, items as numbers of entries in the row's own list.
# A row is known by a number ``mark``. Only one row tells what parts a phrase is put together from.
FIRST = "lang string, mark long, steps array<int>, items array<int>, words array<string>, counts array<long>"
LONGER = "lang string, mark long, steps array<int>, items array<int>, ids array<long>, told array<long>, lefts array<long>, rights array<long>"

_ONE, _TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder, and read from there.

    A row holds megabytes, and Spark reads thousands of rows of a file at once. So no file
    has more than ``FILE_ROWS``, however large the corpus is.
    """
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").option("maxRecordsPerFile", FILE_ROWS).parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def word_ids(lang: str, words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each word of a language, the same as Spark's ``xxhash64(lang, word)``."""
    seed = xxhash.xxh64_intdigest(lang, 42)
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)


def phrase_ids(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """The number of a phrase, from those of all its words but the last and all but the first."""
    return mix(lefts * _ONE + mix(rights ^ _TWO))


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, commonest first, the number of each row's value, and how often each occurs."""
    distinct, of, counts = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[of].astype(np.int32), counts[order]


def one(values, kind: pa.DataType) -> pa.Array:
    """A column of one row that holds all ``values`` as an array."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def word_relation(docs: DataFrame) -> DataFrame:
    """Where every word of ``docs`` (``lang`` and ``text``) occurs, some megabytes of text in a row."""

    def chunk(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        line = b" . ".join([*texts, b""]).translate(_PLAIN).replace(b".", b" . ").strip()
        coded = pc.ascii_split_whitespace(pa.array([line], pa.binary()).cast(pa.string())).values.dictionary_encode()
        end, of = coded.dictionary.index(".").as_py(), coded.indices.to_numpy()
        places = np.flatnonzero(of != end)
        distinct, items, counts = numbered(of[places])
        words = coded.dictionary.take(pa.array(distinct))
        columns = [one(np.diff(places, prepend=0), pa.int32()), one(items, pa.int32()), one(words, pa.string()), one(counts, pa.int64())]
        mark = np.array([xxhash.xxh64_intdigest(line)], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array(mark), *columns], ["lang", "mark", "steps", "items", "words", "counts"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        # In small parts, so that few texts are in memory twice.
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                waiting.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if size[lang] > CHUNK_BYTES:
                    yield chunk(lang, waiting.pop(lang))
                    size[lang] = 0
        for lang, texts in waiting.items():
            yield chunk(lang, texts)

    return with_package(docs.where("text != ''").select("lang", "text")).mapInArrow(search, FIRST)


def occurrences(relation: DataFrame) -> DataFrame:
    """The columns of a relation that a join with itself reads."""
    return relation.select("lang", "mark", "steps", "items", "words" if "words" in relation.columns else "ids")


def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each row of a relation joined with itself, every place with the next one.

    Gives the language and mark of the row, the places where both are, the distinct pairs as phrase numbers of
    their left and right part, the pair at each place, and how often each pair occurs.
    """
    for batch in batches:
        for row in range(len(batch)):
            lang = batch["lang"][row].as_py()
            steps, items = (batch[c][row].values.to_numpy() for c in ("steps", "items"))
            if "words" in batch.schema.names:
                ids = word_ids(lang, batch["words"][row].values.cast(pa.binary()).to_pylist())
            else:
                ids = batch["ids"][row].values.to_numpy().view(np.uint64)
            first = np.flatnonzero(steps[1:] == 1)
            both = items[first].astype(np.int64) * len(ids) + items[first + 1]
            distinct, of, counts = numbered(both)
            yield lang, batch["mark"][row].as_py(), np.cumsum(steps, dtype=np.int64)[first], ids[distinct // len(ids)], ids[distinct % len(ids)], of, counts


def codes(ids: np.ndarray) -> np.ndarray:
    """32 bits of the numbers of phrases."""
    return ids >> np.uint64(32)


def frequent_codes(relation: DataFrame, least: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test for codes that those of all phrases found ``least`` times pass, and few others.

    Codes are sent in order to the part of their range that counts them, 16 bits each, with
    the number of codes that have the same higher bits.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def dealt() -> pa.RecordBatch:
            found, times = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(found)
            found, times = found[order], times[order]
            ranges = np.bincount(found >> 16, minlength=1 << 16).astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(ranges.reshape(PARTS, -1).sum(axis=1))])

            def cut(values: np.ndarray, at: np.ndarray) -> pa.Array:
                offsets = pa.py_buffer((at * values.itemsize).astype(np.int32))
                return pa.BinaryArray.from_buffers(pa.binary(), PARTS, [None, offsets, pa.py_buffer(values)])

            parts = np.arange(PARTS + 1, dtype=np.int32)
            columns = [pa.array(parts[:-1]), cut(ranges, parts * (len(ranges) // PARTS)), cut(found.astype(np.uint16), ends), cut(times, ends)]
            return pa.RecordBatch.from_arrays(columns, ["part", "ranges", "codes", "times"])

        for *_, lefts, rights, _, counts in pairs(batches):
            held.append((codes(phrase_ids(lefts, rights)).astype(np.uint32), np.minimum(counts, least).astype(np.int32)))
            n += len(counts)
            if n >= DEALT_PHRASES:
                yield dealt()
                held, n = [], 0
        if n:
            yield dealt()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for part, own in groupby(rows, key=lambda r: r[0]):
            found, times = [], []
            for _, ranges, low, n in own:
                ranges = np.frombuffer(ranges, np.int32)
                high = np.repeat(np.arange(len(ranges), dtype=np.uint32) + np.uint32(part * len(ranges)), ranges)
                found.append(high << np.uint32(16) | np.frombuffer(low, np.uint16))
                times.append(np.frombuffer(n, np.int32))
            found, times = np.concatenate(found), np.concatenate(times)
            order = np.argsort(found)
            found = found[order]
            starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[: len(found)])
            total = np.add.reduceat(times[order].astype(np.int64), starts) if len(starts) else times
            yield pa.RecordBatch.from_arrays([pa.array(found[starts][total >= least].astype(np.int64))], ["code"])

    parts = with_package(occurrences(relation)).mapInArrow(deal, "part int, ranges binary, codes binary, times binary")
    return bitmap(parts.repartition("part").sortWithinPartitions("part").mapInArrow(count, "code long"), "code")


def phrase_counts(relation: DataFrame, least: int) -> DataFrame:
    """Number and count of every phrase, one word longer than in ``relation``, found ``least`` times.

    ``mark`` is that of one row of the relation where the phrase occurs.
    """
    has = frequent_codes(relation, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, mark, _, lefts, rights, _, counts in pairs(batches):
            ids = phrase_ids(lefts, rights)
            kept = has(codes(ids))
            columns = [pa.array(ids[kept].view(np.int64)), pa.array(counts[kept], pa.int64()), pa.array(np.full(kept.sum(), mark))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "mark"])

    found = with_package(occurrences(relation)).mapInArrow(count, "id long, n long, mark long")
    return saved(found.groupBy("id").agg(F.sum("n").alias("n"), F.min("mark").alias("mark")).where(F.col("n") >= least))


def longer_relation(relation: DataFrame, frequent: DataFrame, last: bool) -> DataFrame:
    """Where the ``frequent`` phrases, one word longer than in ``relation``, occur.

    The ``last`` relation is not joined again, so it only tells the parts of its phrases.
    """
    has = bitmap(frequent, "id")
    tells = bitmap(frequent.select(F.col("id").bitwiseXOR(F.col("mark")).alias("teller")), "teller")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, mark, places, lefts, rights, of, _ in pairs(batches):
            ids = phrase_ids(lefts, rights)
            kept = has(ids)
            told = kept & tells(ids ^ np.array(mark).view(np.uint64))
            if last:
                kept = np.zeros(len(ids), bool)
            there, number = kept[of], np.cumsum(kept) - 1
            columns = [one(np.diff(places[there], prepend=0), pa.int32()), one(number[of[there]], pa.int32()), one(ids[kept].view(np.int64), pa.int64())]
            columns += [one(part[told].view(np.int64), pa.int64()) for part in (ids, lefts, rights)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([mark], pa.int64()), *columns], ["lang", "mark", "steps", "items", "ids", "told", "lefts", "rights"]
            )

    return with_package(occurrences(relation)).mapInArrow(join, LONGER)


def spelled(relation: DataFrame, frequent: DataFrame, shorter: DataFrame) -> DataFrame:
    """The ``frequent`` phrases of ``relation``, put together from those one word ``shorter``.

    ``heads`` and ``tails`` hold how often their first and last 1, 2, ... words occur.
    """
    parts = relation.select(F.inline(F.arrays_zip("told", "lefts", "rights"))).toDF("id", "left", "right").distinct()
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("text").alias("begin"), F.col("n").alias("left_n"), "heads")
    right = shorter.select(F.col("id").alias("right"), F.substring_index("text", " ", -1).alias("last"), F.col("n").alias("right_n"), "tails")
    return parts.join(frequent.select("id", "n"), "id").join(left, "left").join(right, "right").select(
        "id",
        "lang",
        F.concat_ws(" ", "begin", "last").alias("text"),
        "n",
        F.array_append("heads", F.col("left_n")).alias("heads"),
        F.array_append("tails", F.col("right_n")).alias("tails"),
        "left",
        "right",
    )


# Decimals of 38 digits hold all products of counts up to 10^16.
LOWEST_CUT = """
array_min(transform(sequence(1, size(heads)), k -> named_struct(
    'score', (cast(n as decimal(16, 0)) * cast(n as decimal(16, 0)) * cast(1000000 as decimal(7, 0)))
        div (cast(heads[k - 1] as decimal(16, 0)) * cast(tails[size(heads) - k] as decimal(16, 0))),
    'k', k, 'l', heads[k - 1], 'r', tails[size(heads) - k])))
"""


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = 3,
    least: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language, by how much more often than by chance they occur.

    A text is cut into pieces at ``.,;:!?`` and line ends, and these into words at spaces and
    tabs; A-Z counts as a-z. Phrases have 2 to ``longest`` words of one piece and occur ``least``
    times or more, overlaps included. The score of a cut in two is a * a / (l * r) in
    millionths, from the counts of the phrase and of both parts; a phrase has that of its
    lowest cut, the first of equals. A phrase within a longer one that occurs at least
    ``covered_percent`` as often is left out.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``; ties go by ``a`` and then by the phrase. A null language is
    ``und``. Null and empty texts hold no words, repeated rows count each, and an empty table
    has no phrases. Other columns don't matter.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    relation = stored(word_relation(rows), "word-places")
    words = saved(
        relation.select("lang", F.inline(F.arrays_zip("words", "counts"))).groupBy("lang", F.col("words").alias("text")).agg(F.sum("counts").alias("n"))
    )
    none = F.array().cast("array<long>")
    phrases = words.where(F.col("n") >= least).select(
        F.xxhash64("lang", "text").alias("id"), "lang", "text", "n", none.alias("heads"), none.alias("tails")
    )
    candidates = []
    for length in range(2, longest + 1):
        frequent = phrase_counts(relation, least)
        relation = stored(longer_relation(relation, frequent, length == longest), "phrase-places")
        longer = saved(spelled(relation, frequent, phrases))
        # Whatever holds a phrase and is longer still occurs no more often than these.
        around = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("n").alias("around_n")).groupBy("id").agg(F.max("around_n").alias("around_n"))
        candidates.append(phrases.join(around, "id", "left").where(F.expr(f"around_n is null or 100 * around_n < {covered_percent} * n")))
        phrases = longer.drop("left", "right")
    found = phrases
    for shorter in candidates[1:]:
        found = found.unionByName(shorter.drop("around_n"))
    scored = found.withColumn("cut", F.expr(LOWEST_CUT)).select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
