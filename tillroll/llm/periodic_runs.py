"""Passages that repeat themselves at once: the same words, over and over.

A text is read once, word by word. Each word looks at its earlier occurrences; the distance
to one is a diagonal, and a diagonal that goes on with the next word grows by one. When it
stops, the passage it covers is known: it repeats with that distance as its period, and is
reported on the spot if it is long enough.

A common word has too many earlier occurrences to follow. One only matters if the words
before it agree as well: in a passage that holds its period three times, the nearest
earlier place with the same context, as long as the period or longer, lies exactly one period
back. So a word has one diagonal at most for each doubling of the context.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import with_package

LEAST_WORDS = 24
# A run holds its period this often. The choice of contexts rests on it.
LEAST_TIMES = 3

RUNS = "key long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def earlier_occurrences(words: list[bytes], least: int) -> dict[int, list[tuple[int, int]]]:
    """For each word with any: distances to earlier occurrences, and the words that agree there.

    Contexts double in length, from one that fits into the shortest run. Equal contexts get
    equal numbers, and the pair of numbers of two halves stands for a context twice as long.
    """
    shortest = 1 << max(2 * least // 3, 1).bit_length() - 1
    numbers: dict[bytes, int] = {}
    names = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found, size = defaultdict(list), 1
    while len(names) > 1:
        order = np.argsort(names, kind="stable")
        again = np.diff(names[order]) == 0
        if not again.any():
            break
        if size >= shortest:
            begin, back = order[1:][again], np.diff(order)[again]
            fits = (back <= size) & ((size == shortest) | (2 * back > size))
            for at, distance in zip((begin[fits] + size - 1).tolist(), back[fits].tolist(), strict=True):
                found[at].append((distance, size))
        names[order] = np.concatenate([[0], np.cumsum(~again)])
        names = names[:-size] * len(names) + names[size:]
        size *= 2
    return found


def find_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in ``words``, by start and then period.

    A run is a stretch with that smallest period, of ``least`` words and three periods or
    more, which no neighbouring word extends.
    """
    earlier = earlier_occurrences(words, least)
    runs, growing = [], {}
    for at in range(min(earlier), max(earlier) + 2) if earlier else ():
        going_on = {back: growing.get(back, size - 1) + 1 for back, size in earlier.get(at, ())}
        for period, matches in growing.items():
            length = matches + period
            if period not in going_on and length >= max(least, LEAST_TIMES * period):
                runs.append((at - length, length, period))
        growing = going_on
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces, with the first period of each run only."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    One row for each row of ``docs``: ``key``, ``runs`` (start, length and period in words,
    from 0) and ``collapsed``, the remaining words joined by one space. A word goes if any run
    holds it after that run's first period. Words are told apart by ASCII space characters
    and compared as they are. A null or empty text has no runs and an empty ``collapsed``.
    Repeated rows get a row each; other columns are left out, whatever their names.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for body in batch.column(1).cast(pa.binary()).to_pylist():
                words = (body or b"").split()
                runs = find_runs(words, least)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(collapsed(words, runs).decode())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, kind), pa.array(texts, pa.string())], ["key", "runs", "collapsed"]
            )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return with_package(rows).mapInArrow(search, RUNS).withColumnRenamed("key", key)
