"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Test items are cut into windows of consecutive words. All windows go into one automaton,
which reads every document once, whatever the number of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import with_package

WINDOW = 13
# Everything in ASCII but letters and digits separates words; A-Z counts as a-z.
_SEPARATORS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_PLAIN = bytes(0x20 if b in _SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = "key long, n_words long, n_hit long, items array<long>, spans array<struct<from:int,to:int>>"


def normalised(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def windows_of(items: list[tuple[int, str | None]], window: int = WINDOW) -> dict[bytes, list[int]]:
    """Every window of the items' words, with the items that have it.

    An item of fewer words than a window is one window; an item without words has none.
    """
    found: dict[bytes, list[int]] = {}
    for item, text in items:
        tokens = normalised(text)
        for at in range(max(len(tokens) - window, 0) + 1 if tokens else 0):
            owners = found.setdefault(b" ".join(tokens[at : at + window]), [])
            if item not in owners:
                owners.append(item)
    return found


_automata: dict[int, ahocorasick.Automaton] = {}


def _automaton(windows: dict[bytes, list[int]]) -> ahocorasick.Automaton:
    """The automaton of ``windows``, built once in each worker process."""
    name = hash(frozenset((w, tuple(o)) for w, o in windows.items()))
    if name not in _automata:
        _automata.clear()
        made = ahocorasick.Automaton()
        for words, owners in windows.items():
            # Latin-1 gives each byte a character of its own, so offsets are byte offsets.
            made.add_word(f" {words.decode('latin-1')} ", (len(words) + 2, owners))
        made.make_automaton()
        _automata[name] = made
    return _automata[name]


def find_in(
    text: str | None, automaton: ahocorasick.Automaton | None
) -> tuple[int, int, list[int], list[dict[str, int]]]:
    """Words, words hit, items found, and the runs of hit words as offsets into ``text``."""
    tokens = normalised(text)
    if not tokens or automaton is None:
        return len(tokens), 0, [], []
    line = b" " + b" ".join(tokens) + b" "
    found = [(end + 1 - size, end, owners) for end, (size, owners) in automaton.iter(line.decode("latin-1"))]
    if not found:
        return len(tokens), 0, [], []
    # The space before a word has the word's number in the count of spaces.
    spaces = np.cumsum(np.frombuffer(line, np.uint8) == 0x20)
    change = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(change, spaces[[a for a, _, _ in found]] - 1, 1)
    np.add.at(change, spaces[[b for _, b, _ in found]] - 1, -1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    places = [m.span() for m in _WORD.finditer(text)]
    spans = [{"from": places[a][0], "to": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return len(tokens), int(hit.sum()), sorted({i for _, _, owners in found for i in owners}), spans


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    max_item_bytes: int = 200_000_000,
) -> DataFrame:
    """Where whole passages of ``benchmark`` occur in ``docs``: one row for each document.

    Columns: ``key``, ``n_words``, ``n_hit`` (words inside a window of any item), ``items``
    (ascending ids) and ``spans`` (runs of hit words, as code point offsets into the
    text, end exclusive). Null and empty texts have no words and no hits, and neither do
    items without words. Repeated rows get a row each; other columns are left out.

    The items go to every executor. Test sets are small; one beyond ``max_item_bytes`` is
    refused, to be passed in several parts.
    """
    items = benchmark.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_item_bytes:
        raise ValueError(f"The benchmark has {size} bytes of text, over max_item_bytes; pass it in parts.")
    windows = windows_of([(r["item"], r["text"]) for r in items.where(F.col("item").isNotNull()).collect()])
    shared, any_windows = docs.sparkSession.sparkContext.broadcast(windows), bool(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value) if any_windows else None
        for batch in batches:
            rows = [find_in(text, automaton) for text in batch.column(1).to_pylist()]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["key", "n_words", "n_hit", "items", "spans"],
            )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return with_package(rows).mapInArrow(scan, HITS).withColumnRenamed("key", key)


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """Whether at least a twentieth of a document's words lie in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
