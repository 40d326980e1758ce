"""Documents as token ids, packed into training sequences of one length.

A document is placed where it leaves the open sequences most evenly spread: of all that hold
it, the choice is one after which the sum of the squared numbers of open sequences, by the
room left in them, is smallest. No kind of gap then piles up, and later documents find one
that fits. Documents come longest first, and a new sequence begins only when none has room.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.shared import saved, with_package

SEQUENCE = 2048
# Documents that are packed together. More leave less room unused, fewer make more tasks.
GROUP = 8192
# What the byte-level tokenizers take for a word.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NEVER = np.iinfo(np.int64).max
PIECES = "key long, piece int, start long, length long, ids array<int>, ids_crc32 long"


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for a definition of the tokenizers library.

    Byte-level pair encodings, in which a merge's rank is its token's id, go through tiktoken,
    which gives the same ids several times faster. A worker process builds it once.
    """
    rules = json.loads(definition)
    model, split = rules["model"], rules["pre_tokenizer"] or {}
    vocabulary = model.get("vocab") if model["type"] == "BPE" else {}
    merged = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in model.get("merges", [])]
    plain = not rules["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    if not (plain and merged == list(range(256, 256 + len(merged)))):
        tokenizer = Tokenizer.from_str(definition)
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    # Visible bytes stand for themselves in the vocabulary, the others for characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    encoding = tiktoken.Encoding("documents", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def token_pieces(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE, end_id: int = 0
) -> DataFrame:
    """The token ids of every document, closed by ``end_id``, in pieces of ``length`` at most.

    ``tokenizer`` is the path of a definition for the tokenizers library. Only longer
    documents are cut, and only their first piece may be short. Columns: ``key``, ``piece``
    (from 0), ``start`` (ids before it), ``length``, ``ids`` and ``ids_crc32``, the checksum
    of the ids as little-endian 32-bit numbers. A null or empty text has ``end_id`` alone.
    Repeated rows get pieces each; other columns are left out, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(shared.value)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch, rows, bodies = whole.slice(at, 500), [], []
                for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = np.append(ids_of(body or ""), end_id).astype("<i4")
                    bodies.append(ids)
                    cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                    rows += [(name, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                key, piece, start, size, crc = (pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))
                ends = np.cumsum([0, *size.to_pylist()])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(bodies)))
                yield pa.RecordBatch.from_arrays([key, piece, start, size, ids, crc], ["key", "piece", "start", "length", "ids", "ids_crc32"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return with_package(rows).mapInArrow(encode, PIECES).withColumnRenamed("key", key)


def places(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset for each length, in the order given."""
    open_ones = np.zeros(capacity + 1, np.int64)  # by room left; full ones don't count
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, used = [], [], 0
    for length in lengths:
        # What the sum of squares grows by, for every room from ``length`` up.
        growth = 2 * (open_ones[: capacity - length] - open_ones[length:-1]) + 2
        growth[:1] -= 2 * open_ones[0] + 1
        growth[open_ones[length:-1] == 0] = NEVER
        best = int(growth.argmin()) if len(growth) else 0
        room = best + length if len(growth) and growth[best] < NEVER else capacity
        if room == capacity:
            sequence, used = used, used + 1
        else:
            sequence = by_room[room].pop()
            open_ones[room] -= 1
        if room > length:
            by_room[room - length].append(sequence)
            open_ones[room - length] += 1
        sequences.append(sequence)
        offsets.append(capacity - room)
    return sequences, offsets


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence, added.

    Pieces fill a sequence from 0 without gaps, up to ``capacity``; none may be longer. They are
    dealt at random into groups of about ``group``, each packed by one task, longest first.
    Equal inputs in equal order give equal places. All columns are kept but for earlier ones
    with the two names. An empty table gives an empty table.
    """
    rows = saved(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    groups = -(-rows.count() // group) or 1
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    kept = pieces.drop("sequence_id", "offset").columns

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([(length, "descending"), ("_row", "ascending")])
        sequences, offsets = places(table[length].to_pylist(), capacity)
        first = table["_group"][0].as_py() << 32
        return table.select(kept).append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first)).append_column(
            "offset", pa.array(offsets, pa.int64())
        )

    schema = rows.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return with_package(dealt).groupBy("_group").applyInArrow(fill, schema)
