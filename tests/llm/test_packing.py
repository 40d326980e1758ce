"""Token ids and their places in sequences. All texts are made up."""

from __future__ import annotations

import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import packing
from tillroll.llm.packing import pack, places, token_pieces


@pytest.fixture(scope="module")
def definition() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


ODD = [None, "", " ", "  a  b ", "\n x \r\n y\t", "it's  'll", "é ß　ж x", "a \x1c b", "x<|endoftext|> y", "w" * 5000, "one two " * 3000]


def test_pieces_hold_the_ids_of_the_tokenizers_library(spark, definition):
    plain = Tokenizer.from_file(definition)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, "a", "x"), (3, ODD[3], "x")], "doc_id long, text string, piece string")
    got = defaultdict(list)
    for r in token_pieces(docs, definition, length=64).orderBy("piece").collect():
        got[r["doc_id"]].append(r)
    assert len(got[3]) == 2 and got[3][0] == got[3][1] and len(got[None]) == 1
    for i, text in enumerate(ODD):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = got[i][:1] if i == 3 else got[i]
        assert [x for p in pieces for x in p["ids"]] == ids
        assert [p["start"] for p in pieces] == [sum(q["length"] for q in pieces[:n]) for n in range(len(pieces))]
        assert all(p["length"] == len(p["ids"]) and p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4")) for p in pieces)
        assert 0 < pieces[0]["length"] <= 64 and all(p["length"] == 64 for p in pieces[1:])


def test_other_definitions_go_through_the_library(definition):
    rules = json.load(open(definition, encoding="utf-8"))
    rules["pre_tokenizer"]["add_prefix_space"] = True
    changed = json.dumps(rules)
    assert packing.encoder(changed)("so it is").tolist() == Tokenizer.from_str(changed).encode("so it is", add_special_tokens=False).ids


def test_each_place_keeps_the_sum_of_squares_smallest():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.randint(1, 12)
        lengths = [rng.randint(1, capacity) for _ in range(40)]
        rooms: list[int] = []
        for length, sequence, offset in zip(lengths, *places(lengths, capacity), strict=True):

            def squares(at):
                after = [room - length * (i == at) for i, room in enumerate(rooms)]
                return sum(after.count(r) ** 2 for r in range(1, capacity))

            fitting = [i for i, room in enumerate(rooms) if room >= length]
            if fitting:
                assert sequence in fitting and squares(sequence) == min(map(squares, fitting))
            else:
                assert sequence == len(rooms)
            if sequence == len(rooms):
                rooms.append(capacity)
            assert offset == capacity - rooms[sequence] and rooms[sequence] >= length
            rooms[sequence] -= length


def test_sequences_are_gapless_and_nearly_full(spark):
    rows = spark.range(6000).select(F.lit(7).alias("doc_id"), (1 + F.pmod(F.xxhash64("id"), F.lit(100))).alias("length"), F.lit("x").alias("offset"))
    packed = pack(rows, capacity=100, group=2500)
    assert packed.columns == ["doc_id", "length", "sequence_id", "offset"]
    sequences = defaultdict(list)
    for r in packed.collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
        total += at
    assert sum(map(len, sequences.values())) == 6000 and total / 100 > 0.98 * len(sequences)
    assert pack(rows.limit(0)).count() == 0
