"""Collocations against plain counting. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.collocations import FILE_ROWS, codes, collocations, frequent_codes, phrase_ids, stored, word_ids, word_relation


def plain_collocations(rows, longest, least, covered, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + k]) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {}
    for (lang, *words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                inside[part] = max(inside.get(part, 0), a)
    ranked = {}
    for phrase, a in frequent.items():
        if 100 * inside.get(phrase, 0) < covered * a:
            lang, *words = phrase
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, i + 1, text.decode(), -a, left, right, total[lang], -score)
        for lang, found in ranked.items()
        for i, (score, a, text, left, right) in enumerate(sorted(found)[:top])
    }


@pytest.mark.parametrize(("longest", "least", "covered", "top"), [(3, 10, 50, 2000), (4, 3, 70, 40), (2, 2, 50, 5)])
def test_phrases_equal_plain_counting(spark, monkeypatch, longest, least, covered, top):
    monkeypatch.setattr("tillroll.llm.collocations.CHUNK_BYTES", 2000)
    rng, rows = random.Random(longest), [("en", None), ("en", ""), (None, ". ,"), ("fr", "\t one\x0btwo ")]
    words = [*"abcdefghij", "É", "ｗ", "NEW", "York", "\x01", "'"]
    for _ in range(300):
        text = "".join(rng.choice(words[: rng.randint(2, 16)]) + rng.choice(["  ", " ", " ", " ", "\t", ", ", "\n", "!"]) for _ in range(rng.randint(1, 60)))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text))
    rows += rows[-20:]
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, id string")
    found = collocations(docs, longest=longest, least=least, covered_percent=covered, top=top)
    expected = plain_collocations(rows, longest, least, covered, top)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) > 10 and set(got) == expected


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("en", "one"), ("en", None)], "lang string, text string")
    assert collocations(docs).count() == 0 and collocations(docs.limit(0)).count() == 0


def test_files_of_a_relation_hold_few_rows(spark):
    rows = stored(spark.range(100).coalesce(1), "places")
    sizes = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 100
    assert max(sizes) <= FILE_ROWS < 100


def test_rare_phrases_are_not_counted_by_themselves(spark):
    texts = [f"new york a{i} b{i}" for i in range(12)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    has = frequent_codes(word_relation(docs), 10)

    def passes(left, right):
        return has(codes(phrase_ids(word_ids("en", [left]), word_ids("en", [right])))).item()

    assert passes(b"new", b"york")
    assert not any(passes(b"a%d" % i, b"b%d" % i) for i in range(12))
