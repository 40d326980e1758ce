"""Runs of words, against a plain search over all periods. All texts are made up."""

from __future__ import annotations

import random

from tillroll.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least):
    found = []
    for period in range(1, len(words) // 3 + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))] + [False]
        for i in range(period, len(words)):
            if same[i] and not same[i - 1]:
                start, length = i - period, same.index(False, i) - i + period
                stretch = words[start : start + length]
                smallest = next(q for q in range(1, period + 1) if stretch[q:] == stretch[:-q])
                if smallest == period and length >= max(least, 3 * period):
                    found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    rng, total = random.Random(1), 0
    for _ in range(300):
        words, least = [], rng.choice([3, 6, 12, 24, 24, 40])
        while len(words) < rng.randint(0, 150):
            if rng.random() < 0.5:
                words += rng.choices([b"a", b"b"], k=rng.randint(1, 30))
            else:
                cycle = rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 40))
                words += (cycle * 9)[: rng.randint(1, 8 * len(cycle))]
        runs = plain_runs(words, least)
        total += len(runs)
        assert find_runs(words, least) == runs
    assert total > 300


def test_very_long_runs():
    assert find_runs([b"w"] * 200_000) == [(0, 200_000, 1)]
    nested = [(i * 3001, 3000, 1) for i in range(5)] + [(0, 15005, 3001)]
    assert sorted(find_runs(([b"a"] * 3000 + [b"b"]) * 5)) == sorted(nested)


def test_odd_rows(spark):
    again = "Stop it\tnow " * 12
    rows = [(1, again, "x"), (1, again, "x"), (None, None, "x"), (2, "", None), (3, " \n ", "x"), (4, "one  two\nthree", "x"), (5, "stop it now Stop it now " * 3 + "stop", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs(docs)
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()), key=str)
    run = (1, [(0, 36, 3)], "Stop it now")
    assert got == sorted([run, run, (None, [], ""), (2, [], ""), (3, [], ""), (4, [], "one two three"), (5, [], "stop it now Stop it now " * 3 + "stop")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0 and found.columns == ["doc_id", "runs", "collapsed"]
