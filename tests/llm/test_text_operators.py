"""The text operators on small rows made up for the tests, against plain Python versions."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import components, decontamination, language, mixing, near_duplicates, quality_rules, sharding, toxicity
from tillroll.llm.byte_words import utf8, word_hashes
from tillroll.llm.components import connected_components
from tillroll.llm.shared import saved
from tillroll.llm.site_quality import site_quality
from tillroll.llm.url_filter import ALLOW, BLOCK, UrlRule, example_urls, judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, shard string, score string"


def table(spark, texts, source=lambda i: "s"):
    """Documents with two columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", source(i), "x", "y") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n, stem=""):
    return " ".join(stem + "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


ODD = [None, "", " \t\n", "one", "One  TWO", "é ß x", "a" * 50_000, "w " * 30_000, "same text of a few words here", "same text of a few words here"]


def test_rows_without_a_key(spark):
    rng = random.Random(8)
    long, other = sentence(rng, 300), sentence(rng, 200)
    near = long.rsplit(" ", 1)[0] + " end"
    rows = [(5, long), (None, long), (None, near), (7, near), (None, other), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in rows], SCHEMA)
    found = near_duplicates.similar_documents(docs).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == {(5, 5): 1, (7, 5): 1, (None, 5): 2, (None, None): 2}
    single = docs.where("doc_id is not null").union(docs.where(F.col("text") == other))
    taken = mixing.mix(single)[0].agg(F.sum("taken")).first()[0]
    mixed = mixing.mixed_documents(single)
    assert mixed.agg(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] == taken > 0
    assert not mixed.where("doc_id is null").isEmpty()
    labels = spark.createDataFrame([(5, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    assert site_quality(docs, labels, F.col("source"), F.col("lang")).count() == 6
    assert toxicity.score_toxicity(docs, toxicity.sample_and_train(docs, labels)).count() == 6
    assert language.identify_language(docs, language.sample_and_train(docs)).count() == 6
    assert sharding.assign_shards(docs, "doc_id", 5).where("doc_id is null").select("shard").distinct().count() == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (500, 501), (501, 500)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {500: 500, 501: 500}


def test_nodes_below_their_roots_take_no_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "saved", lambda rows: stored.append(1) or saved(rows))
    links = [(i % 3, 10 + i) for i in range(30)] + [(10, 0), (5, 5), (None, 4)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {10 + i: i % 3 for i in range(30)} | {0: 0, 1: 1, 2: 2}
    # Only the links themselves.
    assert len(stored) == 1


def test_little_of_a_small_corpus_reaches_the_driver(spark, monkeypatch):
    rng, sizes = random.Random(3), []
    docs = table(spark, [sentence(rng, 60) for _ in range(20)] * 2)
    to_arrow = type(docs).toArrow

    def measured(rows):
        found = to_arrow(rows)
        sizes.append(found.nbytes)
        return found

    monkeypatch.setattr(type(docs), "toArrow", measured)
    assert near_duplicates.similar_documents(docs).select("component_id").distinct().count() == 20
    assert sizes
    assert max(sizes) < 1_000_000


def test_texts_that_only_share_passages_are_not_compared(spark):
    # Each text shares 30 of its 200 words with the next one, which another task reads.
    words = [f"w{i}" for i in range(170 * 12 + 30)]
    texts = [(i, " ".join(words[170 * i : 170 * i + 200])) for i in range(12)]
    rows = spark.createDataFrame(texts, "doc long, text string").repartition(12, "doc").selectExpr("doc as row", "doc", "text")
    signed = near_duplicates.signatures(rows, 3, 90).collect()
    assert len(signed) == 12
    assert not any(r["listed"] for r in signed)


def test_words_are_hashed_in_few_passes():
    body, bounds = utf8(pa.array(["some words " * 10_000, "", "words SOME"]))
    tracemalloc.start()
    hashes, per_row = word_hashes(body, bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert per_row.tolist() == [20_000, 0, 2]
    assert np.array_equal(hashes.reshape(-1, 2)[:-1], np.tile(hashes[-1:-3:-1], (10_000, 1)))
    # Each pass over the text that is kept takes eight bytes for one.
    assert peak < 24 * len(body)


def test_one_worker_picks_and_reads_texts(spark):
    # Two Python steps in a row would need two workers for each task, each with all bitmaps in memory.
    rows = table(spark, ODD).selectExpr("doc_id as row", "text")
    members = spark.createDataFrame([(1, 2, 3, 4)], "group long, print long, n long, of long")
    links = near_duplicates.verified_links(rows, members, 3, 90)
    steps = [line.strip(" :+-*()0123456789") for line in links._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    assert sum(step.startswith("MapInArrow") for step in steps) == 2


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (3, 70), (2, 45), (3, 100)])
def test_near_copies_equal_all_pairs(spark, width, percent):
    rng, texts = random.Random(1), []
    for size in [*range(1, 40), 60, 90, 150, 400, 1500]:
        base = sentence(rng, size).split()
        texts.append(" ".join(base).upper())
        for changes in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(changes * max(size // 60, 1)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = [] if rng.random() < 0.3 and len(copy) > 1 else ["new"]
            texts.append("\n".join(copy))
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))})
    root = list(range(len(sets)))
    for _ in range(len(sets)):
        before = list(root)
        for a in range(len(sets)):
            for b in range(a):
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = near_duplicates.similar_documents(table(spark, texts), width=width, percent=percent)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(root) - 60


def test_quality_counts_and_ablation(spark):
    texts = ["ab cd ef gh ij ab cd ef gh ij ab cd", "xx yy\nxx yy\n\n \n\nxx yy", "## a|b $ <c>", "one two three four five six seven eight nine ten", "GO " * 3 + "HOME NOW AND STAY THERE FOR EVER OK THEN"]
    entries = quality_rules.ledger(table(spark, texts))
    got = {r["doc_id"]: r for r in entries.collect()}
    assert [got[i]["n_repeat_words"] for i in range(5)] == [12, 0, 0, 0, 0]
    assert got[1]["n_dup_lines"] == 2 and got[1]["n_lines"] == 3 and got[2]["n_symbols"] == 6
    kept = [r["doc_id"] for r in entries.where(quality_rules.passes(quality_rules.STRICT)).collect()]
    assert kept == [3]
    report = {r["rule"]: (r["failing"], r["only_this"]) for r in quality_rules.ablation(entries, quality_rules.STRICT).collect()}
    assert report["few_words"] == (2, 1) and report["repeated_words"] == (1, 1) and report["shouting"] == (1, 1)


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    docs = table(spark, [sentence(rng, rng.randint(1, 900)) for _ in range(300)], lambda i: "abc"[min(i % 7, 2)])
    rows, again = (sorted(map(tuple, mixing.mix(docs, block_words=32)[0].collect())) for _ in range(2))
    assert rows == again and all(taken <= 3 * size for _, size, _, _, taken in rows)
    taken, target = Counter(), {}
    for i, _, _, goal, words in rows:
        taken["abc"[min(i % 7, 2)]] += words
        target["abc"[min(i % 7, 2)]] = goal
    assert all(abs(taken[s] - target[s]) <= 64 for s in "abc")
    mixed = mixing.mixed_documents(docs, block_words=32)
    assert mixed.select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] == sum(taken.values())


def test_small_sources_meet_their_targets(spark):
    sizes = {"a": 10, "b": 100, "c": 130, "d": 90, "e": 4000, "f": 2500}
    docs = table(spark, [" ".join(f"{s}{i}" for i in range(n)) for s, n in sizes.items()], lambda i: "abcdef"[i])
    setting, results = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(setting)
    for partitions in ("3", "8"):
        spark.conf.set(setting, partitions)
        results.append(sorted(map(tuple, mixing.mix(docs)[0].collect())))
    spark.conf.set(setting, before)
    assert results[0] == results[1]
    for _, size, _, target, taken in results[0]:
        # Within half a block, a sixteenth of a small source.
        assert abs(taken - target) <= max(min(size / 16, 128) / 2 + 4, 1), (size, target, taken)


def test_mixed_texts_are_passages_of_their_documents(spark):
    texts = [" ".join(f"{i}.{j}" for j in range(700)) for i in range(40)]
    docs = table(spark, texts, lambda i: "abc"[i % 3])
    mixed = mixing.mixed_documents(docs, block_words=32).select("doc_id", "text").collect()
    assert all(r["text"].strip() in texts[r["doc_id"]] for r in mixed)
    assert sum(len(r["text"].split()) for r in mixed) == mixing.mix(docs, block_words=32)[0].agg(F.sum("taken")).first()[0]
    # Blocks that follow on each other stay one text.
    assert max(len(r["text"].split()) for r in mixed) > 32


def test_targets_stop_at_three_times_the_size():
    assert mixing.source_targets({"a": 600, "b": 10, None: 290}) == {"a": pytest.approx(870 / 4), "b": 30, None: pytest.approx(870 * 3 / 4)}


def test_more_shards_take_rows_only_for_themselves(spark):
    rows = sharding.assign_shards(spark.range(20_000).withColumnRenamed("id", "k"), "k", 10, 12).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 10, 11)
    assert all(sorted(s) == list(range(len(s))) and 1700 < len(s) < 2300 for s in slots.values()) and len(slots) == 10
    assert abs(sum(r["grown_shard"] > 9 for r in rows) - 20_000 / 6) < 300


def test_benchmark_passages_and_their_offsets(spark):
    rng = random.Random(3)
    item = sentence(rng, 30)
    words = item.split()
    texts = [f"Before!! {'--'.join(words[4:20]).upper()}, after", " ".join(words[:12]), "Short, item", f"{item} {item}"]
    bench = spark.createDataFrame([(7, item), (8, "short item")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_benchmark(table(spark, texts), bench).collect()}
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) for i in range(4)] == [(18, 16, [7]), (12, 0, []), (2, 2, [8]), (60, 60, [7])]
    span = got[0]["spans"][0]
    assert texts[0][span["from"] : span["to"]] == "--".join(words[4:20]).upper()


def test_languages_on_texts_not_learned_from(spark):
    rng, kinds = random.Random(5), {"aa": "th", "bb": "sch", "cc": "ión"}
    texts = [(k, sentence(rng, 20, s)) for k, s in kinds.items() for _ in range(40)]
    model = language.train([t for _, t in texts], [k for k, _ in texts])
    tests = [(k, sentence(rng, 8, s)) for k, s in kinds.items() for _ in range(20)]
    got = language.identify_language(table(spark, [t for _, t in tests] + ["12 !", None]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == [k for k, _ in tests] + ["und", "und"]


def test_toxic_texts_not_learned_from(spark):
    rng = random.Random(6)

    vocabulary = sentence(rng, 400).split()

    def text(bad):
        words = rng.choices(vocabulary, k=60)
        for at in rng.sample(range(60), 3 if bad else 0):
            words[at] = rng.choice(["vilexx", "nastyyy", "rottenn"])
        return " ".join(words)

    model = toxicity.train([text(i % 4 == 0) for i in range(400)], [int(i % 4 == 0) for i in range(400)])
    got = toxicity.score_toxicity(table(spark, [text(i % 2) for i in range(100)]), model).orderBy("doc_id").collect()
    assert sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in got) >= 98


def test_urls_by_the_longest_rule_or_their_spelling(spark):
    urls = ["http://A.Com/x", "https://b.example.com/en/1?q=/", "ftp://www.example.com/en/#a", "http://com/", "no url", None, "http://notcom/x", "http://buy-pills-now.org/en/3", "http://www.museum.org/en/3", "http://x.com"]
    rules = [UrlRule(ALLOW, "com", "/"), UrlRule(BLOCK, "example.com", "/en/"), UrlRule(ALLOW, "www.example.com", "/en/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(pages, rules, example_urls(spark)).collect()}
    assert got[0] == ("a.com", "/x", "com/", ALLOW) and got[1] == ("b.example.com", "/en/1", "example.com/en/", BLOCK)
    assert got[2][2:] == ("www.example.com/en/", ALLOW) and got[3][2] == "com/" and got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][2] is None and got[9][1:3] == ("", None) and (got[7][3], got[8][3]) == (BLOCK, ALLOW)


def test_a_poor_site_counts_against_its_documents(spark):
    rng = random.Random(7)
    good, poor = (lambda: sentence(rng, 50)), (lambda: "BUY!! " * 30)
    docs = table(spark, [poor() if i % 2 and i < 200 else good() for i in range(400)], lambda i: "bad" if i < 200 else "fine")
    labels = spark.createDataFrame([(i, int(not (i % 2 and i < 200))) for i in range(0, 400, 3)], "doc_id long, quality int")
    rows = site_quality(docs, labels, F.col("source"), F.col("lang")).collect()
    assert all(r["kept"] != bool(r["doc_id"] % 2 and r["doc_id"] < 200) for r in rows)
    assert max(r["path_rate"] for r in rows if r["host"] == "bad") < min(r["path_rate"] for r in rows if r["host"] == "fine")
