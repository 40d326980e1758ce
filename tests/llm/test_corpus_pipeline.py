"""The stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def numbered(stem, n):
    return " ".join(f"{stem}{i}" for i in range(n))


def test_a_copy_with_a_passage_added_is_dropped(spark):
    text = numbered("w", 100)
    docs = documents(spark, [(1, text, "s"), (2, f"{text} {numbered('added', 15)}", "s"), (3, numbered("other", 100), "s")])
    kept = [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 2 and 3 in kept


def test_copies_with_missing_and_shared_ids(spark):
    text, other, third = numbered("w", 100), numbered("other", 100), numbered("third", 100)
    near = f"{text} end"
    rows = [(None, text, "s"), (None, near, "s"), (7, text, "s"), (7, near, "s"), (7, other, "s"), (7, other, "s"), (None, third, "s"), (8, None, "s"), (8, None, "s"), (9, "", "s")]
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "source"]
    left = Counter((r["doc_id"], r["text"]) for r in kept.collect())
    assert sum(left[i, t] for i in (None, 7) for t in (text, near)) == 1
    assert left[7, other] == left[None, third] == left[8, None] == left[9, ""] == 1 and sum(left.values()) == 5


def test_only_text_of_the_benchmark_goes(spark, tmp_path):
    item = numbered("item", 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = numbered("w", 50)
    rows = [(None, item, "s"), (5, item, "s"), (5, clean, "s"), (None, clean, "s"), (6, f"{item} {numbered('w', 500)}", "s"), (6, None, "s")]
    kept = corpus_pipeline.drop_benchmark_text(spark, documents(spark, rows), str(tmp_path))
    left = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(left) == 4 and not any(t == item for _, t in left)


def test_all_stages(spark, tmp_path):
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in "rstlnm"]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 400))) + "." for _ in range(60)]
    item = " ".join(rng.choices(words, k=30))
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, f"{t} more", "en", "s0", len(t) + 5) for i, t in enumerate(texts[:20])]
    rows += [(200, item, "en", "s1", len(item)), (201, "too short", "en", "s1", 9), (202, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    plain = {i: t for i, t, *_ in rows}
    assert all(r["text"].strip() in plain[r["doc_id"]] and r["n_chars"] == len(r["text"]) for r in found)
    ids = {r["doc_id"] for r in found}
    assert not ids & {200, 201, 202} and len(ids) > 40
    assert not any(i in ids and 100 + i in ids for i in range(20))
    places = {(r["shard"], r["slot"]) for r in found}
    assert len(places) == len(found) and all(s == 0 or (shard, s - 1) in places for shard, s in places)
