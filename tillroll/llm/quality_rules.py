"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for a document. The ledger keeps its measurements and one
bit for each rule that it fails, so that a new policy, or the effect of dropping a rule
from one, is worked out from the bits without reading any text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import WORD, words

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements of a document; true means that it fails."""

    name: str
    fails: Column


@dataclass(frozen=True)
class Policy:
    """A version of the rules in force: a document is dropped if it fails any of them."""

    version: str
    rules: tuple[str, ...]


def rules() -> list[Rule]:
    """All rules, in the order of their bits. Append new rules; never reorder them."""
    n = F.col("n_words")
    return [
        Rule("few_words", n < 10),
        Rule("repeated_words", 100 * F.col("n_repeat_words") > 20 * n),
        Rule("many_symbols", 100 * F.col("n_symbols") > 10 * n),
        Rule("repeated_lines", 100 * F.col("n_dup_lines") > 30 * F.col("n_lines")),
        Rule("odd_word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)),
        Rule("shouting", 2 * F.col("n_upper") > F.col("word_chars")),
    ]


BASE = Policy("base", ("few_words", "repeated_words"))
# Repeated lines are in the ledger but not in force: the rule drops good lists and tables,
# and hardly any bad text that repeated words let through.
STRICT = Policy("strict-1", ("few_words", "repeated_words", "many_symbols", "odd_word_length", "shouting"))


def repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a window of five words found twice or more.

    Each window becomes one hash. Only a text with equal hashes has them sorted, to find
    which windows repeat, and their positions sorted again, to count each word once.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(pairs: Column) -> Column:
            last = F.size(pairs) - 1
            return F.sort_array(
                F.transform(
                    F.filter(
                        pairs,
                        lambda p, k: ((k > 0) & (pairs[F.greatest(k - 1, F.lit(0))]["h"] == p["h"]))
                        | ((k < last) & (pairs[F.least(k + 1, last)]["h"] == p["h"])),
                    ),
                    lambda p: p["i"],
                )
            )

        def count(at: Column) -> Column:
            start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            return F.aggregate(
                at,
                start,
                lambda s, i: F.struct(
                    (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n"), (i + WINDOW).alias("end")
                ),
                lambda s: s["n"],
            )

        return count(bound(placed, twice))

    def over(tokens: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(tokens) - WINDOW),
            lambda i: F.xxhash64(*[tokens[i + k] for k in range(WINDOW)]),
        )
        return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return F.when(F.size(tokens) > WINDOW, bound(tokens, over)).otherwise(0).cast("long")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of measurements for each document: ``key`` and the counts that the rules use."""
    lines = F.filter(F.split("body", "\n", -1), lambda line: line.rlike(WORD))
    counted = bound(lines, lambda x: F.array(F.size(x), F.size(F.array_distinct(x))))
    return (
        docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("body"))
        .withColumns({"tokens": words(F.col("body")), "lines": counted})
        .select(
            key,
            F.size("tokens").cast("long").alias("n_words"),
            F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
            (F.length("body") - F.length(F.regexp_replace("body", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            (F.col("lines")[0] - F.col("lines")[1]).cast("long").alias("n_dup_lines"),
            F.col("lines")[0].cast("long").alias("n_lines"),
            repeated_words(F.col("tokens")).alias("n_repeat_words"),
            (F.length("body") - F.length(F.regexp_replace("body", r"\p{Lu}+", ""))).cast("long").alias("n_upper"),
        )
    )


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements of every document and ``failed``, one bit for each rule it fails.

    A null text counts as empty, and an empty text fails ``few_words``. Repeated rows get
    a row each; other columns of ``docs`` are left out, whatever their names.
    """
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(rules()):
        bits = bits + F.when(rule.fails, F.lit(1 << place)).otherwise(0).cast("long")
    return measure(docs, key, text).withColumn("failed", bits)


def mask(policy: Policy) -> int:
    """The bits of the rules that ``policy`` has in force."""
    places = {rule.name: place for place, rule in enumerate(rules())}
    return sum(1 << places[name] for name in policy.rules)


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger fails none of the rules of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def kept_documents(docs: DataFrame, policy: Policy = STRICT, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, unchanged."""
    whole = docs.select(F.struct("*").alias("whole"), F.col(text).alias("text"))
    return ledger(whole, "whole").where(passes(policy)).select("whole.*")


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that only it drops.

    The second figure is what the policy would keep in addition without that rule. The
    ledger is first counted by its bits, so only a few rows reach the last step.
    """
    in_force = F.lit(mask(policy)).cast("long")
    by_bits = entries.groupBy(F.col("failed").bitwiseAND(in_force).alias("bits")).count()
    names = F.array(
        *[
            F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << place).cast("long").alias("bit"))
            for place, rule in enumerate(rules())
            if rule.name in policy.rules
        ]
    )
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        by_bits.select("bits", "count", F.inline(names))
        .groupBy("rule")
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
        .select(F.lit(policy.version).alias("policy"), "rule", "failing", "only_this")
    )
