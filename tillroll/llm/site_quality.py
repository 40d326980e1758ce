"""Document quality from its own text and from the sites that it comes from.

A classifier judges each text. The documents of a host, and those below a path of it, then
say how good that place is: its rate is shrunk toward the host's, and the host's toward
that of the whole corpus, the more so the fewer documents there are. The strength of the
shrinking is estimated from how much places differ beyond chance (empirical Bayes).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import labelled_sample, saved, words

EVIDENCE = ["log_words", "variety", "word_length", "symbols", "capitals", "shouts", "line_variety"]


def text_evidence(docs: DataFrame, text: str) -> DataFrame:
    """Add the numbers by which the classifier judges a text, all 0 for one without words."""
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.greatest(F.size("_words"), F.lit(1))
    lines = F.split(body, "\n")

    def share(pattern: str) -> Column:
        return (F.length(body) - F.length(F.regexp_replace(body, pattern, ""))) / n

    number = {
        "log_words": F.log1p(F.size("_words")),
        "variety": F.log1p(F.size(F.array_distinct("_words"))) / F.log1p(n),
        "word_length": F.length(body) / n,
        "symbols": F.least(share(r"[#*$%&|<>]+"), F.lit(3.0)),
        "capitals": F.least(share(r"\p{Lu}+"), F.lit(5.0)),
        "shouts": F.least(share("!+"), F.lit(2.0)),
        "line_variety": F.size(F.array_distinct(lines)) / F.size(lines),
    }
    counted = docs.withColumn("_words", words(F.col(text)))
    return counted.withColumns(
        {k: F.when(F.size("_words") > 0, F.least(v.cast("double"), F.lit(50.0))).otherwise(0.0) for k, v in number.items()}
    ).drop("_words")


def _log_odds(rate: Column) -> Column:
    safe = F.greatest(F.least(rate, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(safe / (1 - safe))


def _strength(places: DataFrame, total: str, count: str, above: Column) -> float:
    """Documents that the rate of the level above is worth, by the method of moments.

    Places whose rates vary little more than chance allows are shrunk strongly.
    """
    rate, n = F.col(total) / F.col(count), F.col(count)
    row = (
        places.where(n >= 2)
        .agg(
            F.sum(n * F.pow(rate - above, 2)).alias("spread"),
            F.sum(above * (1 - above)).alias("chance"),
            F.sum(n * above * (1 - above)).alias("most"),
        )
        .first()
    )
    if not row["most"]:
        return 1000.0
    between = max((row["spread"] - row["chance"]) / row["most"], 1e-3)
    return min(max(1 / between - 1, 1.0), 1000.0)


def site_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_label: int = 3000,
) -> DataFrame:
    """The quality of every document, from its text, its path and its host.

    One row for each row of ``docs``: ``key``, ``host``, ``path``, ``text_score`` (of the
    classifier alone), ``path_rate`` and ``host_rate`` (shrunk rates of good documents, the
    document itself left out), ``score`` and ``kept`` (0.5 or more). ``labels`` says of some
    documents whether they are good (1) or not (0); at most ``per_label`` of either teach
    the classifier. If only one kind is labelled, every text scores the same.

    Null texts count as empty. A null host or path is a place of its own. Repeated rows
    get a row each; other columns are left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), host.alias("host"), path.alias("path"))
    known = labels.select(F.col(key).alias("of"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sample = labelled_sample(known.dropDuplicates(["of"]), "label", "of", per_label)
    taught = text_evidence(rows.join(F.broadcast(sample), F.col("key") == F.col("of")), "text").select("label", *EVIDENCE)
    taught = saved(taught)
    seen = {r["label"]: r["count"] for r in taught.groupBy("label").count().collect()}
    odds = F.lit(0.0)
    if len(seen) == 2:
        vectors = VectorAssembler(inputCols=EVIDENCE, outputCol="features").transform(taught)
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors)
        odds = F.lit(float(model.intercept))
        for name, weight in zip(EVIDENCE, model.coefficients, strict=True):
            odds = odds + F.col(name) * float(weight)
        # The sample has the labels in other shares than the corpus.
        true = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        shift = F.log(F.lit(true[1] / true[0])) - F.log(F.lit(seen[1] / seen[0]))
        odds = odds + shift
    judged = saved(
        text_evidence(rows, "text").select("key", "host", "path", (1 / (1 + F.exp(-odds))).alias("text_score"))
    )

    paths = judged.groupBy("host", "path").agg(F.sum("text_score").alias("path_good"), F.count("*").alias("path_docs"))
    hosts = paths.groupBy(F.col("host").alias("of_host")).agg(
        F.sum("path_good").alias("host_good"), F.sum("path_docs").alias("host_docs")
    )
    everywhere = hosts.agg(F.sum("host_good") / F.sum("host_docs")).first()[0]
    overall = F.lit(float(everywhere if everywhere is not None else 0.5))
    for_hosts = _strength(hosts, "host_good", "host_docs", overall)
    places = saved(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))))
    whole_host = (F.col("host_good") + for_hosts * overall) / (F.col("host_docs") + for_hosts)
    for_paths = _strength(places, "path_good", "path_docs", whole_host)

    # A document's own score doesn't speak for its place.
    own = F.col("text_score")
    host_rate = (F.col("host_good") - own + for_hosts * overall) / (F.col("host_docs") - 1 + for_hosts)
    path_rate = (F.col("path_good") - own + for_paths * F.col("host_rate")) / (F.col("path_docs") - 1 + for_paths)
    by_place = places.select(
        F.col("of_host"), F.col("path").alias("of_path"), "path_good", "path_docs", "host_good", "host_docs"
    )
    score = 1 / (1 + F.exp(-(_log_odds(own) + _log_odds(F.col("path_rate")) - _log_odds(overall))))
    return (
        judged.join(by_place, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
        .withColumn("host_rate", host_rate)
        .withColumn("path_rate", path_rate)
        .withColumn("score", score)
        .select(F.col("key").alias(key), "host", "path", "text_score", "host_rate", "path_rate", "score", (F.col("score") >= 0.5).alias("kept"))
    )
