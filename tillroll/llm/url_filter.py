"""URL filtering by rules, and by gradient-boosted trees where no rule applies.

The trees see only the URL's spelling: its length and depth, digits, entropy, parameters,
and how often labelled URLs with the same suffix are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import labelled_sample

ALLOW, BLOCK = "allow", "block"
# Made-up hosts that show how wanted and unwanted sites are usually spelled.
WANTED_HOSTS = (
    "news.rivertown.org", "www.gardenclub.com", "blog.oakhill.net", "m.citylibrary.org", "en.openatlas.org",
    "docs.fieldnotes.net", "bakery.com", "www.trainmuseum.net", "forum.woodcraft.com", "physics.lakeside.org",
    "www.saint-martin.org", "recipes.homestead.com",
)
UNWANTED_HOSTS = (
    "cheap-meds.com", "www.win-casino-88.net", "adult-cams.org", "free-money-now.com", "hot-x-videos.net",
    "blog.buy-pills.org", "m.link-farm.com", "best-loans-4u.net", "www.spam-links.org", "xxx-zone.com",
    "replica-watches.net", "seo-traffic.org",
)
EXAMPLE_PATHS = ("/", "/en/1204", "/de/88.html", "/fr/4015/", "/es/771?page=2&ref=x", "/en/30519#top", "/en/9?utm_source=feed")
FEATURES = [
    "url_length", "host_length", "host_depth", "path_depth", "digit_ratio", "hyphens", "entropy", "parameters",
    "is_https", "suffix_urls", "suffix_blocked",
]


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Trees, or the only verdict seen in training, and the suffix counts they refer to."""

    trees: GBTClassificationModel | None
    only: str
    suffixes: DataFrame


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for null or without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return urls.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def matching_rule(rules: Sequence[UrlRule], value: str) -> Column:
    """The ``value`` (a field of the rule) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit(f".{rule.host}"))) & F.startswith(
            F.col("path"), F.lit(rule.path)
        )
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def _spelling(rows: DataFrame, url: str) -> DataFrame:
    text = F.coalesce(F.col(url), F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))

    def add(total: Column, letter: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, letter, F.lit("")))) / length
        return total - share * F.log2(share)

    letters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    number = {
        "url_length": F.length(text),
        "host_length": F.length("host"),
        "host_depth": F.size(F.split("host", r"\.")),
        "path_depth": F.size(F.split("path", "/")),
        "digit_ratio": F.length(F.regexp_replace(text, "[^0-9]", "")) / length,
        "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
        "entropy": F.aggregate(letters, F.lit(0.0), add),
        "parameters": F.length(F.regexp_replace(text, "[^=]", "")),
        "is_https": F.startswith(text, F.lit("https://")).cast("int"),
    }
    return rows.withColumns({name: value.cast("double") for name, value in number.items()}).withColumn(
        "suffix", F.substring_index("host", ".", -1)
    )


def _features(rows: DataFrame, url: str, suffixes: DataFrame) -> DataFrame:
    # There are no more suffixes than URLs in the training sample. Most URLs share a few
    # suffixes, so a shuffle by suffix would gather them in a few tasks.
    spelled = _spelling(rows, url).join(F.broadcast(suffixes), F.col("suffix") == F.col("of_suffix"), "left")
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        spelled.fillna({"suffix_urls": 0.0, "suffix_blocked": 0.5})
    )


def example_urls(spark: SparkSession) -> DataFrame:
    """A small table of labelled URLs: every example host with every example path."""
    rows = [
        (f"{scheme}://{host}{path}", verdict)
        for verdict, hosts in ((ALLOW, WANTED_HOSTS), (BLOCK, UNWANTED_HOSTS))
        for host in hosts
        for path, scheme in zip(EXAMPLE_PATHS, ("http", "https") * len(EXAMPLE_PATHS), strict=False)
    ]
    return spark.createDataFrame(rows, "url string, verdict string")


def train(labelled: DataFrame, per_label: int = 5000, seed: int = 11) -> UrlModel:
    """Trees from at most ``per_label`` URLs of each verdict (columns ``url``, ``verdict``)."""
    url = "url"
    sample = with_parts(labelled_sample(labelled.select(url, "verdict"), "verdict", url, per_label))
    blocked = (F.col("verdict") == BLOCK).cast("double")
    suffixes = sample.groupBy(F.substring_index("host", ".", -1).alias("of_suffix")).agg(
        F.log1p(F.count("*")).alias("suffix_urls"), ((F.sum(blocked) + 1) / (F.count("*") + 2)).alias("suffix_blocked")
    )
    seen = sorted(r["verdict"] for r in sample.select("verdict").distinct().collect())
    if len(seen) < 2:
        return UrlModel(None, seen[0] if seen else ALLOW, suffixes)
    rows = _features(sample, url, suffixes).select("features", blocked.alias("label"))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=seed, subsamplingRate=1.0).fit(rows)
    return UrlModel(trees, ALLOW, suffixes)


def judge_urls(
    urls: DataFrame, rules: Sequence[UrlRule], labelled: DataFrame, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """One row for each row of ``urls``: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits a URL decides. Trees learned from ``labelled`` (``url`` and
    ``verdict``) decide the others; ``block_score`` is their probability that a URL is to
    be blocked, null where a rule decided. Null URLs and those without ``://`` have an empty
    host and path and go to the trees. If all labelled URLs have one verdict, the others
    get it too, and without any they are allowed. Other columns are left out.
    """
    parts = with_parts(urls.select(F.col(key), F.col(url)), url)
    ruled = parts.withColumns({"rule": matching_rule(rules, "name"), "verdict": matching_rule(rules, "verdict")})
    model = train(labelled)
    if model.trees is None:
        score = F.lit(1.0 if model.only == BLOCK else 0.0)
        scored = ruled
    else:
        scored = model.trees.transform(_features(ruled, url, model.suffixes))
        score = vector_to_array("probability")[1]
    learned = F.when(score >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        key,
        "host",
        "path",
        "rule",
        F.coalesce("verdict", learned).alias("verdict"),
        F.when(F.col("rule").isNull(), score).alias("block_score"),
    )
