"""Per-product demand baselines over sliding-window totals, and spike detection.

Both detectors learn what is normal for each product from its own window totals
(one value per window in which the product sold), instead of one fixed threshold
for every product. The window totals are computed once and checkpointed to the
session's checkpoint folder; the per-product statistics are grouped aggregates
(combined in every task before the shuffle, so a product selling in many windows
is never gathered into one task) joined back to the totals, which adaptive
execution broadcasts when the statistics are small and splits when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.windows import sliding_product_quantity
from tillroll.session import checkpoint_root

# Scale that makes the median absolute deviation estimate a normal standard deviation.
MAD_TO_SD = 1.4826
# Robust z-score above which a window is anomalous (the usual modified z-score cut-off).
ROBUST_Z_CUTOFF = 3.5


def window_totals_once(feed: DataFrame) -> DataFrame:
    """The feed's sliding-window totals, written once so several uses share them."""
    checkpoint_root(feed.sparkSession)
    return sliding_product_quantity(feed).checkpoint(eager=True)


def adaptive_spike_alerts(feed: DataFrame, k: float = 3.0) -> DataFrame:
    """Windows where a product's total exceeds its own mean + k × population sd."""
    totals = window_totals_once(feed)
    stats = totals.groupBy("product_id").agg(
        F.avg("total_quantity").alias("baseline_mean"),
        F.stddev_pop("total_quantity").alias("baseline_sd"),
        F.count("*").alias("_windows"),
    )
    alert = (F.col("_windows") > 1) & (
        F.col("total_quantity") > F.col("baseline_mean") + F.lit(k) * F.col("baseline_sd")
    )
    return totals.join(stats, "product_id").where(alert).select(
        "window_start", "window_end", "product_id", "total_quantity", "baseline_mean", "baseline_sd"
    )


def _median(values: str) -> Column:
    """The median to within 1/10,000 of the ranks, in a buffer of bounded size."""
    return F.percentile_approx(values, 0.5, 10_000).cast("double")


def learned_spike_scores(feed: DataFrame, cutoff: float = ROBUST_Z_CUTOFF) -> DataFrame:
    """Score every (window, product) total against the product's learned baseline.

    The baseline is the median and the median absolute deviation (MAD) of the
    product's window totals, both robust to the spikes they are meant to find.
    ``score`` is the robust z-score ``(total − median) / (1.4826 × MAD)``; when a
    product's MAD is 0 its population standard deviation stands in, and when that
    is 0 too the score is 0. ``is_anomaly`` marks scores above ``cutoff``.
    """
    totals = window_totals_once(feed)
    centre = totals.groupBy("product_id").agg(
        _median("total_quantity").alias("baseline_median"),
        F.stddev_pop("total_quantity").alias("_sd"),
        F.count("*").alias("windows_seen"),
    )
    deviations = totals.join(centre, "product_id").withColumn(
        "_dev", F.abs(F.col("total_quantity") - F.col("baseline_median"))
    )
    spread = deviations.groupBy("product_id").agg(_median("_dev").alias("baseline_mad"))
    scored = deviations.join(spread, "product_id")
    scale = (
        F.when(F.col("baseline_mad") > 0, F.col("baseline_mad") * F.lit(MAD_TO_SD))
        .when(F.col("_sd") > 0, F.col("_sd"))
    )
    score = F.coalesce((F.col("total_quantity") - F.col("baseline_median")) / scale, F.lit(0.0))
    return scored.select(
        "window_start",
        "window_end",
        "product_id",
        "total_quantity",
        "windows_seen",
        "baseline_median",
        "baseline_mad",
        score.alias("score"),
        (score > F.lit(cutoff)).alias("is_anomaly"),
    )
