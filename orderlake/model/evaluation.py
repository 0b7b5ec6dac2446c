"""Evaluation metrics for the large-order classifier.

A scored DataFrame has one row per example with `label`, `weight` and `score`, the probability of label 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import (
    LARGE_ORDER_THRESHOLD,
    category_or_unknown,
    is_at_least,
)
from orderlake.functions.measures import WEIGHT, weighted_count, weighted_sum
from orderlake.model.classifier import (
    fit_classifier,
    large_order_probability,
    with_score,
)
from orderlake.model.examples import (
    TEST,
    TRAIN,
    label,
    filter_split,
    filter_usable_orders,
)
from orderlake.model.features import FittedModel
from orderlake.model.spec import DEFAULT_SPEC, ModelSpec
from orderlake.operators.ordered import roc_auc
from orderlake.operators.summaries import build_summary_rows


def score_examples(
    model: FittedModel, examples: DataFrame, threshold: float
) -> DataFrame:
    return with_score(model, examples).withColumn("label", label(threshold))


def score_holdout(examples: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit on the training split and score the hold-out split."""
    model = fit_classifier(filter_split(examples, TRAIN), spec)
    return score_examples(model, filter_split(examples, TEST), spec.threshold)


def compute_overall_auc(scored: DataFrame) -> float | None:
    """Return the exact area under the ROC curve, or None if either class is missing."""
    rows = roc_auc(scored).select("auc").collect()
    return rows[0].auc if rows else None


def compute_baseline_aucs(
    orders: DataFrame,
    columns: Sequence[str] = ("price", "quantity"),
    threshold: float = LARGE_ORDER_THRESHOLD,
) -> DataFrame:
    """Compute the exact AUC using each raw column as the score, as a baseline for models."""
    scored = filter_usable_orders(orders).select(
        label(threshold).alias("label"),
        F.lit(1).alias(WEIGHT),
        *[F.col(name).cast("double") for name in columns],
    )
    # Add a zero-weight row so that every score is reported even if there are no orders.
    placeholder = orders.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(0).alias(name) for name in scored.columns]
    )
    unpivoted = scored.union(placeholder).unpivot(
        ["label", WEIGHT], list(columns), "score_name", "score"
    )
    return roc_auc(unpivoted, ["score_name"]).drop("mean_score")


def evaluate_by_category(scored: DataFrame) -> DataFrame:
    """Compute each category's AUC, and its mean probability for comparison with the observed positive rate."""
    return roc_auc(
        scored.withColumn("category", category_or_unknown()), ["category"]
    ).select(
        "category",
        (F.col("positives") + F.col("negatives")).alias("holdout_rows"),
        "positives",
        F.col("mean_score").alias("mean_probability"),
        "auc",
    )


def build_cutoff_table(
    scored: DataFrame, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Count true and false positives at each probability cut-off, flagging orders that score above it."""
    is_positive = F.col("label") == 1
    exceeded_cutoffs = [
        F.when(F.col("score") > percent / 100, percent)
        for percent in sorted(percents, reverse=True)
    ]
    histogram = scored.groupBy(
        "label", F.coalesce(*exceeded_cutoffs).alias("highest_exceeded")
    ).agg(F.sum(WEIGHT).alias(WEIGHT))
    cutoffs = F.explode(F.lit(list(percents))).alias("cutoff_percent")
    is_flagged = F.col("highest_exceeded") >= F.col("cutoff_percent")
    all_cutoffs = scored.sparkSession.range(1, numPartitions=1).select(cutoffs)
    return (
        histogram.select(cutoffs, "*")
        .unionByName(all_cutoffs, allowMissingColumns=True)
        .groupBy("cutoff_percent")
        .agg(
            weighted_count(is_positive).alias("positives"),
            weighted_count(~is_positive).alias("negatives"),
            weighted_count(is_flagged & is_positive).alias("true_positives"),
            weighted_count(is_flagged & ~is_positive).alias("false_positives"),
        )
    )


def build_calibration_table(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean probability and observed positives per probability bin, including empty bins."""
    is_positive = F.col("label") == 1
    bin_no = F.least(F.floor(F.col("score") * num_bins), F.lit(num_bins - 1))
    histogram = scored.groupBy("label", bin_no.alias("bin_no")).agg(
        weighted_sum("score").alias("score_sum"), F.sum(WEIGHT).alias(WEIGHT)
    )

    def build_bin_metrics(bin_index: int) -> dict[str, Column]:
        in_bin = F.col("bin_no") == bin_index
        score_sum = F.sum(F.when(in_bin, F.col("score_sum")))
        return {
            "bin_no": F.lit(bin_index),
            "row_count": weighted_count(in_bin),
            "positives": weighted_count(in_bin & is_positive),
            "mean_probability": F.try_divide(score_sum, weighted_count(in_bin)),
            "holdout_rows": weighted_count(F.lit(True)),
            "holdout_positives": weighted_count(is_positive),
        }

    return build_summary_rows(histogram, map(build_bin_metrics, range(num_bins)))


def compute_daily_metrics(
    predictions: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Compare predicted and actual large orders among scored deliveries, grouped by `sent_at` date."""
    return predictions.groupBy(F.col("sent_at").cast("date").alias("sent_date")).agg(
        F.count("*").alias("scored_rows"),
        F.count_if(is_at_least(F.col("total_amount"), threshold)).alias("positives"),
        F.avg(large_order_probability()).alias("mean_probability"),
    )
