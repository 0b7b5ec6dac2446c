"""Exact statistics that depend on a global ordering, computed without a single-task sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.measures import weighted_count, weighted_sum
from orderlake.operators.sizes import fits_one_task

BEFORE = "_before"

# Doubles lie between 2**-1074 and 2**1024. Splitting each power of two into 2**30 bins gives bin
# indices below 2**43 and a few million doubles per bin.
_MIN_EXPONENT = -1075
_MAX_EXPONENT = 1025
_BINS_PER_OCTAVE = 1 << 30
_ZERO_BIN = 1 << 42
_LEVEL_SHIFTS = (0, 22, 21)


def _band(value: Column) -> Column:
    """Return a non-negative bin index that is non-decreasing in `value`."""
    exponent = F.least(F.log2(F.abs(value)), F.lit(_MAX_EXPONENT))
    magnitude = F.floor((exponent - _MIN_EXPONENT) * _BINS_PER_OCTAVE)
    return F.signum(value).cast("bigint") * magnitude + _ZERO_BIN


def fold_ascending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_col: str,
    merge_aggs: Mapping[str, Column],
) -> DataFrame:
    """Fold one row per group and distinct `value_col` into one row per group, in ascending order.

    `merge_aggs` defines how adjacent rows merge into one row with the same schema. Its aggregates may
    reference `BEFORE`, the exclusive prefix sum of `sum_col` over the rows being merged. Rows are merged
    hierarchically: within fine bins of values, then coarser bins, then the whole group. The bins do not
    depend on the data, and no window partition exceeds a few million rows for any input. Inputs that
    fit in one task skip the finest level.
    """
    shifts = _LEVEL_SHIFTS[1:] if fits_one_task(df) else _LEVEL_SHIFTS
    df = df.withColumn("_band", _band(F.col(value_col)))
    preceding_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in shifts:
        df = (
            df.withColumn("_band", F.shiftright("_band", shift))
            .withColumn(
                BEFORE, F.coalesce(F.sum(sum_col).over(preceding_window), F.lit(0))
            )
            .groupBy(*group_cols, "_band")
            .agg(*[expr.alias(name) for name, expr in merge_aggs.items()])
            .withColumn(value_col, F.col("_band"))
        )
    return df.select(*group_cols, *merge_aggs)


def roc_auc(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve per group from `score`, `label` and `weight`.

    Returns `positives`, `negatives`, `mean_score` and `auc`. The AUC is the fraction of positive-negative
    pairs that the score ranks correctly, with ties counting as half, and is null unless both labels
    occur. Pairs are counted by multiplication and never materialised.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    score_totals = (
        predictions.groupBy(*group_cols, "score")
        .agg(
            weighted_count(F.col("label") == 1).alias("positives"),
            weighted_count(F.col("label") == 0).alias("negatives"),
            weighted_sum("score").alias("score_sum"),
        )
        .withColumn("wins", positives * negatives / 2)
    )
    merge_aggs = {name: F.sum(name) for name in ("positives", "negatives", "score_sum")}
    merge_aggs["wins"] = F.sum(F.col("wins") + positives * F.col(BEFORE))
    return fold_ascending(
        score_totals, group_cols, "score", "negatives", merge_aggs
    ).select(
        *group_cols,
        "positives",
        "negatives",
        F.try_divide("score_sum", positives + negatives).alias("mean_score"),
        F.try_divide("wins", positives * negatives).alias("auc"),
    )


def max_abs_cumulative_sum(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `gap` per group: the maximum absolute cumulative sum of `step` in ascending `value` order.

    If `step` is the difference between a value's relative frequencies in two samples, this is their
    Kolmogorov-Smirnov distance.
    """
    merge_aggs = {
        "step": F.sum("step"),
        "high": F.max(F.col(BEFORE) + F.col("high")),
        "low": F.min(F.col(BEFORE) + F.col("low")),
    }
    extrema = df.withColumns({"high": F.col("step"), "low": F.col("step")})
    aggregated = fold_ascending(extrema, group_cols, "value", "step", merge_aggs)
    return aggregated.select(
        *group_cols, F.greatest(F.abs("high"), F.abs("low")).alias("gap")
    )
