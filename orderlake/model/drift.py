"""Measure feature drift between stored and incoming orders, as a signal to retrain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import category_or_unknown
from orderlake.functions.measures import sum_or_zero, weighted_count
from orderlake.operators.ordered import max_abs_cumulative_sum
from orderlake.operators.summaries import build_summary_rows
from orderlake.reports.dashboard import with_age_and_category
from orderlake.storage.scratch import materialize

_NUMERIC_FEATURES = ("quantity", "price", "age")
_FEATURES = (*_NUMERIC_FEATURES, "category")


def _value_counts(df: DataFrame) -> DataFrame:
    """Count stored and feed rows for each distinct value of each feature; `value` is null for categories."""
    feature_name = F.coalesce(
        *[F.when(F.grouping(feature) == 0, feature) for feature in _FEATURES]
    )
    return (
        df.withColumn("category", category_or_unknown())
        .groupingSets([[feature] for feature in _FEATURES], *_FEATURES)
        .agg(
            feature_name.alias("feature_name"),
            weighted_count(F.col("is_stored")).alias("stored"),
            weighted_count(~F.col("is_stored")).alias("feed"),
        )
        .select(
            "feature_name",
            F.coalesce(*_NUMERIC_FEATURES).alias("value"),
            "stored",
            "feed",
        )
        .filter(F.col("value").isNotNull() | (F.col("feature_name") == "category"))
    )


def compute_feature_drift(
    stored: DataFrame, feed: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each feature's exact `distance` (0 to 1) between `stored` and `feed`; null if either has no values.

    Uses the Kolmogorov-Smirnov distance for numeric features and the total variation distance for the category.
    """
    columns = ("customer_id", "product_id", "quantity", "price")
    all_orders = stored.select(*columns, F.lit(True).alias("is_stored")).union(
        feed.select(*columns, F.lit(False))
    )
    counts = materialize(
        _value_counts(with_age_and_category(all_orders, customers, products))
    )

    def build_row_counts(feature: str) -> dict[str, Column]:
        is_feature = F.col("feature_name") == feature
        row_counts = {
            f"{source}_rows": sum_or_zero(F.when(is_feature, F.col(source)))
            for source in ("stored", "feed")
        }
        return {"feature_name": F.lit(feature), **row_counts}

    totals = build_summary_rows(counts, map(build_row_counts, _FEATURES))

    # Both broadcast tables have only one row per feature.
    proportion_diff = F.try_divide("stored", "stored_rows") - F.try_divide(
        "feed", "feed_rows"
    )
    diffs = counts.join(F.broadcast(totals), "feature_name").withColumn(
        "step", proportion_diff
    )
    is_numeric = F.col("feature_name") != "category"
    distances = max_abs_cumulative_sum(
        diffs.filter(is_numeric), ["feature_name"]
    ).union(
        diffs.filter(~is_numeric).groupBy("feature_name").agg(F.sum(F.abs("step")) / 2)
    )
    capped_distance = F.when(F.col("gap") > 1, 1.0).otherwise(F.col("gap"))
    return totals.join(F.broadcast(distances), "feature_name", "left").select(
        *totals.columns, capped_distance.alias("distance")
    )
