"""Approximate dashboard metrics from mergeable sketches, whose size does not grow with the order count."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from orderlake.functions.fields import order_amount
from orderlake.functions.measures import sum_or_zero, weighted_count
from orderlake.functions.text import is_blank
from orderlake.operators.joins import join_dimensions
from orderlake.operators.skew import find_skewed_keys
from orderlake.operators.summaries import build_summary_rows
from orderlake.reports.dashboard import with_category

# 2**14 HyperLogLog registers give a standard error of 0.8%, and near-exact counts at low cardinality.
_SKETCH_BITS = 14


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because it supports few types and skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )


def estimate_buyer_counts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return exact order counts and approximate distinct buyer counts per category and month, with subtotals.

    Sketches are built once at the finest grain and merged to produce the subtotals.
    """
    keys = ["category", "month_start"]
    monthly_sketches = (
        with_category(orders, products)
        .groupBy("category", F.trunc("order_date", "month").alias("month_start"))
        .agg(
            weighted_count(F.col("order_id").isNotNull()).alias("order_count"),
            _distinct_sketch("customer_id").alias("buyers"),
        )
    )
    aggs = [
        sum_or_zero("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate"),
    ]
    grain = (
        F.when(F.grouping("category") == 1, "month")
        .when(F.grouping("month_start") == 1, "category")
        .otherwise("category_month")
    )
    grouping_sets = [keys, ["category"], ["month_start"]]
    return (
        monthly_sketches.groupingSets(grouping_sets, *keys)
        .agg(grain.alias("grain"), *aggs)
        .unionByName(
            monthly_sketches.agg(F.lit("all").alias("grain"), *aggs),
            allowMissingColumns=True,
        )
        .select("grain", *keys, "order_count", "buyer_estimate")
    )


def estimate_amount_quantiles(
    orders: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate order amount percentiles per category, with a relative rank error of at most `1 / accuracy`."""
    amounts = orders.select("product_id", order_amount().alias("amount")).dropna(
        subset="amount"
    )
    estimates = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        join_dimensions(amounts, products=products.select("product_id", "category"))
        .groupBy("category")
        .agg(F.count("*").alias("row_count"), estimates.alias("amount"))
        .withColumn("percentile_no", F.lit(list(percentiles)))
        .select(
            "category", "row_count", F.inline(F.arrays_zip("percentile_no", "amount"))
        )
        .select("category", "percentile_no", "row_count", "amount")
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers and products that account for at least `min_share` of the order rows."""
    dataset = F.when(F.col("column_name") == "customer_id", "customers").otherwise(
        "products"
    )
    return find_skewed_keys(orders, ["customer_id", "product_id"], min_share).select(
        dataset.alias("dataset"),
        F.col("key").alias("key_id"),
        F.col("row_count").alias("row_estimate"),
        "total_rows",
    )


def _column_stats(table_name: str, field: StructField) -> dict[str, Column]:
    value = F.col(field.name)
    blank = is_blank(value) if isinstance(field.dataType, StringType) else F.lit(False)
    return {
        "table_name": F.lit(table_name),
        "column_name": F.lit(field.name),
        "row_count": F.count("*"),
        "null_count": F.count_if(value.isNull()),
        "blank_count": F.count_if(blank),
        "distinct_estimate": F.hll_sketch_estimate(_distinct_sketch(field.name)),
    }


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact null and blank counts and approximate distinct counts per column, in one scan per table."""
    profiles = [
        build_summary_rows(
            table, [_column_stats(name, field) for field in table.schema]
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
