"""Product reports: sales by category and price, and differences between catalogue versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import fields
from orderlake.functions.measures import (
    order_measures,
    order_total_aggs,
    revenue_ratio,
    sum_or_zero,
    order_rollup_aggs,
)
from orderlake.operators.joins import join_totals, join_product_measures
from orderlake.operators.summaries import build_summary_rows

CANDIDATE_THRESHOLDS = (25, 50, 100, 200)

_PRICE_BUCKETS_PER_LOG_UNIT = 256


def top_products(orders: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products per category by revenue rounded to cents, breaking ties by lowest id.

    Orders are aggregated per product before the join, and Spark keeps only each task's `top_n` rows
    per category before the ranking shuffle.
    """
    sales = (
        orders.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*order_total_aggs())
        .filter(F.col("total_revenue").isNotNull())
    )
    product_categories = products.select("product_id", "category")
    rank_window = Window.partitionBy("category").orderBy(
        F.round("total_revenue", 2).desc(), "product_id"
    )
    return (
        join_totals(
            sales, product_categories, "product_id", ["order_count", "total_revenue"]
        )
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .filter(F.col("revenue_rank") <= top_n)
        .select(
            "category", "revenue_rank", "product_id", "order_count", "total_revenue"
        )
    )


def premium_share(
    orders: DataFrame, products: DataFrame, premium_price: float = fields.PREMIUM_PRICE
) -> DataFrame:
    """Return premium and non-premium totals per category, with their share of category revenue."""
    flagged_products = products.select(
        "product_id", "category", fields.is_premium(premium_price).alias("is_premium")
    )
    category_revenue = F.sum("total_revenue").over(Window.partitionBy("category"))
    return (
        join_product_measures(orders, flagged_products, order_measures())
        .fillna({"is_premium": False})
        .groupBy("category", "is_premium")
        .agg(*order_rollup_aggs())
        .withColumn(
            "revenue_share", revenue_ratio(F.col("total_revenue"), category_revenue)
        )
    )


def large_order_rates(
    orders: DataFrame,
    products: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Return the class balance per category for each candidate large-order threshold."""
    measures = {"row_count": F.lit(1).cast("bigint")}
    threshold_aggs = []
    for i, threshold in enumerate(thresholds):
        is_large = fields.is_large_order(threshold)
        rows_col = f"rows_{i}"
        revenue_col = f"revenue_{i}"
        measures |= {
            rows_col: is_large.cast("bigint"),
            revenue_col: F.when(is_large, fields.order_amount()),
        }
        threshold_aggs.append(
            {
                "threshold": F.lit(threshold),
                "row_count": F.sum("row_count"),
                "large_rows": F.sum(rows_col),
                "large_share": F.sum(rows_col) / F.sum("row_count"),
                "large_revenue": sum_or_zero(revenue_col),
            }
        )
    sales = join_product_measures(
        orders, products.select("product_id", "category"), measures
    )
    return build_summary_rows(
        sales.withColumn("category", fields.category_or_unknown()),
        threshold_aggs,
        by=["category"],
    )


def list_price_gaps(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count orders below, at and above each product's list prices, with revenue at paid and list price.

    Paid and list prices are unioned and counted with running totals in price order, which avoids
    join fan-out for products with many list prices. Totals are accumulated within narrow price
    buckets and then across buckets, to limit skew from products with very many prices.
    """
    paid_prices = orders.select("product_id", "price", "quantity").dropna()
    list_prices = products.select("product_id", "price").dropna()
    bucket_window = Window.partitionBy("product_id", "band").orderBy("price")
    price_totals = (
        paid_prices.unionByName(list_prices, allowMissingColumns=True)
        .groupBy("product_id", "price")
        .agg(
            F.count("quantity").alias("equal_rows"),
            sum_or_zero("quantity").alias("units"),
            F.bool_or(F.col("quantity").isNull()).alias("is_listed"),
        )
        .withColumn("band", F.floor(F.asinh("price") * _PRICE_BUCKETS_PER_LOG_UNIT))
    )
    # Keep only list prices and each bucket's highest price, whose row holds the bucket totals.
    measures = {
        "rows": F.col("equal_rows"),
        "units": F.col("units"),
        "paid": F.expr("units * price"),
    }
    running_totals = price_totals.withColumns(
        {
            f"{name}_so_far": F.sum(value).over(bucket_window)
            for name, value in measures.items()
        }
        | {"ends_band": F.lead("price").over(bucket_window).isNull()}
    ).filter(F.col("is_listed") | F.col("ends_band"))

    product_window = Window.partitionBy("product_id")
    lower_buckets_window = product_window.orderBy("band").rangeBetween(
        Window.unboundedPreceding, -1
    )

    def sum_bucket_totals(name: str, window: Window) -> Column:
        bucket_total = F.when(F.col("ends_band"), F.col(f"{name}_so_far"))
        return F.coalesce(F.sum(bucket_total).over(window), F.lit(0))

    rows_at_or_below = sum_bucket_totals("rows", lower_buckets_window) + F.col(
        "rows_so_far"
    )
    price_gaps = running_totals.select(
        "product_id",
        F.col("price").alias("list_price"),
        (rows_at_or_below - F.col("equal_rows")).alias("below_rows"),
        "equal_rows",
        (sum_bucket_totals("rows", product_window) - rows_at_or_below).alias(
            "above_rows"
        ),
        sum_bucket_totals("paid", product_window).alias("paid_revenue"),
        (sum_bucket_totals("units", product_window) * F.col("price")).alias(
            "list_revenue"
        ),
        "is_listed",
    )
    return price_gaps.filter("is_listed").drop("is_listed")


def catalogue_diff(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the product ids that replacing `stored` with `incoming` would add, remove or change.

    Each id's rows are compared as sets, so duplicates do not count as changes. The reported prices
    are the maximum on each side.
    """
    product_cols = schemas.PRODUCTS.fieldNames()
    combined = stored.select(*product_cols, F.lit(True).alias("is_stored")).unionByName(
        incoming.select(*product_cols, F.lit(False).alias("is_stored"))
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    change_kind = F.when(~F.bool_or(in_old), "added").when(
        ~F.bool_or(in_new), "removed"
    )
    return (
        combined.filter(F.col("product_id").isNotNull())
        .groupBy(*product_cols)
        .agg(
            F.bool_or("is_stored").alias("in_old"),
            F.bool_or(~F.col("is_stored")).alias("in_new"),
        )
        .groupBy("product_id")
        .agg(
            change_kind.when(F.bool_or(in_old != in_new), "changed").alias(
                "change_kind"
            ),
            F.max(F.when(in_old, F.col("price"))).alias("old_price"),
            F.max(F.when(in_new, F.col("price"))).alias("new_price"),
        )
        .filter(F.col("change_kind").isNotNull())
    )
