"""Consistency checks across the stored tables, the order feed and the dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.fields import order_amount
from orderlake.functions.measures import (
    WEIGHT,
    order_measures,
    revenue_ratio,
    sum_or_zero,
    order_rollup_aggs,
    weighted_count,
)
from orderlake.functions.text import strip
from orderlake.operators.joins import count_duplicates, join_dimensions
from orderlake.operators.skew import skew_aware_join
from orderlake.operators.summaries import build_summary_rows
from orderlake.reports.dashboard import category_totals

HORIZON_DAYS = (0, 1, 3, 7, 14, 30, 60, 180, 365)


def reconcile_dashboard(
    dashboard: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile dashboard totals with the orders table, accounting for join fan-out.

    Returns four rows: stored order totals, fan-out from duplicate customer IDs, further fan-out from
    duplicate product IDs, and dashboard totals. The first three must sum to the last; a mismatch
    means the dashboard was built from different data.
    """
    joined = join_dimensions(
        orders,
        customers=count_duplicates(customers.select("customer_id"), "accounts"),
        products=count_duplicates(products.select("product_id"), "listings"),
    ).fillna({"accounts": 1, "listings": 1})
    multipliers = {
        "stored_orders": F.lit(1),
        "repeated_customer_ids": F.col("accounts") - 1,
        "repeated_product_ids": F.col("accounts") * (F.col("listings") - 1),
    }
    line_items = [
        {"item": F.lit(item)}
        | {
            name: sum_or_zero(measure * multiplier)
            for name, measure in order_measures().items()
        }
        for item, multiplier in multipliers.items()
    ]
    dashboard_totals = dashboard.select(F.inline("daily_totals")).agg(
        F.lit("dashboard"), *order_rollup_aggs()
    )
    return build_summary_rows(joined, line_items).union(
        dashboard_totals.fillna({"total_revenue": 0.0})
    )


def find_category_spelling_variants(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Find categories that differ only in case or surrounding whitespace, which splits their totals.

    `usual_spelling` is the most frequent variant in the catalogue, with ties broken by ascending code point order.
    """
    category_window = Window.partitionBy(F.lower(strip(F.col("category"))))
    by_frequency = category_window.orderBy(F.desc("product_rows"), "category")
    return (
        count_duplicates(products.select("category").dropna(), "product_rows")
        .withColumns(
            {
                "usual_spelling": F.first("category").over(by_frequency),
                "spellings": F.count("*").over(category_window),
            }
        )
        .filter(F.col("spellings") > 1)
        .join(category_totals(orders, products), "category", "left")
        .fillna({"order_count": 0})
        .select(
            "category", "usual_spelling", "product_rows", "order_count", "total_revenue"
        )
    )


def find_orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customers with orders dated before their earliest signup. These orders distort cohort reports."""
    signups = customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )
    return (
        skew_aware_join(orders, signups, ["customer_id"], "inner")
        .filter(F.col("order_date") < F.col("signup_date"))
        .groupBy("customer_id", "signup_date")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.count("*").alias("early_rows"),
            F.sum(order_amount()).alias("early_revenue"),
        )
    )


def summarize_arrival_delays(
    feed: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Return the cumulative distribution of feed records and revenue by arrival delay, one row per horizon.

    The delay is the number of days from `order_date` to `sent_at`; records with no order date are excluded.
    This shows how long late-arriving data keeps changing a day's totals.
    """
    delay = F.datediff(F.col("sent_at").cast("date"), "order_date")
    histogram = (
        feed.filter(F.col("order_date").isNotNull())
        .groupBy(delay.alias("delay"))
        .agg(F.count("*").alias(WEIGHT), F.sum(order_amount()).alias("revenue"))
    )

    def build_horizon_metrics(days: int) -> dict[str, Column]:
        within_horizon = F.col("delay") <= days
        return {
            "within_days": F.lit(days),
            "delivery_count": weighted_count(within_horizon),
            "delivery_share": weighted_count(within_horizon) / F.sum(WEIGHT),
            "revenue_share": revenue_ratio(
                sum_or_zero(F.when(within_horizon, F.col("revenue"))), F.sum("revenue")
            ),
        }

    return build_summary_rows(histogram, map(build_horizon_metrics, horizons))
