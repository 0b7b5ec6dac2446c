"""Aggregate expressions shared across reports.

In weighted input, the `weight` column holds the number of identical rows that each row represents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.fields import order_amount

WEIGHT = "weight"

_HALF_CENT = 0.005


def order_total_aggs() -> list[Column]:
    """Count non-null order ids and sum revenue over all rows. Revenue is null if no row has an amount."""
    return [
        F.count("order_id").alias("order_count"),
        F.sum(order_amount()).alias("total_revenue"),
    ]


def order_measures() -> dict[str, Column]:
    """Return each row's contribution to `order_total_aggs`."""
    return {
        "order_count": F.col("order_id").isNotNull().cast("bigint"),
        "total_revenue": order_amount(),
    }


def weighted_order_total_aggs() -> list[Column]:
    """Return the equivalent of `order_total_aggs` for weighted rows."""
    return [
        weighted_count(F.col("order_id").isNotNull()).alias("order_count"),
        F.sum(order_amount() * F.col(WEIGHT)).alias("total_revenue"),
    ]


def order_rollup_aggs() -> list[Column]:
    """Roll up `order_total_aggs` or `order_measures` to a coarser grain."""
    return [
        sum_or_zero("order_count").alias("order_count"),
        F.sum("total_revenue").alias("total_revenue"),
    ]


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_count(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col(WEIGHT)))


def weighted_sum(column_name: str) -> Column:
    return F.sum(F.col(column_name).cast("double") * F.col(WEIGHT))


def revenue_ratio(revenue: Column, base_revenue: Column) -> Column:
    """Divide `revenue` by `base_revenue`; null if the latter rounds to zero cents, e.g. when refunds offset sales."""
    return F.try_divide(
        revenue, F.when(F.abs(base_revenue) >= _HALF_CENT, base_revenue)
    )
