"""Validation rules for stored orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.fields import any_null
from orderlake.operators.joins import count_duplicates
from orderlake.operators.skew import left_join_dimensions
from orderlake.operators.summaries import build_summary_rows
from orderlake.quality.keys import find_duplicate_order_ids

FAILED_RULES = "failed_rules"


def _failure_conditions() -> dict[str, Column]:
    """Map each rule name to its failure condition. A null value only fails `missing_value`."""
    return {
        "missing_value": any_null(*schemas.ORDERS.fieldNames()),
        "bad_quantity": F.col("quantity") < 1,
        "bad_price": F.col("price") <= 0,
        "repeated_id": F.col("_is_repeated"),
        "unknown_customer": F.col("customer_id").isNotNull()
        & F.col("_customer_rows").isNull(),
        "unknown_product": F.col("product_id").isNotNull()
        & F.col("_product_rows").isNull(),
    }


def check_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a `failed_rules` column listing the rules each order violates, preserving the row count."""
    lookups = {
        "customer_id": count_duplicates(
            customers.select("customer_id"), "_customer_rows"
        ),
        "product_id": count_duplicates(products.select("product_id"), "_product_rows"),
        "order_id": find_duplicate_order_ids(orders).withColumn(
            "_is_repeated", F.lit(True)
        ),
    }
    # Unlike `array_compact`, `array_remove` keeps the projection in whole-stage codegen.
    failed = F.array(
        *[
            F.when(condition, name).otherwise("")
            for name, condition in _failure_conditions().items()
        ]
    )
    return left_join_dimensions(orders, lookups).select(
        *orders.columns, F.array_remove(failed, "").alias(FAILED_RULES)
    )


def count_failures(checked_orders: DataFrame) -> DataFrame:
    """Count checked and failed rows per rule, plus an "any" row for orders that fail at least one rule."""
    conditions = {
        name: F.array_contains(FAILED_RULES, name) for name in _failure_conditions()
    }
    conditions["any"] = F.size(FAILED_RULES) > 0
    rule_metrics = [
        {
            "rule_name": F.lit(name),
            "checked_rows": F.count("*"),
            "failed_rows": F.count_if(condition),
        }
        for name, condition in conditions.items()
    ]
    return build_summary_rows(checked_orders, rule_metrics)
