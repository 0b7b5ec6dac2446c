"""Left joins from orders to customers and products.

Unmatched orders are kept with null attributes, null ids never match, and duplicate ids in a dimension
fan out the matching orders. Callers pass dimensions projected to the id and the columns they need.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.measures import WEIGHT
from orderlake.operators.membership import filter_possible_matches
from orderlake.operators.sizes import (
    broadcast_if_safe,
    estimated_bytes,
    fits_broadcast,
    is_auto_broadcastable,
)
from orderlake.operators.skew import left_join_dimensions


def with_list_price(products: DataFrame) -> DataFrame:
    """Rename the catalogue's `price` to `list_price` to distinguish it from the order price."""
    return products.withColumnRenamed("price", "list_price")


def _prune_dimension(dimension: DataFrame, orders: DataFrame, key: str) -> DataFrame:
    """Pre-filter a large dimension by the join keys of a smaller orders batch to avoid shuffling unused rows."""
    if is_auto_broadcastable(dimension) or estimated_bytes(orders) >= estimated_bytes(
        dimension
    ):
        return dimension
    return filter_possible_matches(dimension, orders, key)


def join_dimensions(
    orders: DataFrame,
    *,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Left join orders to customers and products, returning one row per combination of matches."""
    dimensions = {
        key: _prune_dimension(dimension, orders, key)
        for key, dimension in (("customer_id", customers), ("product_id", products))
        if dimension is not None
    }
    added_cols = [
        name
        for dimension in dimensions.values()
        for name in dimension.columns
        if name not in orders.columns
    ]
    return left_join_dimensions(orders, dimensions).select(*orders.columns, *added_cols)


def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows of `df` with their occurrence counts in `count_col`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def join_dimensions_weighted(
    orders: DataFrame,
    *,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Join like `join_dimensions`, but count duplicate dimension rows in `weight` instead of fanning out.

    Intended for aggregations: a million duplicates of a customer produce only one joined row per order.
    """
    dimensions = {
        name: count_duplicates(dimension, f"_{name}")
        for name, dimension in (("customers", customers), ("products", products))
        if dimension is not None
    }
    weight = F.lit(1).cast("bigint")
    for name in dimensions:
        weight = weight * F.coalesce(F.col(f"_{name}"), F.lit(1))
    joined = join_dimensions(orders, **dimensions)
    return joined.withColumn(WEIGHT, weight).drop("_customers", "_products")


def join_totals(
    totals: DataFrame, dimension: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Join a dimension to `totals`, scaling the additive `measures` by each dimension row's occurrence count."""
    return _apply_weights(
        totals.join(
            broadcast_if_safe(count_duplicates(dimension, WEIGHT)), key, "left"
        ),
        measures,
    )


def _apply_weights(joined: DataFrame, measures: Sequence[str]) -> DataFrame:
    weight = F.coalesce(WEIGHT, F.lit(1))
    return joined.withColumns({name: F.col(name) * weight for name in measures}).drop(
        WEIGHT
    )


def join_product_measures(
    orders: DataFrame,
    products: DataFrame,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join product attributes to the orders' additive `measures` and `by` columns for a report to aggregate.

    If the catalogue is too large to broadcast, the orders are pre-aggregated per product. This removes
    hot keys from the join, so no salting is needed.
    """
    facts = orders.select(
        "product_id", *by, *[measure.alias(name) for name, measure in measures.items()]
    )
    catalogue = count_duplicates(products, WEIGHT)
    if fits_broadcast(catalogue):
        return _apply_weights(
            facts.join(F.broadcast(catalogue), "product_id", "left"), list(measures)
        )
    facts = facts.groupBy("product_id", *by).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return join_totals(facts, products, "product_id", list(measures))
