"""Build labelled examples from orders and split them into training and hold-out sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import fields
from orderlake.functions.measures import WEIGHT
from orderlake.model.spec import DEFAULT_SPEC, ModelSpec
from orderlake.operators.joins import (
    join_dimensions,
    join_dimensions_weighted,
    with_list_price,
)
from orderlake.operators.sizes import ensure_min_parallelism
from orderlake.storage.scratch import materialize

TRAIN = "train"
TEST = "test"


def split_hash(seed: int) -> Column:
    """Return a seeded 32-bit hash of the order id.

    Unlike a random split, it does not depend on row order, partitioning or retries, and it keeps all
    duplicates of an order in the same split.
    """
    hash_input = F.concat_ws("", F.lit(f"{seed}:"), F.col("order_id").cast("string"))
    return F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint")


def is_training(spec: ModelSpec = DEFAULT_SPEC) -> Column:
    return split_hash(spec.seed) % 100 < spec.training_percent


def side(spec: ModelSpec = DEFAULT_SPEC) -> Column:
    return F.when(is_training(spec), TRAIN).otherwise(TEST)


def label(threshold: float = fields.LARGE_ORDER_THRESHOLD) -> Column:
    """Return 1 for a large order and 0 otherwise, including when the amount is null."""
    return fields.is_large_order(threshold).cast("int")


def filter_usable_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null quantity and price, which training and scoring both require."""
    return orders.filter(F.col("quantity").isNotNull() & F.col("price").isNotNull())


def filter_split(examples: DataFrame, split_name: str) -> DataFrame:
    """Return the usable examples whose `side` column equals `split_name`."""
    return filter_usable_orders(examples).filter(F.col("side") == split_name)


def build_labelled_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    threshold: float = fields.LARGE_ORDER_THRESHOLD,
) -> DataFrame:
    """Return every order with all its customer and product columns and its label, for exploratory analysis."""
    joined = join_dimensions(
        orders, customers=customers, products=with_list_price(products)
    )
    # Compute the amount after the joins to avoid shuffling it, but place it next to the order columns.
    columns = dict.fromkeys([*orders.columns, "total_amount", *joined.columns])
    with_amount = joined.withColumn("total_amount", fields.order_amount()).select(
        *columns
    )
    return with_amount.withColumns(
        {"category": fields.category_or_unknown(), "label": label(threshold)}
    )


def build_order_examples(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per usable joined order, with the input columns for all supported features."""
    return join_dimensions(
        filter_usable_orders(orders),
        customers=customers.select("customer_id", "age"),
        products=with_list_price(products).select(
            "product_id", "category", "list_price"
        ),
    )


def build_weighted_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    input_columns: Sequence[str],
) -> DataFrame:
    """Join the model's `input_columns` to orders; duplicate dimension rows increase `weight` instead of fanning out."""

    def prune_columns(
        dimension: DataFrame, join_key: str, *attributes: str
    ) -> DataFrame:
        return dimension.select(
            join_key, *[name for name in attributes if name in input_columns]
        )

    return join_dimensions_weighted(
        ensure_min_parallelism(orders, "order_id"),
        customers=prune_columns(customers, "customer_id", "age"),
        products=prune_columns(
            with_list_price(products), "product_id", "category", "list_price"
        ),
    )


def aggregate_examples(joined: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    return materialize(joined.groupBy(*keys).agg(F.sum(WEIGHT).alias(WEIGHT)))


def build_weighted_examples(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    input_columns: Sequence[str],
    **group_columns: Column,
) -> DataFrame:
    """Group joined orders by `input_columns` and `group_columns`, with the row count as `weight`.

    Fitting or evaluating on these examples gives the same result as on the orders, but their number is bounded
    by the distinct combinations of feature values. The orders are thus scanned and joined once, however many
    passes and models follow. Unusable orders are included; remove them with `filter_usable_orders`.
    """
    keys = [
        *input_columns,
        *[column.alias(name) for name, column in group_columns.items()],
    ]
    return aggregate_examples(
        build_weighted_orders(orders, customers, products, input_columns), keys
    )


def build_split_examples(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build weighted examples for the training and hold-out splits, identified by the `side` column."""
    return build_weighted_examples(
        orders, customers, products, spec.input_columns, side=side(spec)
    )


def build_training_examples(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build weighted examples from the usable training orders only."""
    training = filter_usable_orders(orders).filter(is_training(spec))
    return build_weighted_examples(training, customers, products, spec.input_columns)
