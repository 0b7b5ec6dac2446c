"""Checks on ids, which are only a convention in the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.fields import order_amount
from orderlake.operators.joins import count_duplicates
from orderlake.operators.skew import skew_aware_join
from orderlake.storage.scratch import materialize

_KEY = ["dataset", "key_id"]


def _normalize_dimensions(customers: DataFrame, products: DataFrame) -> list[DataFrame]:
    return [
        table.withColumnRenamed(key, "key_id").withColumn("dataset", F.lit(dataset))
        for dataset, key, table in (
            ("customers", "customer_id", customers),
            ("products", "product_id", products),
        )
    ]


def _dimension_ids(customers: DataFrame, products: DataFrame) -> DataFrame:
    return DataFrame.union(
        *[table.select(*_KEY) for table in _normalize_dimensions(customers, products)]
    )


def _aggregate_orders_by_key(
    orders: DataFrame, figures: Sequence[Column] = ()
) -> DataFrame:
    """`order_rows` and other figures for each customer id and product id, from one scan."""
    uses = F.stack(
        F.lit(2), F.lit("customers"), "customer_id", F.lit("products"), "product_id"
    )
    return (
        orders.select(uses.alias(*_KEY), "*")
        .groupBy(*_KEY)
        .agg(F.count("*").alias("order_rows"), *figures)
    )


def _repeats(
    table: DataFrame, keys: Sequence[str], figures: Sequence[Column] = ()
) -> DataFrame:
    """Rows and distinct rows of each repeated non-null key. Figures see distinct rows with `copies`."""
    return (
        count_duplicates(table.dropna(subset=list(keys)), "copies")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variant_count"),
            *figures
        )
        .filter(F.col("row_count") > 1)
    )


def find_duplicate_dimension_ids(
    customers: DataFrame, products: DataFrame
) -> DataFrame:
    """The customer and product ids that stand in several rows. Reads the two id columns only."""
    counts = count_duplicates(_dimension_ids(customers, products).dropna(), "row_count")
    return counts.filter(F.col("row_count") > 1)


def check_dimension_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Repeated customer and product ids, whether their rows conflict, and the rows they add to joins."""
    repeats = DataFrame.union(
        *[_repeats(table, _KEY) for table in _normalize_dimensions(customers, products)]
    )
    return (
        repeats.join(_aggregate_orders_by_key(orders), _KEY, "left")
        .fillna({"order_rows": 0})
        .withColumn("added_rows", F.col("order_rows") * (F.col("row_count") - 1))
    )


def find_orphan_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """The ids, null included, that orders use and the dimensions lack, with the revenue concerned."""
    figures = [
        F.sum(order_amount()).alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]
    known = _dimension_ids(customers, products).distinct()
    return _aggregate_orders_by_key(orders, figures).join(known, _KEY, "left_anti")


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """The order ids that stand in several rows, found from the id column alone.

    They are usually few. They are written down, so that their true size decides how they are joined.
    """
    id_rows = count_duplicates(orders.select("order_id").dropna(), "row_count")
    return materialize(id_rows.filter(F.col("row_count") > 1).select("order_id"))


def summarize_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order ids stored more than once, with their revenue as stored and with copies counted once."""
    figures = [
        F.sum(order_amount() * F.col("copies")).alias("total_revenue"),
        F.sum(order_amount()).alias("distinct_revenue"),
    ]
    repeated = skew_aware_join(
        orders, find_duplicate_order_ids(orders), ["order_id"], "left_semi"
    )
    return _repeats(
        repeated.select(*schemas.ORDERS.fieldNames()), ["order_id"], figures
    )
