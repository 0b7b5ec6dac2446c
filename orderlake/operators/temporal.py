"""Temporal operators: as-of joins, change histories and point-in-time buyer features.

None of them sorts a key's full history in a single task. Rows are sorted only within a key's hour, day
or range partition, and one summary row for each carries state across the boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.fields import (
    LARGE_ORDER_THRESHOLD,
    PREMIUM_PRICE,
    hour_start,
    is_large_order,
    is_premium,
    order_amount,
)
from orderlake.operators.ranking import with_range_partition_id
from orderlake.operators.sizes import is_auto_broadcastable
from orderlake.operators.skew import SALT, skew_aware_join, salt_skewed_keys
from orderlake.operators.versions import VERSION_COLUMNS, get_latest_versions

_HOUR = "_hour"
_RANGE = "_range"


def _with_hour(feed: DataFrame) -> DataFrame:
    return feed.withColumn(_HOUR, hour_start(F.col("sent_at")))


def _deduplicate_by_timestamp(
    feed: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key and `sent_at`, keeping the last delivered version."""
    projected = feed.select(key, *VERSION_COLUMNS, *value_cols)
    return get_latest_versions(projected, [key, "sent_at"])


def as_of_join(
    events: DataFrame, feed: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `in_force` to each event: the feed's latest version of its key sent at or before the event.

    `in_force` is a struct of the version columns and `value_cols`, or null if there is no such version.
    Events and versions are merged in time order, which avoids joining each event to every version.
    """
    hourly_events = _with_hour(events)
    versions = _with_hour(_deduplicate_by_timestamp(feed, key, value_cols)).select(
        key, _HOUR, F.struct(*VERSION_COLUMNS, *value_cols).alias("in_force")
    )
    prior_hours_window = (
        Window.partitionBy(key)
        .orderBy(_HOUR)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        versions.unionByName(hourly_events.select(key, _HOUR), allowMissingColumns=True)
        .groupBy(key, _HOUR)
        .agg(F.max("in_force").alias("in_force"))
        .withColumn(
            "in_force", F.last("in_force", ignorenulls=True).over(prior_hours_window)
        )
        .dropna(subset="in_force")
    )
    candidates = versions.unionByName(forward_filled).withColumn(
        "sent_at", F.col("in_force.sent_at")
    )

    partition_cols = [key, _HOUR]
    if not is_auto_broadcastable(hourly_events):
        # A burst can put a large share of all events into a single (key, hour) partition.
        hourly_events, candidates = salt_skewed_keys(
            hourly_events, candidates, partition_cols
        )
        partition_cols = [*partition_cols, SALT]
    as_of_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("sent_at", F.asc_nulls_last("in_force.delivery_id"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        hourly_events.unionByName(candidates, allowMissingColumns=True)
        .withColumn("_latest", F.last("in_force", ignorenulls=True).over(as_of_window))
        .filter(F.col("in_force").isNull())
        .select(*events.columns, F.col("_latest").alias("in_force"))
    )


def with_catalogue_as_of(
    order_feed: DataFrame, product_feed: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the `category` and `list_price` that were in effect when each order was sent.

    `origin` records their source: the product "feed", falling back to the "stored" catalogue, or
    "none". Among a product's stored rows the highest price is used, with ties broken by the last
    category in sort order.
    """
    stored_products = products.groupBy("product_id").agg(
        F.max(F.struct("price", "category")).alias("_stored")
    )
    orders_as_of = as_of_join(
        order_feed, product_feed, "product_id", ["category", "price"]
    )
    joined = skew_aware_join(
        orders_as_of, stored_products, ["product_id"], key_source=order_feed
    )
    has_feed_version = F.col("in_force").isNotNull()
    return joined.select(
        *order_feed.columns,
        *[
            F.when(has_feed_version, F.col("in_force")[field])
            .otherwise(F.col("_stored")[field])
            .alias(name)
            for name, field in (("category", "category"), ("list_price", "price"))
        ],
        F.when(has_feed_version, "feed")
        .when(F.col("_stored").isNotNull(), "stored")
        .otherwise("none")
        .alias("origin"),
    )


def build_change_history(
    feed: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a key's `tracked_cols` are unchanged.

    Returns the key, a one-based `version_no`, the tracked columns, `valid_from` and `valid_to` (null for
    the current version). Unchanged resends do not create a version; reverting to earlier values does. The
    feed is evenly range-partitioned by key and time, so even a short burst for one key is split across tasks.
    """
    values = F.col("_values")
    sent_at = F.col("sent_at")
    in_range_window = Window.partitionBy(key, _RANGE).orderBy("sent_at")
    # A range's first row may repeat the previous range's values; every other remaining row is a change.
    candidates = (
        with_range_partition_id(
            _deduplicate_by_timestamp(feed, key, tracked_cols), _RANGE, [key, "sent_at"]
        )
        .select(key, _RANGE, sent_at, F.struct(*tracked_cols).alias("_values"))
        .withColumn("_repeats", values.eqNullSafe(F.lag(values).over(in_range_window)))
        .filter(~F.col("_repeats"))
        .withColumn("_place", F.row_number().over(in_range_window))
        .withColumn("_next_in_range", F.lead(sent_at).over(in_range_window))
    )

    cross_range_window = Window.partitionBy(key).orderBy(_RANGE)
    later_ranges_window = (
        Window.partitionBy(key)
        .orderBy(F.desc(_RANGE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("_continues")
    change_count = F.col("_candidates") - is_continuation.cast("int")
    first_change_at = F.when(is_continuation, F.col("_second_at")).otherwise(
        F.col("_first_at")
    )
    range_summaries = (
        candidates.groupBy(key, _RANGE)
        .agg(
            F.min_by(values, sent_at).alias("_opening"),
            F.max_by(values, sent_at).alias("_closing"),
            F.count("*").alias("_candidates"),
            F.min(sent_at).alias("_first_at"),
            F.min("_next_in_range").alias("_second_at"),
        )
        .withColumn(
            "_continues",
            F.col("_opening").eqNullSafe(F.lag("_closing").over(cross_range_window)),
        )
        .select(
            key,
            _RANGE,
            is_continuation,
            (F.sum(change_count).over(cross_range_window) - F.col("_candidates")).alias(
                "_offset"
            ),
            F.min(first_change_at).over(later_ranges_window).alias("_next_after_range"),
        )
    )
    return (
        candidates.join(range_summaries, [key, _RANGE])
        .filter((F.col("_place") > 1) | ~is_continuation)
        .select(
            key,
            (F.col("_offset") + F.col("_place")).cast("int").alias("version_no"),
            "_values.*",
            sent_at.alias("valid_from"),
            F.coalesce("_next_in_range", "_next_after_range").alias("valid_to"),
        )
    )


def price_history(
    product_feed: DataFrame, premium_price: float = PREMIUM_PRICE
) -> DataFrame:
    """Return each product's category, price and premium flag history with validity intervals."""
    return build_change_history(
        product_feed, "product_id", ["category", "price"]
    ).select(
        "product_id",
        "version_no",
        "category",
        "price",
        is_premium(premium_price).alias("is_premium"),
        "valid_from",
        "valid_to",
    )


def with_buyer_history(
    orders: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Add point-in-time features from the buyer's orders on earlier days, avoiding look-ahead leakage.

    Adds `prior_rows`, `prior_large_rows`, `prior_revenue` and `days_since_last`. All four are null
    for an order without a customer or a date.
    """
    keys = ["customer_id", "order_date"]
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    prior_days_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_aggs = {
        "prior_rows": F.count("*"),
        "prior_large_rows": F.count_if(is_large_order(threshold)),
        "prior_revenue": F.sum(order_amount()),
    }
    history = (
        orders.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*[expr.alias(name) for name, expr in daily_aggs.items()])
        .select(
            *keys,
            *[
                F.coalesce(F.sum(name).over(prior_days_window), F.lit(0)).alias(name)
                for name in daily_aggs
            ],
            F.datediff("order_date", F.lag("order_date").over(customer_window)).alias(
                "days_since_last"
            ),
        )
    )
    return skew_aware_join(orders, history, keys)
