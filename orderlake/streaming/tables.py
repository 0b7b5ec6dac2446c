"""Streaming jobs that append to or merge into the order, customer and product tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.functions import fields
from orderlake.model.classifier import load_classifier
from orderlake.operators.joins import join_dimensions
from orderlake.plans.incremental import FINISHED_BATCHES
from orderlake.plans.loads import write_landed_orders
from orderlake.plans.merges import ProcessedTable, customers_table, products_table
from orderlake.plans.training import feed_predictions
from orderlake.settings import Settings
from orderlake.sources.tables import Lake
from orderlake.storage import files
from orderlake.storage.tables import write_table
from orderlake.streaming.runner import get_batch_path, start_stream

DISTINCT_ORDERS = "distinct_orders"
LARGE_ORDERS = "large_orders"
SCORED_ORDERS = "scored_orders"

# State grows with the number of orders, so keep it in RocksDB on executor disks and checkpoint only the changelog.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ingest_order_lines(lines: DataFrame, settings: Settings) -> StreamingQuery:
    """Append incoming JSON Lines to the table at `streamed_orders_path` and quarantine malformed lines."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_path = get_batch_path(settings.streamed_orders_path, batch_id)
        quarantine_path = get_batch_path(
            settings.quarantine_path("order_lines"), batch_id
        )
        write_landed_orders(batch_df, settings, table_path, quarantine_path)
        files.mark(
            batch_df.sparkSession,
            settings.state_path(
                batch_df.sparkSession, f"{FINISHED_BATCHES}/{batch_id}"
            ),
        )

    return start_stream(lines, write_batch, "order_lines", settings)


def _deduplicate_orders(feed: DataFrame) -> DataFrame:
    """Drop exact duplicates of orders with an ID, however late they arrive. Requires update output mode.

    `dropDuplicates` would shuffle every duplicate of an order to one task, whereas an aggregation combines
    them before the shuffle. The current timestamp is fixed for a micro-batch, even on retry, so an order
    is new if and only if its earliest and latest `seen_at` are equal.
    """
    columns = schemas.ORDERS.fieldNames()
    has_id = F.col("order_id").isNotNull()
    return (
        feed.filter(has_id)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .select(*columns)
        .union(feed.filter(~has_id).select(*columns))
    )


def deduplicate_orders(feed: DataFrame, settings: Settings) -> StreamingQuery:
    """Drop duplicate orders, keeping corrections and orders with no ID to deduplicate on."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            batch_df, get_batch_path(settings.curated_path(DISTINCT_ORDERS), batch_id)
        )

    distinct_df = _deduplicate_orders(feed).withColumn(
        "total_amount", fields.order_amount()
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(settings.state_partitions)}
        if settings.state_partitions
        else {}
    )
    return start_stream(
        distinct_df,
        write_batch,
        DISTINCT_ORDERS,
        settings,
        "update",
        _LARGE_STATE_CONF | shuffle_conf,
    )


def _enrich_orders(orders_df: DataFrame, lake: Lake) -> DataFrame:
    is_adult = fields.is_adult(lake.settings.adult_age)
    is_premium = fields.is_premium(lake.settings.premium_price)
    return join_dimensions(
        orders_df,
        customers=lake.customers().select(
            "customer_id", "email", is_adult.alias("is_adult")
        ),
        products=lake.products().select(
            "product_id", "category", is_premium.alias("is_premium")
        ),
    ).fillna({"is_adult": False, "is_premium": False})


def emit_large_orders(feed: DataFrame, settings: Settings) -> StreamingQuery:
    """Append each large-order delivery, enriched with customer and product attributes as of processing time."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = _enrich_orders(batch_df, Lake(batch_df.sparkSession, settings))
        write_table(
            enriched_df, get_batch_path(settings.curated_path(LARGE_ORDERS), batch_id)
        )

    large_orders_df = feed.filter(
        fields.is_large_order(settings.large_order_threshold)
    ).select(
        "delivery_id", *schemas.KEY_COLUMNS, fields.order_amount().alias("total_amount")
    )
    return start_stream(large_orders_df, write_batch, LARGE_ORDERS, settings)


def score_orders(feed: DataFrame, settings: Settings) -> StreamingQuery:
    """Append a prediction for each delivery, using the model loaded when the stream starts."""
    model = load_classifier(feed.sparkSession, settings.model_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = feed_predictions(
            model, batch_df, Lake(batch_df.sparkSession, settings)
        )
        write_table(
            scored_df, get_batch_path(settings.curated_path(SCORED_ORDERS), batch_id)
        )

    return start_stream(feed, write_batch, SCORED_ORDERS, settings)


def _start_merge_stream(
    table: ProcessedTable, feed: DataFrame, name: str, settings: Settings
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, get_batch_path(settings.quarantine_path(name), batch_id))

    return start_stream(feed, write_batch, name, settings)


def merge_products(feed: DataFrame, settings: Settings) -> StreamingQuery:
    """Merge catalogue changes into the products table. Late, stale updates never overwrite newer records."""
    return _start_merge_stream(
        products_table(settings), feed, "product_changes", settings
    )


def merge_customers(feed: DataFrame, settings: Settings) -> StreamingQuery:
    """Merge account changes into the customers table. Late, stale updates never overwrite newer records."""
    return _start_merge_stream(
        customers_table(settings), feed, "customer_changes", settings
    )
