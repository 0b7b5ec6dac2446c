"""Queries that replay stored data through each streaming job in micro-batches and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from orderlake import schemas
from orderlake.model.evaluation import compute_daily_metrics
from orderlake.operators.sizes import estimate_task_count
from orderlake.plans.incremental import compact_orders, load_new_order_files
from orderlake.plans.merges import customers_table, products_table
from orderlake.queries.changes import CUSTOMERS_UPSERT_SQL
from orderlake.queries.classifier import settings_with_saved_model
from orderlake.queries.folder import (
    ORDER_COLUMNS_SQL,
    TABLES_SQL,
    TOTALS_SQL,
    latest_versions_sql,
    loading_settings,
    open_folder,
    reporting_settings,
)
from orderlake.session import run_concurrently
from orderlake.settings import Settings
from orderlake.sources.tables import read_table_or_empty, read_table
from orderlake.streaming import tables, totals
from orderlake.streaming.runner import StreamJob, replay_lines, replay_table


def _replay_order_lines(spark: SparkSession, settings: Settings) -> None:
    tables.ingest_order_lines(
        replay_lines(spark, settings.raw_json_lines_path), settings
    ).awaitTermination()


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON Lines into the orders table and return each order with its `line_id`."""
    settings = loading_settings(spark, data_dir)
    _replay_order_lines(spark, settings)
    schema = schemas.columns(schemas.PROCESSED_ORDERS, origin_id=LongType())
    return read_table_or_empty(spark, settings.streamed_orders_path, schema).select(
        F.col("origin_id").alias("line_id"), *schemas.PROCESSED_ORDERS.fieldNames()
    )


def orders_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact streamed and incrementally loaded orders into the monthly orders table and return it."""
    settings = loading_settings(spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(job, spark, settings)
            for job in (_replay_order_lines, load_new_order_files)
        ],
    )
    compact_orders(spark, settings)
    return read_table_or_empty(
        spark, settings.processing_orders_path, schemas.PROCESSED_ORDERS
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live daily totals after replaying all stored orders."""
    settings = reporting_settings(spark, data_dir)
    orders = replay_table(spark, settings.processing_orders_path, schemas.ORDERS)
    totals.track_daily_totals(orders, settings).awaitTermination()
    return read_table_or_empty(
        spark, settings.curated_path(totals.LIVE_DAILY_TOTALS), schemas.DAILY_TOTALS
    )


STREAM_DAILY_TOTALS_SQL = (
    f"{TABLES_SQL} SELECT order_date, {TOTALS_SQL} FROM sales GROUP BY ALL"
)


def _replay_order_feed(
    spark: SparkSession, settings: Settings, start_job: StreamJob
) -> None:
    start_job(
        replay_table(spark, settings.order_feed_path, schemas.ORDER_FEED), settings
    ).awaitTermination()


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live category totals for the order feed, using the latest version of each order."""
    settings = reporting_settings(spark, data_dir)
    _replay_order_feed(spark, settings, totals.track_category_totals)
    path = settings.curated_path(totals.LIVE_CATEGORY_TOTALS)
    return read_table_or_empty(spark, path, schemas.CATEGORY_TOTALS)


STREAM_CATEGORY_TOTALS_SQL = f"""{TABLES_SQL}
SELECT category, {TOTALS_SQL}
FROM {latest_versions_sql("deliveries", "order_id")} LEFT JOIN products USING (product_id)
GROUP BY ALL"""


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order feed with duplicate deliveries removed."""
    num_partitions = estimate_task_count(open_folder(spark, data_dir).order_feed())
    settings = reporting_settings(spark, data_dir, state_partitions=num_partitions)
    _replay_order_feed(spark, settings, tables.deduplicate_orders)
    schema = schemas.columns(schemas.ORDERS, total_amount=DoubleType())
    return read_table_or_empty(
        spark, settings.curated_path(tables.DISTINCT_ORDERS), schema
    )


STREAM_DEDUP_ORDERS_SQL = f"""{TABLES_SQL}
SELECT DISTINCT {ORDER_COLUMNS_SQL}, total_amount FROM deliveries WHERE order_id IS NOT NULL
UNION ALL SELECT {ORDER_COLUMNS_SQL}, total_amount FROM deliveries WHERE order_id IS NULL"""


def stream_large_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large orders from the feed, enriched with customer and product attributes."""
    settings = reporting_settings(spark, data_dir)
    _replay_order_feed(spark, settings, tables.emit_large_orders)
    return read_table_or_empty(
        spark, settings.curated_path(tables.LARGE_ORDERS), schemas.LARGE_ORDERS
    )


STREAM_LARGE_ORDERS_SQL = f"""{TABLES_SQL}
SELECT delivery_id, order_id, customer_id, product_id, total_amount, email,
       (age >= 18) IS TRUE AS is_adult, category, (list_price >= 10) IS TRUE AS is_premium
FROM joined_deliveries WHERE total_amount >= 50"""


def stream_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed in micro-batches and return the updated products table."""
    settings = loading_settings(spark, data_dir)
    products_table(settings).replace(open_folder(spark, data_dir).products())
    feed = replay_table(spark, settings.product_feed_path, schemas.PRODUCT_FEED)
    tables.merge_products(feed, settings).awaitTermination()
    return read_table(
        spark, settings.processing_products_path, schemas.PROCESSED_PRODUCTS
    )


STREAM_PRODUCTS_UPSERT_SQL = f"""{TABLES_SQL},
winners AS {latest_versions_sql("listings", "product_id")}
SELECT product_id, product_name, category, price, (price >= 10) IS TRUE AS is_premium
FROM (FROM catalogue ANTI JOIN winners USING (product_id) UNION ALL BY NAME FROM winners)"""


def stream_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed in micro-batches and return the cleansed customers table."""
    settings = loading_settings(spark, data_dir)
    customers_table(settings).replace(open_folder(spark, data_dir).customers())
    feed = replay_table(spark, settings.customer_feed_path, schemas.CUSTOMER_FEED)
    tables.merge_customers(feed, settings).awaitTermination()
    return read_table(
        spark, settings.processing_customers_path, schemas.PROCESSED_CUSTOMERS
    )


STREAM_CUSTOMERS_UPSERT_SQL = f"SELECT * EXCLUDE (origin) FROM ({CUSTOMERS_UPSERT_SQL})"


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, lateness, completeness and revenue metrics for the order feed."""
    settings = reporting_settings(spark, data_dir)
    _replay_order_feed(spark, settings, totals.monitor_feed)
    return read_table_or_empty(
        spark, settings.curated_path(totals.FEED_MONITOR), schemas.FEED_MONITOR
    )


STREAM_FEED_MONITOR_SQL = f"""{TABLES_SQL}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS delivery_count,
       count(*) FILTER (order_date < sent_at::DATE) AS late_count,
       count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                        OR total_amount IS NULL OR order_date IS NULL) AS incomplete_count,
       sum(total_amount) AS total_revenue
FROM deliveries GROUP BY ALL"""


def stream_score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the order feed as a stream and compare predicted with actual large orders per day."""
    settings = settings_with_saved_model(spark, data_dir)
    _replay_order_feed(spark, settings, tables.score_orders)
    schema = schemas.columns(
        schemas.DELIVERY, total_amount=DoubleType(), probability=ArrayType(DoubleType())
    )
    return compute_daily_metrics(
        read_table_or_empty(spark, settings.curated_path(tables.SCORED_ORDERS), schema)
    )
