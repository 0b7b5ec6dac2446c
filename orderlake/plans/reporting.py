"""Jobs that publish reports, history tables and exports to the curated zone."""

from pyspark.sql import SparkSession

from orderlake.operators.temporal import price_history
from orderlake.plans.validation import warn_on_duplicate_ids
from orderlake.reports.dashboard import build_dashboard_document
from orderlake.session import run_concurrently
from orderlake.settings import Settings
from orderlake.sources.tables import Lake
from orderlake.storage.tables import (
    write_with_file_count,
    write_report,
    write_sized_files,
    write_table,
)

PRICE_HISTORY = "product_price_history"
ORDERS_EXPORT = "orders_export"


def publish_dashboard(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the dashboard report with daily totals, category totals and average buyer age."""
    orders, customers, products = Lake(spark, settings).tables()
    document = build_dashboard_document(orders, customers, products)
    run_concurrently(
        spark,
        [
            lambda: write_report(document, settings.dashboard_path),
            lambda: warn_on_duplicate_ids(customers, products),
        ],
    )


def publish_price_history(spark: SparkSession, settings: Settings) -> None:
    """Rebuild the product price and category history table from the product feed."""
    history = price_history(
        Lake(spark, settings).product_feed(), settings.premium_price
    )
    write_table(history, settings.curated_path(PRICE_HISTORY))


def export_orders(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the unpartitioned orders export, distributing rows evenly across files.

    Writes `file_count` files if set; otherwise the file count is derived from `rows_per_file`.
    """
    orders = Lake(spark, settings).orders()
    path = settings.curated_path(ORDERS_EXPORT)
    if settings.file_count:
        write_with_file_count(orders, path, settings.file_count)
    else:
        write_sized_files(orders, path, settings.rows_per_file)
