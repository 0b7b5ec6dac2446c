"""Daily pipelines: a full refresh from the landed files and an incremental update from the feeds."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.loads import load_customers, load_orders, load_products
from orderlake.plans.merges import (
    ProcessedTable,
    customers_table,
    orders_table,
    products_table,
)
from orderlake.plans.reporting import publish_dashboard
from orderlake.plans.resumable import run_resumably
from orderlake.plans.training import train_classifier
from orderlake.settings import Settings
from orderlake.sources.tables import Lake
from orderlake.storage.ledger import LoadLedger


def refresh_lake(spark: SparkSession, settings: Settings) -> None:
    """Run the three full loads, then publish the dashboard and train the classifier from the loaded tables.

    A failed job is retried once, and an interrupted run resumes with the remaining jobs unless
    `restart` is set. Every job overwrites its outputs, so reruns do not create duplicates.
    """
    stages = [load_orders, load_customers, load_products], [
        publish_dashboard,
        train_classifier,
    ]
    run_resumably(spark, settings, "refresh", stages)


def _apply_new_deliveries(
    feed: DataFrame, table: ProcessedTable, quarantine_path: str
) -> None:
    """Merge the feed deliveries that have not been applied yet.

    The ledger is stored under the table path, so reloading the table resets all deliveries to unapplied.
    """
    ledger_path = f"{table.path}/_deliveries"
    ledger = LoadLedger(
        feed.sparkSession,
        f"{ledger_path}/applied",
        f"{ledger_path}/finished",
        ["delivery_id"],
    )
    # Materialize the deliveries: the merge scans them several times, and each scan would repeat the ledger join.
    with ledger.claimed_table(feed) as deliveries:
        table.merge(deliveries, f"{quarantine_path}/{ledger.run_folder}")
    ledger.finish()


def apply_order_feed(spark: SparkSession, settings: Settings) -> None:
    feed = Lake(spark, settings).order_feed()
    _apply_new_deliveries(
        feed, orders_table(settings), settings.quarantine_path("order_deliveries")
    )


def apply_customer_feed(spark: SparkSession, settings: Settings) -> None:
    feed = Lake(spark, settings).customer_feed()
    _apply_new_deliveries(
        feed, customers_table(settings), settings.quarantine_path("customer_deliveries")
    )


def apply_product_feed(spark: SparkSession, settings: Settings) -> None:
    feed = Lake(spark, settings).product_feed()
    _apply_new_deliveries(
        feed, products_table(settings), settings.quarantine_path("product_deliveries")
    )


def apply_feeds(spark: SparkSession, settings: Settings) -> None:
    """Merge new deliveries from all three feeds, then publish the dashboard once every merge has succeeded.

    The dashboard is computed from the merged tables, so a changed category or age restates every
    order for that product or customer. Failures and interruptions are handled as in `refresh_lake`.
    """
    stages = [apply_order_feed, apply_customer_feed, apply_product_feed], [
        publish_dashboard
    ]
    run_resumably(spark, settings, "apply_feeds", stages)
