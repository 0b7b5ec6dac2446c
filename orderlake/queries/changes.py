"""Queries for feed upserts, change history, time travel and point-in-time joins."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.temporal import with_buyer_history, with_catalogue_as_of
from orderlake.plans import incremental, merges
from orderlake.plans.loads import decode_products
from orderlake.plans.refresh import apply_feeds
from orderlake.plans.reporting import PRICE_HISTORY, publish_price_history
from orderlake.queries import revenue
from orderlake.queries.folder import (
    ORDER_COLUMNS_SQL,
    TABLES_SQL,
    TOTALS_SQL,
    WHITE_SPACE_SQL,
    latest_versions_sql,
    loading_settings,
    open_folder,
    reporting_settings,
)
from orderlake.reports.dashboard import flatten_dashboard
from orderlake.reports.history import daily_changes
from orderlake.reports.products import catalogue_diff
from orderlake.session import run_concurrently
from orderlake.sources.landing import read_landed_files
from orderlake.sources.records import get_accepted_rows
from orderlake.sources.tables import read_report

_MID_JANUARY = "2025-01-16"


def _merged_sql(target: str, feed: str, key: str) -> str:
    return f"""
winners AS {latest_versions_sql(feed, key)},
merged AS (
    SELECT *, 'kept' AS origin FROM {target} ANTI JOIN winners USING ({key})
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_id, sent_at),
           if({key} IN (SELECT {key} FROM {target}), 'updated', 'inserted') AS origin
    FROM winners
)"""


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed and return the orders table with each row's `origin`: kept, updated or inserted."""
    settings = loading_settings(spark, data_dir)
    table = merges.orders_table(settings)
    table.replace(open_folder(spark, data_dir).orders())
    merges.merge_order_feed(spark, settings)
    return table.read_declared(spark).select(
        *schemas.ORDERS.fieldNames(), "total_amount", "origin"
    )


ORDERS_UPSERT_SQL = f"""{TABLES_SQL}, {_merged_sql("sales", "deliveries", "order_id")}
SELECT {ORDER_COLUMNS_SQL}, total_amount, origin FROM merged"""


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed and return the cleansed customers table with each row's `origin`."""
    settings = loading_settings(spark, data_dir)
    table = merges.customers_table(settings)
    table.replace(open_folder(spark, data_dir).customers())
    merges.merge_customer_feed(spark, settings)
    return table.read_declared(spark).select(
        *schemas.PROCESSED_CUSTOMERS.fieldNames(), "origin"
    )


CUSTOMERS_UPSERT_SQL = f"""
WITH {_merged_sql("shop_customers", "customer_feed", "customer_id")},
trimmed AS (
    SELECT customer_id, trim(COLUMNS('first_name|last_name|email'), {WHITE_SPACE_SQL}),
           signup_date, age, origin
    FROM merged
)
SELECT * EXCLUDE (origin), concat_ws(' ', first_name, last_name) AS full_name,
       year(signup_date)::INT AS signup_year, (age >= 18) IS TRUE AS is_adult, origin
FROM trimmed"""


def products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed and return the products table with each row's `origin`."""
    settings = loading_settings(spark, data_dir)
    table = merges.products_table(settings)
    table.replace(open_folder(spark, data_dir).products())
    merges.merge_product_feed(spark, settings)
    return table.read_declared(spark).select(
        *schemas.PROCESSED_PRODUCTS.fieldNames(), "origin"
    )


PRODUCTS_UPSERT_SQL = f"""{TABLES_SQL}, {_merged_sql("catalogue", "listings", "product_id")}
SELECT * EXCLUDE (origin), (price >= 10) IS TRUE AS is_premium, origin FROM merged"""


def job_apply_feeds(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = (_MID_JANUARY, "")
) -> DataFrame:
    """Apply all three feeds up to each cutoff and return the dashboard published by each run."""
    settings = loading_settings(spark, data_dir, retry_delay_seconds=0.0)
    tables = (
        merges.orders_table(settings),
        merges.customers_table(settings),
        merges.products_table(settings),
    )
    initial_dfs = open_folder(spark, data_dir).tables()
    run_concurrently(
        spark, [partial(table.replace, df) for table, df in zip(tables, initial_dfs)]
    )
    reports = []
    for run_no, cutoff in enumerate(cutoffs, 1):
        run_settings = replace(
            settings, cutoff=cutoff, metrics_dir=f"{settings.metrics_dir}/run_{run_no}"
        )
        apply_feeds(spark, run_settings)
        report = flatten_dashboard(
            read_report(spark, run_settings.dashboard_path, schemas.DASHBOARD)
        )
        reports.append(report.select(F.lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.union, reports)


def _table_as_of_sql(target: str, feed: str, key: str, cutoff: str) -> str:
    feed_before_cutoff = f"(FROM {feed} WHERE sent_at < '{cutoff}')"
    return f"(WITH {_merged_sql(target, feed_before_cutoff, key)} SELECT * EXCLUDE (origin) FROM merged)"


def _dashboard_as_of_sql(run_no: int, cutoff: str) -> str:
    table_ctes = ", ".join(
        f"shop_{name}s AS {_table_as_of_sql(f'main.shop_{name}s', f'{name}_feed', f'{name}_id', cutoff)}"
        for name in ("order", "customer", "product")
    )
    return f"(WITH {table_ctes} SELECT {run_no} AS run_no, * FROM ({revenue.JOB_METRICS_SQL}))"


JOB_APPLY_FEEDS_SQL = f"{_dashboard_as_of_sql(1, _MID_JANUARY)} UNION ALL {_dashboard_as_of_sql(2, 'infinity')}"


def orders_time_travel(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = (_MID_JANUARY, "")
) -> DataFrame:
    """Return daily totals and row changes for each version of the orders table.

    The versions are the initial load, one merge per cutoff, and a rollback of the last merge.
    """
    settings = loading_settings(spark, data_dir)
    table = merges.orders_table(settings)
    table.replace(open_folder(spark, data_dir).orders())
    versions = [table.version(spark)]
    for cutoff in cutoffs:
        merges.merge_order_feed(spark, replace(settings, cutoff=cutoff))
        versions.append(table.version(spark))
    table.restore(spark, versions[-2])
    return daily_changes(*table.read_versions(spark, [*versions, table.version(spark)]))


ORDERS_TIME_TRAVEL_SQL = f"""{TABLES_SQL},
first_merge AS {_table_as_of_sql("sales", "deliveries", "order_id", _MID_JANUARY)},
versions AS (
    SELECT 0 AS version_no, * FROM sales
    UNION ALL SELECT 1, * FROM first_merge
    UNION ALL SELECT 2, * FROM {_table_as_of_sql("sales", "deliveries", "order_id", "infinity")}
    UNION ALL SELECT 3, * FROM first_merge
),
earlier AS (SELECT * REPLACE (version_no + 1 AS version_no) FROM versions WHERE version_no < 3),
entries AS (
    SELECT *, 'held' AS state FROM versions
    UNION ALL SELECT *, 'added' FROM (FROM versions EXCEPT ALL FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM versions)
)
SELECT version_no, order_date, count(*) FILTER (state = 'held') AS row_count,
       count(order_id) FILTER (state = 'held') AS order_count,
       sum(total_amount) FILTER (state = 'held') AS total_revenue,
       count(*) FILTER (state = 'added') AS added_rows, count(*) FILTER (state = 'removed') AS removed_rows
FROM entries GROUP BY ALL"""


def daily_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily totals after recomputing the dates affected by the order feed."""
    lake = open_folder(spark, data_dir)
    path = reporting_settings(spark, data_dir).curated_path(incremental.DAILY_TOTALS)
    incremental.write_daily_totals(lake.orders(), path)
    incremental.restate_daily_totals(lake.orders(), lake.order_feed(), path)
    return incremental.read_daily_totals(spark, path).drop("order_year")


DAILY_TOTALS_INCREMENTAL_SQL = f"""{TABLES_SQL}, {_merged_sql("sales", "deliveries", "order_id")},
touched AS (
    SELECT order_date FROM winners UNION SELECT order_date FROM sales SEMI JOIN winners USING (order_id)
),
days AS (SELECT order_date, {TOTALS_SQL} FROM merged GROUP BY ALL)
SELECT *, EXISTS (FROM touched t WHERE t.order_date IS NOT DISTINCT FROM d.order_date) AS is_restated
FROM days d"""


def catalogue_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that a full catalogue reload from the landed XML export would add, remove or change."""
    lake = open_folder(spark, data_dir)
    parsed_export = decode_products(
        read_landed_files(spark, lake.settings.raw_xml_path), lake.settings
    )
    return catalogue_diff(lake.products(), get_accepted_rows(parsed_export))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of each product's category, price and premium flag."""
    settings = reporting_settings(spark, data_dir)
    publish_price_history(spark, settings)
    return spark.read.parquet(settings.curated_path(PRICE_HISTORY))


PRODUCT_PRICE_HISTORY_SQL = f"""{TABLES_SQL},
instants AS (
    SELECT * FROM listings WHERE product_id IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY product_id, sent_at)
),
starts AS (
    SELECT * FROM instants WINDOW w AS (PARTITION BY product_id ORDER BY sent_at)
    QUALIFY row_number() OVER w = 1 OR category IS DISTINCT FROM lag(category) OVER w
         OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT product_id, (row_number() OVER w)::INT AS version_no, category, price,
       (price >= 10) IS TRUE AS is_premium, sent_at AS valid_from, lead(sent_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY sent_at)"""


def orders_as_of_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order feed record to the category and list price in effect as of its `sent_at`."""
    lake = open_folder(spark, data_dir)
    orders = lake.order_feed().select(
        "delivery_id", "sent_at", "order_id", "product_id", "price"
    )
    return with_catalogue_as_of(orders, lake.product_feed(), lake.products()).drop(
        "sent_at"
    )


ORDERS_AS_OF_CATALOGUE_SQL = f"""{TABLES_SQL},
candidates AS (
    SELECT d.delivery_id, l.category, l.price AS list_price, 'feed' AS origin,
           l.sent_at, l.delivery_id AS tie_break
    FROM deliveries d JOIN listings l ON l.product_id = d.product_id AND l.sent_at <= d.sent_at
    UNION ALL
    SELECT delivery_id, category, list_price, 'stored', NULL, NULL
    FROM deliveries JOIN products USING (product_id)
),
chosen AS (
    SELECT DISTINCT ON (delivery_id) * FROM candidates
    ORDER BY origin, sent_at DESC, tie_break DESC, list_price DESC NULLS LAST, category DESC NULLS LAST
)
SELECT delivery_id, order_id, product_id, price, category, list_price, coalesce(origin, 'none') AS origin
FROM deliveries LEFT JOIN chosen USING (delivery_id)"""


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with features computed from the customer's orders on earlier dates."""
    orders = with_buyer_history(open_folder(spark, data_dir).orders())
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "prior_rows",
        "prior_large_rows",
        "prior_revenue",
        "days_since_last",
    )


CUSTOMER_HISTORY_FEATURES_SQL = f"""{TABLES_SQL}
SELECT order_id, customer_id, order_date, count(*) OVER earlier AS prior_rows,
       count(*) FILTER (total_amount >= 50) OVER earlier AS prior_large_rows,
       coalesce(sum(total_amount) OVER earlier, 0) AS prior_revenue,
       (order_date - max(order_date) OVER earlier)::INT AS days_since_last
FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY order_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
UNION ALL BY NAME
SELECT order_id, customer_id, order_date FROM sales WHERE customer_id IS NULL OR order_date IS NULL"""
