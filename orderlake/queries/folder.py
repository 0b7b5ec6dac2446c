"""Resolve query inputs from a data directory in one of two layouts.

A lake root contains the `raw`, `processing` and `feeds` directories used by the jobs. A flat
directory contains twelve Parquet tables, each at `<data_dir>/<name>.parquet`:

- Raw inputs: `order_json_files`, `order_json_lines`, `customer_csv_files`, `product_xml_files`.
- Processed tables: `shop_orders`, `shop_customers`, `shop_products`.
- Feeds: `order_feed`, `customer_feed`, `product_feed`.
- Repairs: `repaired_order_files`, `repaired_order_lines`.
"""

from pyspark.sql import SparkSession

from orderlake.settings import Settings
from orderlake.sources.tables import Lake
from orderlake.storage import files
from orderlake.storage.scratch import create_scratch_dir

_LANDING_TABLES = {
    "raw_json_path": "order_json_files",
    "raw_json_lines_path": "order_json_lines",
    "raw_csv_path": "customer_csv_files",
    "raw_xml_path": "product_xml_files",
    "order_feed_path": "order_feed",
    "customer_feed_path": "customer_feed",
    "product_feed_path": "product_feed",
    "repaired_files_path": "repaired_order_files",
    "repaired_lines_path": "repaired_order_lines",
}
_PROCESSED_TABLES = {
    "processing_orders_path": "shop_orders",
    "processing_customers_path": "shop_customers",
    "processing_products_path": "shop_products",
}
TABLE_NAMES = (*_LANDING_TABLES.values(), *_PROCESSED_TABLES.values())


def _table_paths(
    spark: SparkSession, data_dir: str, tables: dict[str, str]
) -> dict[str, str]:
    if files.exists(spark, f"{data_dir}/processing") or files.exists(
        spark, f"{data_dir}/raw"
    ):
        lake_settings = Settings.under(data_dir)
        return {setting: getattr(lake_settings, setting) for setting in tables}
    return {setting: f"{data_dir}/{table}.parquet" for setting, table in tables.items()}


def open_folder(spark: SparkSession, data_dir: str) -> Lake:
    """Return a `Lake` for reading the tables in `data_dir`."""
    return Lake(
        spark,
        Settings(**_table_paths(spark, data_dir, _LANDING_TABLES | _PROCESSED_TABLES)),
    )


def reporting_settings(
    spark: SparkSession, data_dir: str, **overrides: object
) -> Settings:
    """Build settings for a job that reads the tables in `data_dir` and writes to a scratch directory."""
    input_paths = _table_paths(spark, data_dir, _LANDING_TABLES | _PROCESSED_TABLES)
    return Settings.under(create_scratch_dir(spark), **input_paths, **overrides)


def loading_settings(
    spark: SparkSession, data_dir: str, **overrides: object
) -> Settings:
    """Build settings for a load job; the processed tables are outputs, so they also go in the scratch directory."""
    return Settings.under(
        create_scratch_dir(spark),
        **_table_paths(spark, data_dir, _LANDING_TABLES),
        **overrides,
    )


# CTEs shared by the SQL queries: base tables with non-finite prices set to null, plus common joins.
TABLES_SQL = """
WITH
finite_orders AS (SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM shop_orders),
finite_feed AS (SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM order_feed),
catalogue AS (SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM shop_products),
listings AS (SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM product_feed),
sales AS (SELECT *, quantity * price AS total_amount FROM finite_orders),
deliveries AS (SELECT *, quantity * price AS total_amount FROM finite_feed),
products AS (SELECT product_id, product_name, category, price AS list_price FROM catalogue),
product_sales AS (SELECT * FROM sales LEFT JOIN products USING (product_id)),
joined_sales AS (SELECT * FROM product_sales LEFT JOIN shop_customers USING (customer_id)),
joined_deliveries AS (
    SELECT * FROM deliveries
    LEFT JOIN products USING (product_id) LEFT JOIN shop_customers USING (customer_id)
)"""
TOTALS_SQL = "count(order_id) AS order_count, sum(total_amount) AS total_revenue"
ORDER_COLUMNS_SQL = "order_id, customer_id, product_id, quantity, price, order_date"
WHITE_SPACE_SQL = "' ' || chr(9) || chr(13) || chr(10)"


def latest_versions_sql(feed_table: str, key_column: str) -> str:
    return f"""(
    SELECT * FROM {feed_table} WHERE {key_column} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key_column} ORDER BY sent_at DESC, delivery_id DESC) = 1
)"""
