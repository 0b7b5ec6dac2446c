"""Queries that write tables in different storage layouts and report on the output files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.measures import (
    order_total_aggs,
    sum_or_zero,
    order_rollup_aggs,
)
from orderlake.operators.cleanse import cleanse_products
from orderlake.plans.loads import load_products
from orderlake.plans.merges import (
    orders_table,
    products_table,
    overwrite_month_partition,
)
from orderlake.queries.folder import (
    TABLES_SQL,
    TOTALS_SQL,
    loading_settings,
    open_folder,
)
from orderlake.sources.tables import read_table
from orderlake.storage.tables import (
    MONTH_COLUMNS,
    write_with_file_count,
    write_sized_files,
    write_table,
)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and ID range of each of the three processed tables."""
    tables = zip(
        ("orders", "customers", "products"), open_folder(spark, data_dir).tables()
    )
    summaries = [
        table.agg(
            F.lit(dataset).alias("dataset"),
            F.count("*").alias("row_count"),
            F.min(key).alias("least_id"),
            F.max(key).alias("greatest_id"),
        )
        for (dataset, table), key in zip(tables, schemas.KEY_COLUMNS)
    ]
    return reduce(DataFrame.union, summaries)


SCAN_PARQUET_SQL = """
SELECT 'orders' AS dataset, count(*) AS row_count, min(order_id) AS least_id,
       max(order_id) AS greatest_id FROM shop_orders
UNION ALL SELECT 'customers', count(*), min(customer_id), max(customer_id) FROM shop_customers
UNION ALL SELECT 'products', count(*), min(product_id), max(product_id) FROM shop_products"""


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the products table, overwrite the copy with cleansed rows and read it back."""
    path = loading_settings(spark, data_dir).processing_products_path
    products = open_folder(spark, data_dir).products()
    write_table(products, path)
    write_table(cleanse_products(products), path)
    return read_table(spark, path, schemas.PROCESSED_PRODUCTS)


SINK_PARQUET_OVERWRITE_SQL = f"""{TABLES_SQL}
SELECT *, (price >= 10) IS TRUE AS is_premium FROM catalogue"""


def sink_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the products table from raw XML and return it; empty input leaves the table unchanged."""
    settings = loading_settings(spark, data_dir)
    table = products_table(settings)
    table.replace(open_folder(spark, data_dir).products())
    load_products(spark, settings)
    products = table.read(spark)
    is_reloaded = F.lit("file_name" in products.columns).alias("is_reloaded")
    return products.select(*schemas.PROCESSED_PRODUCTS.fieldNames(), is_reloaded)


def _totals_per_file(spark: SparkSession, path: str) -> DataFrame:
    orders = spark.read.schema(schemas.ORDERS).parquet(path)
    return orders.groupBy("_metadata.file_path").agg(
        F.count("*").alias("rows"), *order_total_aggs()
    )


def _compute_file_stats(spark: SparkSession, path: str) -> DataFrame:
    return _totals_per_file(spark, path).agg(
        F.count("*").alias("file_count"),
        sum_or_zero("rows").alias("row_count"),
        *order_rollup_aggs(),
        F.coalesce(F.max("rows"), F.lit(0)).alias("largest_file_rows"),
    )


def sink_file_count(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Write orders to `files` files (default: one per core) and return file statistics and totals."""
    path = loading_settings(spark, data_dir).processing_orders_path
    orders = open_folder(spark, data_dir).orders()
    write_with_file_count(orders, path, files or spark.sparkContext.defaultParallelism)
    return _compute_file_stats(spark, path)


def orders_sized_files(
    spark: SparkSession, data_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write orders to evenly sized files of at most `rows_per_file` rows and return file statistics and totals."""
    path = loading_settings(spark, data_dir).processing_orders_path
    write_sized_files(open_folder(spark, data_dir).orders(), path, rows_per_file)
    return _compute_file_stats(spark, path)


def orders_partitioned_table(
    spark: SparkSession, data_dir: str, rewritten_month: tuple[int, int] | None = None
) -> DataFrame:
    """Write orders partitioned by year and month, and return row counts and totals per partition.

    If `rewritten_month` is given as (year, month), only that partition is overwritten afterwards.
    """
    orders = open_folder(spark, data_dir).orders()
    table = orders_table(loading_settings(spark, data_dir))
    table.replace(orders)
    if rewritten_month:
        overwrite_month_partition(orders, table.path, *rewritten_month)
    written_orders = read_table(spark, table.path, schemas.PROCESSED_ORDERS)
    return written_orders.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("row_count"), *order_total_aggs()
    )


ORDERS_PARTITIONED_TABLE_SQL = f"""{TABLES_SQL}
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) AS row_count, {TOTALS_SQL}
FROM sales GROUP BY ALL"""
