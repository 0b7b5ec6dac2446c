"""Approximate aggregations that accept bounded error in exchange for a constant-size shuffle."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries.folder import open_folder
from orderlake.reports import estimates


def approx_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer counts per category and month, with subtotals."""
    lake = open_folder(spark, data_dir)
    return estimates.estimate_buyer_counts(lake.orders(), lake.products())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount percentiles per category."""
    lake = open_folder(spark, data_dir)
    return estimates.estimate_amount_quantiles(lake.orders(), lake.products())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with at least 0.5% of orders; these hot keys skew joins and averages."""
    return estimates.find_heavy_hitters(open_folder(spark, data_dir).orders())


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and approximate distinct counts for every column of the processed tables."""
    table_names = ("shop_orders", "shop_customers", "shop_products")
    return estimates.profile_columns(
        dict(zip(table_names, open_folder(spark, data_dir).tables()))
    )
