"""Product and category report queries."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries.folder import TABLES_SQL, TOTALS_SQL, open_folder
from orderlake.reports import products


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    lake = open_folder(spark, data_dir)
    return products.top_products(lake.orders(), lake.products())


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{TABLES_SQL},
sold AS (SELECT category, product_id, {TOTALS_SQL} FROM product_sales GROUP BY ALL)
SELECT category, (row_number() OVER w)::INT AS revenue_rank, product_id, order_count, total_revenue
FROM sold WHERE product_id IS NOT NULL AND total_revenue IS NOT NULL
WINDOW w AS (PARTITION BY category ORDER BY round(total_revenue, 2) DESC, product_id)
QUALIFY revenue_rank <= 10"""


def premium_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium and non-premium share of each category's revenue."""
    lake = open_folder(spark, data_dir)
    return products.premium_share(lake.orders(), lake.products())


PREMIUM_REVENUE_SHARE_SQL = f"""{TABLES_SQL},
parts AS (
    SELECT category, (list_price >= 10) IS TRUE AS is_premium, {TOTALS_SQL}
    FROM product_sales GROUP BY ALL
)
SELECT *, CASE WHEN round(sum(total_revenue) OVER w, 2) <> 0
               THEN total_revenue / sum(total_revenue) OVER w END AS revenue_share
FROM parts WINDOW w AS (PARTITION BY category)"""


def list_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with list prices to find discounts and stale catalogue entries."""
    lake = open_folder(spark, data_dir)
    return products.list_price_gaps(lake.orders(), lake.products())


LIST_PRICE_GAPS_SQL = f"""{TABLES_SQL},
listed AS (
    SELECT DISTINCT product_id, list_price FROM products
    WHERE product_id IS NOT NULL AND list_price IS NOT NULL
)
SELECT product_id, list_price, count(*) FILTER (price < list_price) AS below_rows,
       count(*) FILTER (price = list_price) AS equal_rows,
       count(*) FILTER (price > list_price) AS above_rows,
       coalesce(sum(total_amount), 0) AS paid_revenue,
       coalesce(sum(quantity * list_price), 0) AS list_revenue
FROM listed LEFT JOIN (FROM sales WHERE total_amount IS NOT NULL) USING (product_id) GROUP BY ALL"""


def large_order_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of large orders per category at several thresholds."""
    lake = open_folder(spark, data_dir)
    return products.large_order_rates(lake.orders(), lake.products())


LARGE_ORDER_RATES_SQL = f"""{TABLES_SQL}
SELECT coalesce(category, 'Unknown') AS category, threshold, count(*) AS row_count,
       count(*) FILTER (total_amount >= threshold) AS large_rows, large_rows / row_count AS large_share,
       coalesce(sum(total_amount) FILTER (total_amount >= threshold), 0) AS large_revenue
FROM (SELECT *, unnest([25, 50, 100, 200]) AS threshold FROM product_sales) GROUP BY 1, 2"""
