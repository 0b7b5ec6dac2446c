"""Landing file audits and data quality checks on the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.functions.text import WHITESPACE
from orderlake.plans.loads import load_products, quarantine_order_rejects
from orderlake.plans.reporting import publish_dashboard
from orderlake.plans.validation import validate_orders
from orderlake.quality import consistency, keys, landing
from orderlake.queries.folder import (
    TABLES_SQL,
    TOTALS_SQL,
    WHITE_SPACE_SQL,
    loading_settings,
    open_folder,
    reporting_settings,
)
from orderlake.queries.loads import parsed_files
from orderlake.sources.landing import read_landed_files, read_landed_lines
from orderlake.sources.order_json import parse_orders
from orderlake.sources.tables import read_report, read_table


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_lines(
        spark, open_folder(spark, data_dir).settings.raw_json_lines_path
    )


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine order files and lines that fail to load and return them with their raw text."""
    settings = loading_settings(spark, data_dir)
    quarantine_order_rejects(spark, settings)
    return read_table(spark, settings.quarantine_path("orders"), schemas.REJECTS)


def product_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products and return the quarantined malformed files with their raw text."""
    settings = loading_settings(spark, data_dir)
    load_products(spark, settings)
    return read_table(spark, settings.quarantine_path("products"), schemas.REJECTS)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status (loaded, empty or rejected) and record count of each landing file in all datasets."""
    audits = [
        landing.audit_files(parsed_files(spark, data_dir, dataset), dataset)
        for dataset in ("orders", "customers", "products")
    ]
    return reduce(DataFrame.union, audits)


def order_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and cast failures in the order JSON Lines per landing date."""
    return landing.audit_fields(
        parse_orders(_read_order_lines(spark, data_dir)), schemas.ORDERS
    )


def customer_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and cast failures in the customer files per landing date."""
    return landing.audit_fields(
        parsed_files(spark, data_dir, "customers"), schemas.CUSTOMERS
    )


def product_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and cast failures in the product files per landing date."""
    return landing.audit_fields(
        parsed_files(spark, data_dir, "products"), schemas.PRODUCTS, WHITESPACE
    )


def order_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and data types observed in the order JSON Lines and when each appeared."""
    return landing.detect_order_schema_drift(_read_order_lines(spark, data_dir))


def customer_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer file header with its missing and extra columns."""
    path = open_folder(spark, data_dir).settings.raw_csv_path
    return landing.detect_customer_header_drift(read_landed_files(spark, path))


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer and product IDs and the rows they add to order joins through fan-out."""
    return keys.check_dimension_keys(*open_folder(spark, data_dir).tables())


def _duplicate_keys_sql(dataset: str, table: str, key: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, {key} AS key_id, count(*) AS row_count, count(DISTINCT d) AS variant_count,
       (SELECT count(*) FROM sales s WHERE s.{key} = d.{key}) AS order_rows
FROM {table} d WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""


DIMENSION_KEY_CHECK_SQL = f"""{TABLES_SQL}
SELECT *, order_rows * (row_count - 1) AS added_rows
FROM ({_duplicate_keys_sql("customers", "shop_customers", "customer_id")}
      UNION ALL {_duplicate_keys_sql("products", "catalogue", "product_id")})"""


def orphan_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs referenced by orders but missing from the dimension tables."""
    return keys.find_orphan_keys(*open_folder(spark, data_dir).tables())


ORPHAN_ORDER_KEYS_SQL = f"""{TABLES_SQL},
orphans AS (
    SELECT 'customers' AS dataset, customer_id AS key_id, total_amount, order_date
    FROM sales ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'products', product_id, total_amount, order_date
    FROM sales ANTI JOIN shop_products USING (product_id)
)
SELECT dataset, key_id, count(*) AS order_rows, sum(total_amount) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM orphans GROUP BY ALL"""


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order IDs (exact duplicates or conflicting rows) and the double-counted revenue."""
    return keys.summarize_duplicate_orders(open_folder(spark, data_dir).orders())


REPEATED_ORDER_IDS_SQL = f"""{TABLES_SQL},
stored AS (
    SELECT order_id, count(*) AS row_count, sum(total_amount) AS total_revenue FROM sales GROUP BY ALL
),
variants AS (
    SELECT order_id, count(*) AS variant_count, sum(total_amount) AS distinct_revenue
    FROM (SELECT DISTINCT * FROM sales) GROUP BY ALL
)
SELECT order_id, row_count, variant_count, total_revenue, distinct_revenue
FROM stored JOIN variants USING (order_id) WHERE row_count > 1"""


def order_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored orders into valid and quarantined rows and return failure counts per rule."""
    return validate_orders(spark, reporting_settings(spark, data_dir))


ORDER_QUALITY_GATE_SQL = f"""{TABLES_SQL},
checked AS (
    SELECT order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR total_amount IS NULL
               OR order_date IS NULL AS missing_value,
           quantity < 1 AS bad_quantity,
           price <= 0 AS bad_price,
           count(order_id) OVER (PARTITION BY order_id) > 1 AS repeated_id,
           customer_id IS NOT NULL
               AND NOT EXISTS (FROM shop_customers c WHERE c.customer_id = s.customer_id)
               AS unknown_customer,
           product_id IS NOT NULL
               AND NOT EXISTS (FROM shop_products p WHERE p.product_id = s.product_id)
               AS unknown_product
    FROM sales s
),
counted AS (
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false))
    FROM (SELECT *, greatest(*COLUMNS(*)) AS "any" FROM checked)
)
SELECT rule_name, checked_rows, failed_rows
FROM counted UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (checked_rows))))"""


def dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored order totals with the published dashboard, accounting for duplicate dimension keys."""
    settings = reporting_settings(spark, data_dir)
    publish_dashboard(spark, settings)
    document = read_report(spark, settings.dashboard_path, schemas.DASHBOARD)
    return consistency.reconcile_dashboard(
        document, *open_folder(spark, data_dir).tables()
    )


DASHBOARD_RECONCILIATION_SQL = f"""{TABLES_SQL},
stages AS (
    SELECT 1 AS stage, {TOTALS_SQL} FROM sales
    UNION ALL SELECT 2, {TOTALS_SQL} FROM sales LEFT JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 3, {TOTALS_SQL} FROM joined_sales
),
filled AS (SELECT * REPLACE (coalesce(total_revenue, 0) AS total_revenue) FROM stages)
SELECT ['stored_orders', 'repeated_customer_ids', 'repeated_product_ids'][stage] AS item,
       order_count - lag(order_count, 1, 0) OVER w AS order_count,
       total_revenue - lag(total_revenue, 1, 0) OVER w AS total_revenue
FROM filled WINDOW w AS (ORDER BY stage)
UNION ALL SELECT 'dashboard', order_count, total_revenue FROM filled WHERE stage = 3"""


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that differ only in case or surrounding whitespace, with totals per variant."""
    lake = open_folder(spark, data_dir)
    return consistency.find_category_spelling_variants(lake.orders(), lake.products())


CATEGORY_SPELLING_VARIANTS_SQL = f"""{TABLES_SQL},
spellings AS (
    SELECT category, lower(trim(category, {WHITE_SPACE_SQL})) AS folded, count(*) AS product_rows
    FROM products WHERE category IS NOT NULL GROUP BY ALL
),
families AS (
    SELECT folded, first(category ORDER BY product_rows DESC, category) AS usual_spelling
    FROM spellings GROUP BY folded HAVING count(*) > 1
)
SELECT category, usual_spelling, product_rows, {TOTALS_SQL}
FROM spellings JOIN families USING (folded) LEFT JOIN product_sales USING (category) GROUP BY ALL"""


def orders_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with orders dated before their signup date."""
    lake = open_folder(spark, data_dir)
    return consistency.find_orders_before_signup(lake.orders(), lake.customers())


ORDERS_BEFORE_SIGNUP_SQL = f"""{TABLES_SQL},
signups AS (SELECT customer_id, min(signup_date) AS signup_date FROM shop_customers GROUP BY ALL)
SELECT customer_id, signup_date, min(order_date) AS first_order_date, count(*) AS early_rows,
       sum(total_amount) AS early_revenue
FROM sales JOIN signups USING (customer_id) WHERE order_date < signup_date GROUP BY ALL"""


def order_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of the order feed sent within each horizon (day, week, month, etc.) of the order date."""
    return consistency.summarize_arrival_delays(
        open_folder(spark, data_dir).order_feed()
    )


ORDER_ARRIVAL_DELAYS_SQL = f"""{TABLES_SQL},
timed AS (
    SELECT *, sent_at::DATE - order_date <= within_days AS in_time
    FROM (SELECT unnest({list(consistency.HORIZON_DAYS)}) AS within_days)
    LEFT JOIN deliveries ON order_date IS NOT NULL
)
SELECT within_days, count(*) FILTER (in_time) AS delivery_count,
       delivery_count / nullif(count(order_date), 0) AS delivery_share,
       CASE WHEN round(sum(total_amount), 2) <> 0
            THEN coalesce(sum(total_amount) FILTER (in_time), 0) / sum(total_amount) END AS revenue_share
FROM timed GROUP BY within_days"""
