"""Customer report queries."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.model.segments import segment_buyers
from orderlake.operators.identity import resolve_identities
from orderlake.queries.folder import (
    TABLES_SQL,
    TOTALS_SQL,
    WHITE_SPACE_SQL,
    open_folder,
)
from orderlake.reports import customers


def average_customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age over the customers table, not weighted by order count."""
    return customers.average_customer_age(open_folder(spark, data_dir).customers())


AVERAGE_CUSTOMER_AGE_SQL = """
SELECT count(*) AS customer_count, count(age) AS aged_count, avg(age) AS average_age
FROM shop_customers"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lifetime orders, revenue and activity dates per customer, including those with no orders."""
    lake = open_folder(spark, data_dir)
    return customers.summarize_customer_orders(lake.orders(), lake.customers())


CUSTOMER_ORDER_SUMMARY_SQL = f"""{TABLES_SQL},
known AS (SELECT DISTINCT customer_id, true AS is_listed FROM shop_customers)
SELECT customer_id, is_listed IS TRUE AS is_known, {TOTALS_SQL},
       count(*) FILTER (total_amount >= 50) AS large_rows, count(DISTINCT product_id) AS product_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM sales FULL JOIN known USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL"""


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts, buyer counts and age statistics by signup year and adult flag."""
    lake = open_folder(spark, data_dir)
    return customers.summarize_demographics(lake.customers(), lake.orders())


CUSTOMER_DEMOGRAPHICS_SQL = """
SELECT year(signup_date)::INT AS signup_year, (age >= 18) IS TRUE AS is_adult,
       count(*) AS customer_count,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM shop_orders)) AS buyer_count,
       avg(age) AS average_age, median(age)::DOUBLE AS median_age
FROM shop_customers GROUP BY 1, 2"""


def age_band_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and distinct buyers by age band and category."""
    return customers.age_band_totals(*open_folder(spark, data_dir).tables())


AGE_BAND_CATEGORY_TOTALS_SQL = f"""{TABLES_SQL}
SELECT (floor(age / 10) * 10)::INT AS age_band, (age >= 18) IS TRUE AS is_adult, category,
       {TOTALS_SQL}, count(DISTINCT customer_id) AS buyer_count
FROM joined_sales GROUP BY ALL"""


def signup_cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, revenue and share of active customers for each signup-year cohort."""
    lake = open_folder(spark, data_dir)
    return customers.cohort_totals(lake.orders(), lake.customers())


SIGNUP_COHORT_TOTALS_SQL = f"""{TABLES_SQL},
members AS (SELECT customer_id, year(signup_date)::INT AS signup_year FROM shop_customers),
cohorts AS (SELECT signup_year, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL),
months AS (
    SELECT signup_year, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           {TOTALS_SQL}, count(DISTINCT customer_id) AS buyer_count
    FROM sales LEFT JOIN members USING (customer_id) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, buyer_count / cohort_size AS active_share FROM months LEFT JOIN cohorts USING (signup_year)"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared email addresses across the customers table and feed."""
    lake = open_folder(spark, data_dir)
    return resolve_identities(
        lake.customers().unionByName(lake.customer_feed(), allowMissingColumns=True)
    )


CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE
accounts AS (
    SELECT DISTINCT customer_id, translate(
        trim(email, {WHITE_SPACE_SQL}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS address
    FROM (FROM shop_customers UNION ALL BY NAME FROM customer_feed) WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM accounts a JOIN accounts b USING (address)
    WHERE contains(address, '@') AND NOT ends_with(address, '.invalid')
),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION SELECT customer_id, there FROM reach JOIN links ON here = reached
),
grouped AS (SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by order frequency and average order value."""
    return segment_buyers(open_folder(spark, data_dir).orders())
