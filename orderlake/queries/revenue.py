"""Dashboard and revenue time series queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.measures import order_rollup_aggs
from orderlake.plans.reporting import publish_dashboard
from orderlake.queries.folder import (
    TABLES_SQL,
    TOTALS_SQL,
    open_folder,
    reporting_settings,
)
from orderlake.reports import dashboard, revenue
from orderlake.sources.tables import read_report


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per date."""
    return dashboard.daily_totals(open_folder(spark, data_dir).orders())


DAILY_TOTALS_SQL = (
    f"{TABLES_SQL} SELECT order_date, {TOTALS_SQL} FROM sales GROUP BY ALL"
)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per product category."""
    lake = open_folder(spark, data_dir)
    return dashboard.category_totals(lake.orders(), lake.products())


CATEGORY_TOTALS_SQL = (
    f"{TABLES_SQL} SELECT category, {TOTALS_SQL} FROM product_sales GROUP BY ALL"
)


def sort_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category totals in dashboard sort order."""
    return dashboard.sort_report(category_totals(spark, data_dir), "category")


SORT_REPORT_ROWS_SQL = f"{CATEGORY_TOTALS_SQL} ORDER BY category NULLS FIRST"


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average buyer age, weighted by order count."""
    return dashboard.average_buyer_age(*open_folder(spark, data_dir).tables())


AVERAGE_AGE_SQL = f"{TABLES_SQL} SELECT avg(age) AS average_age FROM joined_sales"


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after joining orders to customers and products."""
    return dashboard.joined_row_count(*open_folder(spark, data_dir).tables())


RECORD_COUNT_SQL = f"{TABLES_SQL} SELECT count(*) AS record_count FROM joined_sales"


def job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard report, then read it back and flatten it."""
    settings = reporting_settings(spark, data_dir)
    publish_dashboard(spark, settings)
    return dashboard.flatten_dashboard(
        read_report(spark, settings.dashboard_path, schemas.DASHBOARD)
    )


JOB_METRICS_SQL = f"""{TABLES_SQL}
SELECT 'daily' AS section, (row_number() OVER (ORDER BY order_date NULLS FIRST))::INT AS entry_no,
       order_date, NULL::VARCHAR AS category, {TOTALS_SQL}, NULL::DOUBLE AS average_age
FROM joined_sales GROUP BY order_date
UNION ALL BY NAME
SELECT 'category' AS section, (row_number() OVER (ORDER BY category NULLS FIRST))::INT AS entry_no,
       category, {TOTALS_SQL}
FROM joined_sales GROUP BY category
UNION ALL BY NAME
SELECT 'age' AS section, 1 AS entry_no, avg(age) AS average_age FROM joined_sales"""


def sink_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the published report's daily and category sections, which must match."""
    entries = job_metrics(spark, data_dir).filter(F.col("section") != "age")
    return entries.groupBy("section").agg(
        F.count("*").alias("entries"), *order_rollup_aggs()
    )


SINK_DASHBOARD_JSON_SQL = f"""
SELECT section, count(*) AS entries, sum(order_count)::BIGINT AS order_count,
       sum(total_revenue) AS total_revenue
FROM ({JOB_METRICS_SQL}) WHERE section <> 'age' GROUP BY ALL"""


def calendar_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order totals by day, month and year, with a grand total."""
    return revenue.calendar_rollup(open_folder(spark, data_dir).orders())


CALENDAR_REVENUE_ROLLUP_SQL = f"""{TABLES_SQL},
dated AS (
    SELECT *, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           day(order_date)::INT AS order_day
    FROM sales
)
SELECT CASE grouping(order_year, order_month, order_day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       order_year, order_month, order_day, {TOTALS_SQL}
FROM dated GROUP BY ROLLUP (order_year, order_month, order_day)"""


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per category, with rolling 7-day and cumulative revenue."""
    lake = open_folder(spark, data_dir)
    return revenue.category_trend(lake.orders(), lake.products())


DAILY_CATEGORY_TREND_SQL = f"""{TABLES_SQL},
days AS (
    SELECT category, order_date, {TOTALS_SQL} FROM product_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(total_revenue) OVER (w RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(total_revenue) OVER w AS revenue_to_date
FROM days WINDOW w AS (PARTITION BY category ORDER BY order_date)"""


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with month-over-month and year-over-year ratios."""
    lake = open_folder(spark, data_dir)
    return revenue.monthly_growth(lake.orders(), lake.products())


CATEGORY_MONTHLY_GROWTH_SQL = f"""{TABLES_SQL},
months AS (
    SELECT category, date_trunc('month', order_date) AS first_day, {TOTALS_SQL}
    FROM product_sales WHERE order_date IS NOT NULL GROUP BY ALL
),
bases AS (SELECT * FROM months WHERE round(total_revenue, 2) <> 0)
SELECT m.category, year(m.first_day)::INT AS order_year, month(m.first_day)::INT AS order_month,
       m.order_count, m.total_revenue, m.total_revenue / a.total_revenue AS month_ratio,
       m.total_revenue / b.total_revenue AS year_ratio
FROM months m
LEFT JOIN bases a
    ON a.category IS NOT DISTINCT FROM m.category AND a.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN bases b
    ON b.category IS NOT DISTINCT FROM m.category AND b.first_day = m.first_day - INTERVAL 1 YEAR"""


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue with a baseline of the preceding four weeks and flag anomalies."""
    return revenue.revenue_anomalies(open_folder(spark, data_dir).orders())


DAILY_REVENUE_ANOMALIES_SQL = f"""{TABLES_SQL},
days AS (SELECT order_date, coalesce(sum(total_amount), 0) AS traded FROM sales GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(order_date) - 28, max(order_date), INTERVAL 1 DAY))::DATE
           AS order_date
    FROM days
)
SELECT order_date, coalesce(traded, 0) AS total_revenue,
       avg(total_revenue) OVER baseline AS baseline_mean,
       stddev_samp(total_revenue) OVER baseline AS baseline_stddev,
       abs(total_revenue - baseline_mean) > 3 * baseline_stddev AS is_anomaly
FROM calendar LEFT JOIN days USING (order_date)
WINDOW baseline AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
       ahead AS (ORDER BY order_date ROWS BETWEEN CURRENT ROW AND 28 FOLLOWING)
QUALIFY count(traded) OVER baseline >= 14 AND count(traded) OVER ahead > 0"""
