"""Single-step column derivations and joins on the processed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import fields
from orderlake.model.examples import label
from orderlake.operators.cleanse import CUSTOMER_TEXT_COLUMNS, trim_customer_text
from orderlake.operators.joins import join_dimensions
from orderlake.queries.folder import (
    ORDER_COLUMNS_SQL,
    TABLES_SQL,
    WHITE_SPACE_SQL,
    open_folder,
)


def order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount of each order."""
    amount = fields.order_amount().alias("total_amount")
    return (
        open_folder(spark, data_dir)
        .orders()
        .select("order_id", "quantity", "price", amount)
    )


ORDER_TOTAL_SQL = (
    f"{TABLES_SQL} SELECT order_id, quantity, price, total_amount FROM sales"
)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each order date."""
    orders = open_folder(spark, data_dir).orders()
    return orders.select("order_id", "order_date").withColumns(
        fields.order_date_parts()
    )


DATE_PARTS_SQL = """
SELECT order_id, order_date, year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month, day(order_date)::INT AS order_day
FROM shop_orders"""


def label_large_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the classifier's binary large-order label for each order."""
    amount = fields.order_amount().alias("total_amount")
    return (
        open_folder(spark, data_dir)
        .orders()
        .select("order_id", amount, label().alias("label"))
    )


LABEL_LARGE_ORDER_SQL = f"""{TABLES_SQL}
SELECT order_id, total_amount, if(total_amount >= 50, 1, 0) AS label FROM sales"""


def trim_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from customer names and emails."""
    customers = trim_customer_text(open_folder(spark, data_dir).customers())
    return customers.select("customer_id", *CUSTOMER_TEXT_COLUMNS)


TRIM_TEXT_FIELDS_SQL = f"""
SELECT customer_id, trim(COLUMNS('first_name|last_name|email'), {WHITE_SPACE_SQL}) FROM shop_customers"""


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's first and last name without trimming them."""
    customers = open_folder(spark, data_dir).customers()
    return customers.select("customer_id", fields.full_name().alias("full_name"))


FULL_NAME_SQL = """
SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name FROM shop_customers"""


def flag_adult(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag adult customers; the flag is false when age is null."""
    customers = open_folder(spark, data_dir).customers()
    return customers.select("customer_id", "age", fields.is_adult().alias("is_adult"))


FLAG_ADULT_SQL = (
    "SELECT customer_id, age, (age >= 18) IS TRUE AS is_adult FROM shop_customers"
)


def flag_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag premium products."""
    products = open_folder(spark, data_dir).products()
    return products.select(
        "product_id", "price", fields.is_premium().alias("is_premium")
    )


FLAG_PREMIUM_SQL = f"""{TABLES_SQL}
SELECT product_id, price, (price >= 10) IS TRUE AS is_premium FROM catalogue"""


def fill_unknown_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null product categories with "Unknown", matching the classifier's input."""
    products = open_folder(spark, data_dir).products()
    return products.select("product_id", fields.category_or_unknown().alias("category"))


FILL_UNKNOWN_CATEGORY_SQL = """
SELECT product_id, coalesce(category, 'Unknown') AS category FROM shop_products"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product columns used in report joins; column pruning skips the long product names."""
    return open_folder(spark, data_dir).products().select("product_id", "category")


PROJECT_COLUMNS_SQL = "SELECT product_id, category FROM shop_products"


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with the product category."""
    orders = open_folder(spark, data_dir).orders()
    return join_dimensions(orders, products=project_columns(spark, data_dir))


JOIN_PRODUCTS_SQL = (
    f"{TABLES_SQL} SELECT {ORDER_COLUMNS_SQL}, category FROM product_sales"
)


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with the customer's age and signup year."""
    lake = open_folder(spark, data_dir)
    customers = lake.customers().select(
        "customer_id", "age", F.year("signup_date").alias("signup_year")
    )
    return join_dimensions(lake.orders(), customers=customers)


JOIN_CUSTOMERS_SQL = f"""{TABLES_SQL}
SELECT {ORDER_COLUMNS_SQL}, age, year(signup_date)::INT AS signup_year
FROM sales LEFT JOIN shop_customers USING (customer_id)"""
