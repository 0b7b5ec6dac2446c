"""Cleanse orders, customers and products and add derived columns. Other columns pass through unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import fields
from orderlake.functions.text import strip

CUSTOMER_TEXT_COLUMNS = ("first_name", "last_name", "email")


def cleanse_orders(orders: DataFrame) -> DataFrame:
    """Add `total_amount` and the year, month and day of the order date."""
    return orders.withColumns(
        {"total_amount": fields.order_amount(), **fields.order_date_parts()}
    )


def trim_customer_text(customers: DataFrame) -> DataFrame:
    """Trim whitespace from names and email, without normalising case or Unicode."""
    return customers.withColumns(
        {name: strip(F.col(name)) for name in CUSTOMER_TEXT_COLUMNS}
    )


def cleanse_customers(
    customers: DataFrame, adult_age: int = fields.ADULT_AGE, trim: bool = True
) -> DataFrame:
    """Optionally trim the text columns, then add `full_name`, `signup_year` and `is_adult`."""
    return (trim_customer_text(customers) if trim else customers).withColumns(
        {
            "full_name": fields.full_name(),
            "signup_year": F.year("signup_date"),
            "is_adult": fields.is_adult(adult_age),
        }
    )


def cleanse_products(
    products: DataFrame, premium_price: float = fields.PREMIUM_PRICE
) -> DataFrame:
    """Add `is_premium`, which is false when the price is null."""
    return products.withColumn("is_premium", fields.is_premium(premium_price))
