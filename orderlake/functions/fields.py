"""Business rules as expressions over the standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADULT_AGE = 18
PREMIUM_PRICE = 10.0
LARGE_ORDER_THRESHOLD = 50.0
UNKNOWN_CATEGORY = "Unknown"


def is_at_least(value: Column, threshold: float | Column) -> Column:
    """Check whether `value` is at least `threshold`, returning false for null input."""
    return F.coalesce(value >= threshold, F.lit(False))


def order_amount() -> Column:
    """Return quantity times the price paid, without rounding; null if either is null."""
    return F.col("quantity") * F.col("price")


def is_large_order(threshold: float | Column = LARGE_ORDER_THRESHOLD) -> Column:
    return is_at_least(order_amount(), threshold)


def is_adult(adult_age: int = ADULT_AGE) -> Column:
    return is_at_least(F.col("age"), adult_age)


def is_premium(premium_price: float = PREMIUM_PRICE) -> Column:
    """Check whether a product's catalogue price is at least `premium_price`."""
    return is_at_least(F.col("price"), premium_price)


def full_name() -> Column:
    """Join the first and last names with a space, skipping nulls; an empty string if both are null."""
    return F.concat_ws(" ", "first_name", "last_name")


def category_or_unknown() -> Column:
    """Return the category, replacing null with a placeholder. An empty string remains a separate category."""
    return F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY))


def order_date_parts() -> dict[str, Column]:
    return {
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "order_day": F.dayofmonth("order_date"),
    }


def any_null(*column_names: str) -> Column:
    """Check whether any of the given columns is null."""
    return F.greatest(F.lit(False), *[F.col(name).isNull() for name in column_names])


def hour_start(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour, regardless of the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
