"""Customer demographics and purchasing reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import fields
from orderlake.functions.measures import (
    WEIGHT,
    order_total_aggs,
    order_rollup_aggs,
    weighted_count,
    weighted_order_total_aggs,
    weighted_sum,
)
from orderlake.operators.joins import count_duplicates, join_totals
from orderlake.reports.dashboard import with_age_and_category


def average_customer_age(customers: DataFrame) -> DataFrame:
    """Return the average age, counting each customer row once whether or not it has orders."""
    return customers.agg(
        F.count("*").alias("customer_count"),
        F.count("age").alias("aged_count"),
        F.avg("age").alias("average_age"),
    )


def summarize_customer_orders(
    orders: DataFrame,
    customers: DataFrame,
    threshold: float = fields.LARGE_ORDER_THRESHOLD,
) -> DataFrame:
    """Return lifetime order metrics for every customer ID in either table.

    Customer IDs are unioned in with null order columns, so a single aggregation replaces an outer join.
    """
    known_customers = customers.select("customer_id", F.lit(True).alias("is_known"))
    return (
        orders.unionByName(known_customers, allowMissingColumns=True)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            (F.count("is_known") > 0).alias("is_known"),
            *order_total_aggs(),
            F.count_if(fields.is_large_order(threshold)).alias("large_rows"),
            F.count_distinct("product_id").alias("product_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def summarize_demographics(
    customers: DataFrame, orders: DataFrame, adult_age: int = fields.ADULT_AGE
) -> DataFrame:
    """Return customer row counts, buyer counts and age statistics by signup year and adult flag.

    The exact median is computed from an age histogram to avoid collecting each group's rows.
    """
    buyers = orders.select("customer_id").distinct().withColumn("is_buyer", F.lit(True))
    demographics = customers.select(
        "customer_id", "age", F.year("signup_date").alias("signup_year")
    )
    histogram = (
        count_duplicates(demographics, WEIGHT)
        .join(buyers, "customer_id", "left")
        .groupBy("signup_year", "age")
        .agg(
            weighted_count(F.col("is_buyer")).alias("buyers"),
            F.sum(WEIGHT).alias(WEIGHT),
        )
    )
    return histogram.groupBy(
        "signup_year", fields.is_adult(adult_age).alias("is_adult")
    ).agg(
        F.sum(WEIGHT).alias("customer_count"),
        F.sum("buyers").alias("buyer_count"),
        F.try_divide(
            weighted_sum("age"), weighted_count(F.col("age").isNotNull())
        ).alias("average_age"),
        F.percentile("age", 0.5, F.col(WEIGHT)).alias("median_age"),
    )


def age_band_totals(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    adult_age: int = fields.ADULT_AGE,
) -> DataFrame:
    """Return order totals and distinct buyer counts by 10-year age band, adult flag and category."""
    age_band = (F.floor(F.col("age") / 10) * 10).try_cast("int")
    return (
        with_age_and_category(orders, customers, products)
        .groupBy(
            age_band.alias("age_band"),
            fields.is_adult(adult_age).alias("is_adult"),
            "category",
        )
        .agg(
            *weighted_order_total_aggs(),
            F.count_distinct("customer_id").alias("buyer_count"),
        )
    )


def cohort_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return monthly totals per signup-year cohort, with the share of the cohort that ordered.

    Orders are pre-aggregated to one row per buyer and month before the join. This removes hot keys
    and lets a plain count give the number of distinct buyers.
    """
    customer_cohorts = customers.select(
        "customer_id", F.year("signup_date").alias("signup_year")
    )
    cohort_sizes = customer_cohorts.groupBy("signup_year").agg(
        F.count_distinct("customer_id").alias("cohort_size")
    )
    monthly_buyer_totals = (
        orders.filter(F.col("order_date").isNotNull())
        .withColumns(fields.order_date_parts())
        .groupBy("customer_id", "order_year", "order_month")
        .agg(*order_total_aggs())
    )
    return (
        join_totals(
            monthly_buyer_totals,
            customer_cohorts,
            "customer_id",
            ["order_count", "total_revenue"],
        )
        .groupBy("signup_year", "order_year", "order_month")
        .agg(*order_rollup_aggs(), F.count("customer_id").alias("buyer_count"))
        .join(cohort_sizes, "signup_year", "left")
        .withColumn("active_share", F.try_divide("buyer_count", "cohort_size"))
    )
