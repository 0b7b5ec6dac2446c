"""Dashboard metrics: daily totals, category totals and average buyer age."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.measures import (
    WEIGHT,
    order_measures,
    order_total_aggs,
    sum_or_zero,
    order_rollup_aggs,
    weighted_count,
    weighted_order_total_aggs,
    weighted_sum,
)
from orderlake.operators.joins import join_dimensions_weighted, join_product_measures

_ENTRY_COLUMNS = {
    "order_date": "date",
    "category": "string",
    "order_count": "bigint",
    "total_revenue": "double",
    "average_age": "double",
}


def with_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return weighted orders enriched with `category`, which is null for unmatched products."""
    return join_dimensions_weighted(
        orders, products=products.select("product_id", "category")
    )


def with_age_and_category(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return weighted orders enriched with customer `age` and product `category`."""
    return join_dimensions_weighted(
        orders,
        customers=customers.select("customer_id", "age"),
        products=products.select("product_id", "category"),
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """Return order count and revenue per date for batch or streaming input. Null dates form their own group."""
    return orders.groupBy("order_date").agg(*order_total_aggs())


def category_totals(
    orders: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return order count and revenue per category and `by` columns. Unmatched products get a null category."""
    sales = join_product_measures(
        orders, products.select("product_id", "category"), order_measures(), by
    )
    return sales.groupBy("category", *by).agg(*order_rollup_aggs())


def sort_report(report: DataFrame, key: str) -> DataFrame:
    """Sort rows in dashboard order: ascending by `key`, nulls first."""
    return report.orderBy(F.asc_nulls_first(key))


def average_buyer_age(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the average age over joined order rows, so each buyer counts once per order."""
    mean = F.try_divide(weighted_sum("age"), weighted_count(F.col("age").isNotNull()))
    return with_age_and_category(orders, customers, products).agg(
        mean.alias("average_age")
    )


def joined_row_count(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the row count after joining orders to both dimensions."""
    joined = join_dimensions_weighted(
        orders,
        customers=customers.select("customer_id"),
        products=products.select("product_id"),
    )
    return joined.agg(sum_or_zero(WEIGHT).alias("record_count"))


def build_dashboard_document(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute all three metrics from the same joined rows and return one row with the `DASHBOARD` schema.

    Orders are scanned and joined once, then aggregated by date and category. The document size
    depends on the number of dates and categories, not the number of orders.
    """
    daily_category_totals = (
        with_age_and_category(orders, customers, products)
        .groupBy("order_date", "category")
        .agg(
            *weighted_order_total_aggs(),
            weighted_sum("age").alias("age_sum"),
            weighted_count(F.col("age").isNotNull()).alias("aged_rows"),
        )
    )
    entries = daily_category_totals.groupingSets(
        [["order_date"], ["category"]], "order_date", "category"
    ).agg(
        (F.grouping("category") == 1).alias("is_daily"),
        *order_rollup_aggs(),
        F.sum("age_sum").alias("age_sum"),
        F.sum("aged_rows").alias("aged_rows"),
    )
    is_daily = F.col("is_daily")

    def collect_sorted_entries(key: str, condition: Column) -> Column:
        entry = F.struct(key, "order_count", "total_revenue")
        return F.sort_array(F.collect_list(F.when(condition, entry)))

    age_sum, age_count = (
        F.sum(F.when(is_daily, F.col(name))) for name in ("age_sum", "aged_rows")
    )
    return entries.agg(
        collect_sorted_entries("order_date", is_daily).alias("daily_totals"),
        collect_sorted_entries("category", ~is_daily).alias("category_totals"),
        F.struct(F.try_divide(age_sum, age_count).alias("average_age")).alias(
            "age_statistics"
        ),
    )


def flatten_dashboard(document: DataFrame) -> DataFrame:
    """Flatten a dashboard document to one row per `section` and `entry_no` (1-based position in the section)."""

    def build_section(name: str, entries: Column, *source_columns: str) -> Column:
        return F.transform(
            entries,
            lambda entry, index: F.struct(
                F.lit(name).alias("section"),
                (index + 1).alias("entry_no"),
                *[
                    (entry[column] if column in source_columns else F.lit(None))
                    .cast(data_type)
                    .alias(column)
                    for column, data_type in _ENTRY_COLUMNS.items()
                ],
            ),
        )

    measure_columns = ("order_count", "total_revenue")
    sections = F.concat(
        build_section("daily", F.col("daily_totals"), "order_date", *measure_columns),
        build_section(
            "category", F.col("category_totals"), "category", *measure_columns
        ),
        build_section("age", F.array("age_statistics"), "average_age"),
    )
    return document.select(F.inline(sections))
