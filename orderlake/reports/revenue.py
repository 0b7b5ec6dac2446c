"""Revenue time series. Windows run over daily or monthly totals, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.fields import order_date_parts
from orderlake.functions.measures import revenue_ratio, sum_or_zero, order_rollup_aggs
from orderlake.reports.dashboard import category_totals, daily_totals

# Deviations below this fraction of the baseline are floating-point noise, not a change in revenue.
_EPSILON = 1e-12


def calendar_rollup(orders: DataFrame) -> DataFrame:
    """Roll up totals by `grain`: day, month, year and overall. Null dates form a group at each date grain."""
    date_parts = order_date_parts()
    daily = daily_totals(orders).withColumns(date_parts)
    grain = (
        F.when(F.grouping("order_day") == 0, "day")
        .when(F.grouping("order_month") == 0, "month")
        .otherwise("year")
    )
    grouping_sets = [list(date_parts)[:depth] for depth in (3, 2, 1)]
    period_totals = daily.groupingSets(grouping_sets, *date_parts).agg(
        grain.alias("grain"), *order_rollup_aggs()
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when there are no orders.
    grand_total = daily.agg(F.lit("all").alias("grain"), *order_rollup_aggs())
    return period_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *date_parts, "order_count", "total_revenue"
    )


def category_trend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return daily totals per category, with rolling seven-calendar-day and cumulative revenue."""
    date_window = Window.partitionBy("category").orderBy(F.unix_date("order_date"))
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    return category_totals(dated_orders, products, by=["order_date"]).withColumns(
        {
            "revenue_7d": F.sum("total_revenue").over(date_window.rangeBetween(-6, 0)),
            "revenue_to_date": F.sum("total_revenue").over(date_window),
        }
    )


def monthly_growth(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly totals per category, with month-over-month and year-over-year revenue ratios."""
    month_window = Window.partitionBy("category").orderBy(
        F.col("order_year") * 12 + F.col("order_month")
    )

    def growth_ratio(lag_months: int) -> Column:
        prior_revenue = F.sum("total_revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return revenue_ratio(F.col("total_revenue"), prior_revenue)

    dated_orders = orders.filter(F.col("order_date").isNotNull()).withColumns(
        order_date_parts()
    )
    return category_totals(
        dated_orders, products, by=["order_year", "order_month"]
    ).withColumns({"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)})


def revenue_anomalies(
    orders: DataFrame,
    baseline_days: int = 28,
    min_trading_days: int = 14,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag daily revenue outliers using the mean and standard deviation of the preceding `baseline_days`.

    Days without orders count as zero and can be flagged too. A day is reported if at least
    `min_trading_days` of its baseline had orders and there are orders on that day or within the next
    `baseline_days`. Each trading day is exploded to its surrounding dates, so outlier dates do not
    generate decades of empty calendar rows.
    """
    lag = F.col("lag")
    revenue = F.coalesce("total_revenue", F.lit(0.0))
    baseline_revenue = F.when(lag > 0, revenue)
    daily_stats = (
        daily_totals(orders.filter(F.col("order_date").isNotNull()))
        .withColumn(
            "lag", F.explode(F.sequence(F.lit(-baseline_days), F.lit(baseline_days)))
        )
        .groupBy(F.date_add("order_date", lag).alias("order_date"))
        .agg(
            sum_or_zero(F.when(lag == 0, revenue)).alias("total_revenue"),
            F.count(baseline_revenue).alias("trading_days"),
            F.coalesce(F.avg(baseline_revenue), F.lit(0.0)).alias("trading_mean"),
            F.coalesce(F.var_pop(baseline_revenue), F.lit(0.0)).alias(
                "trading_variance"
            ),
            F.bool_or(lag <= 0).alias("trading_goes_on"),
        )
        .filter((F.col("trading_days") >= min_trading_days) & F.col("trading_goes_on"))
    )
    # Combine trading days with the zeros of non-trading days: within-group plus between-group variance.
    trading_share = F.col("trading_days") / baseline_days
    trading_mean = F.col("trading_mean")
    variance = trading_share * (
        F.col("trading_variance") + (1 - trading_share) * trading_mean**2
    )
    mean = trading_share * trading_mean
    stddev = F.sqrt(variance * baseline_days / (baseline_days - 1))
    max_deviation = z_threshold * stddev + _EPSILON * F.abs(mean)
    return daily_stats.select(
        "order_date",
        "total_revenue",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        (F.abs(F.col("total_revenue") - mean) > max_deviation).alias("is_anomaly"),
    )
