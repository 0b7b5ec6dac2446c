"""Check the error bounds of approximate aggregations and the clustering quality of customer segments."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.model.segments import segment_buyers
from orderlake.queries import customers, estimates
from orderlake.queries.folder import TABLES_SQL, WHITE_SPACE_SQL
from orderlake.reports.estimates import profile_columns
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.shops import make_df


def _is_within_tolerance(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.03 * expected)


def test_approx_buyer_counts(spark, shop):
    sql = f"""{TABLES_SQL}
        SELECT ['category_month', 'category', 'month', 'all'][grouping(category, month_start) + 1],
               category, month_start, count(order_id), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM product_sales)
        GROUP BY CUBE (category, month_start)"""
    exact_counts = {row[:4]: row[4] for row in collect_rows(run_sql(shop, sql))}
    actual = collect_rows(estimates.approx_buyer_counts(spark, shop))
    assert_same_rows([row[:4] for row in actual], list(exact_counts))
    assert all(_is_within_tolerance(row[4], exact_counts[row[:4]]) for row in actual)


def test_approx_amount_quantiles(spark, shop):
    sql = f"{TABLES_SQL} SELECT category, list(total_amount) FROM product_sales WHERE total_amount NOT NULL GROUP BY 1"
    amounts = {
        category: np.sort(values)
        for category, values in collect_rows(run_sql(shop, sql))
    }
    actual = collect_rows(estimates.approx_amount_quantiles(spark, shop))
    expected = [
        (name, n, len(values))
        for name, values in amounts.items()
        for n in (25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for category, percentile, count, amount in actual:
        ranks = np.flatnonzero(amounts[category] == amount) + 1
        assert np.abs(ranks - count * percentile / 100).min() <= 1 + 0.001 * count


def test_heavy_hitter_counts_are_exact(spark, shop):
    sql = """
        SELECT dataset, key_id, count(*) AS uses, (SELECT count(*) FROM shop_orders) AS total
        FROM (SELECT unnest(['customers', 'products']) AS dataset, unnest([customer_id, product_id]) AS key_id
              FROM shop_orders)
        WHERE key_id IS NOT NULL GROUP BY 1, 2"""
    expected = [
        row for row in collect_rows(run_sql(shop, sql)) if row[2] * 200 >= row[3]
    ]
    assert_same_rows(estimates.approx_heavy_keys(spark, shop), expected)


def test_approx_column_profile(spark, shop):
    actual = collect_rows(estimates.approx_column_profile(spark, shop))
    assert len({row[:2] for row in actual}) == 16
    for table, column, *counts, estimate in actual:
        source = {"shop_orders": "sales", "shop_products": "catalogue"}.get(
            table, table
        )
        sql = f"""{TABLES_SQL}
            SELECT count(*), count(*) - count({column}),
                   count(*) FILTER (trim({column}::VARCHAR, {WHITE_SPACE_SQL}) = ''), count(DISTINCT {column})
            FROM {source}"""
        [(*exact_counts, distinct_count)] = collect_rows(run_sql(shop, sql))
        assert counts == exact_counts
        assert _is_within_tolerance(estimate, distinct_count)


def test_distinct_estimate_for_high_cardinality_column(spark):
    [row] = profile_columns(
        {"numbers": spark.range(3_000_000).select(F.col("id") % 1_000_000).toDF("n")}
    ).collect()
    assert _is_within_tolerance(row.distinct_estimate, 1_000_000)


def _compute_squared_distances(points, centroids):
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def _find_min_kmeans_cost(points, num_clusters=5, num_runs=40):
    """Return the lowest cost over multiple runs of Lloyd's algorithm with k-means++ initialization."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < num_clusters:
            sq_distances = _compute_squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(60):
            assignments = _compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
            )
        costs.append(_compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["tiny_shop", "sample_shop", "awkward_shop"])
def test_segmentation_quality_is_close_to_reference_kmeans(spark, request, folder):
    shop = request.getfixturevalue(folder)
    result = customers.customer_segments(spark, shop)
    sql = f"""{TABLES_SQL} SELECT customer_id, count(*), avg(total_amount) FROM sales
        WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0 GROUP BY 1"""
    assert_same_rows(result.drop("segment"), run_sql(shop, sql))

    rows = result.toPandas()
    log_features = np.log(rows[["order_rows", "mean_amount"]].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(rows.segment) == set(range(5))
    distances = _compute_squared_distances(
        points, np.array([points[rows.segment == n].mean(axis=0) for n in range(5)])
    )
    assigned_distances = distances[np.arange(len(rows)), rows.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 1.1 * _find_min_kmeans_cost(points)


@pytest.mark.parametrize(
    ("prices", "segments"),
    [
        ([], 0),
        ([5.0] * 4, 1),
        ([1.0, 2.0, 2.0, 3.0], 3),
        ([1.0, 1.000001, 1.000002, 1.000003] + [900.0] * 50, 5),
    ],
)
def test_segmentation_with_few_distinct_buyers(spark, prices, segments):
    orders = make_df(
        spark,
        [(n, n, 1, 1, price, date(2024, 1, 1)) for n, price in enumerate(prices)],
        schemas.ORDERS,
    )
    rows = segment_buyers(orders).collect()
    assert len(rows) == len(prices)
    assert (
        len({row.segment for row in rows})
        == len({(row.mean_amount, row.segment) for row in rows})
        == segments
    )
