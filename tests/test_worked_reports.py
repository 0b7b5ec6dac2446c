"""Report tests with hand-calculated expected rows, covering ties, date gaps, null groups and reverted values."""

from datetime import date, datetime, timedelta

import pytest

from orderlake.queries import changes, customers, products, revenue
from tests.support.compare import assert_same_rows
from tests.support.shops import write_dataset

PRODUCTS = [
    (1, "Saw", "Tools", 10.0),
    (2, "Nail", "Tools", 9.99),
    (3, "Kite", "Toys", None),
]


def date_from_day_of_year(day, year=2024):
    return date(year, 1, 1) + timedelta(days=day - 1)


def make_order(
    product_id,
    price,
    order_date=date_from_day_of_year(1),
    order_id=1,
    customer_id=1,
    quantity=1,
):
    return order_id, customer_id, product_id, quantity, price, order_date


@pytest.fixture
def report(spark, tmp_path):
    def run(query, orders=(), **tables):
        return query(
            spark,
            write_dataset(
                tmp_path, {"shop_orders": orders, "shop_products": PRODUCTS} | tables
            ),
        )

    return run


def test_revenue_gap_and_spike_are_compared_with_four_week_baseline(report):
    # Fourteen days at 10 and fourteen at 0 have a mean of 5, and every day deviates from it by 5.
    orders = [
        make_order(1, 10.0, date_from_day_of_year(day)) for day in range(1, 15)
    ] + [make_order(1, 21.0, date_from_day_of_year(16)), make_order(1, 9.0, None)]
    stddev = (28 * 25 / 27) ** 0.5
    expected = [
        (date_from_day_of_year(15), 0.0, 5.0, stddev, False),
        (date_from_day_of_year(16), 21.0, 5.0, stddev, True),
    ]
    assert_same_rows(report(revenue.daily_revenue_anomalies, orders), expected)


def test_price_gaps_are_computed_per_distinct_list_price(report):
    product_rows = [
        *PRODUCTS,
        (1, "Saw", "Tools", 10.0),
        (1, "Saw", "Tools", 12.0),
        (None, "Lost", "Tools", 1.0),
    ]
    orders = [
        make_order(1, 8.0, quantity=2),
        make_order(1, 10.0, order_id=None),
        make_order(1, 11.0),
        make_order(1, None),
        make_order(3, 1.0),
    ]
    expected = [
        (1, 10.0, 1, 1, 1, 37.0, 40.0),
        (1, 12.0, 3, 0, 0, 37.0, 48.0),
        (2, 9.99, 0, 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(
        report(products.list_price_gaps, orders, shop_products=product_rows), expected
    )


@pytest.mark.parametrize("merge_ranges", ["true", "false"])
def test_reverted_price_creates_new_version_but_unchanged_price_does_not(
    report, configured, merge_ranges
):
    timestamps = [datetime(2025, 1, 1, 9, 0, n) for n in range(7)]
    price_updates = [
        (0, 10.0),
        (1, 10.0),
        (2, 7.0),
        (2, 9.0),
        (3, 10.0),
        (4, None),
        (5, None),
        (6, None),
    ]
    feed = [
        (n, timestamps[second], 1, f"Name {n}", "Tools", price)
        for n, (second, price) in enumerate(price_updates)
    ]
    feed += [
        (8, timestamps[0], None, "Lost", "Toys", 1.0),
        (9, timestamps[0], 2, "Nail", None, None),
    ]
    expected = [
        (1, 1, "Tools", 10.0, True, timestamps[0], timestamps[2]),
        (1, 2, "Tools", 9.0, False, timestamps[2], timestamps[3]),
        (1, 3, "Tools", 10.0, True, timestamps[3], timestamps[4]),
        (1, 4, "Tools", None, False, timestamps[4], None),
        (2, 1, None, None, False, timestamps[0], None),
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": merge_ranges}):
        assert_same_rows(
            report(changes.product_price_history, product_feed=feed), expected
        )


def test_customer_history_features_use_only_prior_days(report):
    orders = [
        make_order(1, 25.0, date_from_day_of_year(1), order_id=1, quantity=2),
        make_order(1, None, date_from_day_of_year(1), order_id=None),
        make_order(1, 5.0, date_from_day_of_year(4), order_id=3),
        make_order(1, 5.0, date_from_day_of_year(4), order_id=3),
        make_order(1, 1.0, date_from_day_of_year(40), order_id=4),
        make_order(1, 99.0, None, order_id=5),
        make_order(1, 99.0, date_from_day_of_year(2), order_id=6, customer_id=None),
    ]
    expected = [
        (1, 1, date_from_day_of_year(1), 0, 0, 0.0, None),
        (None, 1, date_from_day_of_year(1), 0, 0, 0.0, None),
        *[(3, 1, date_from_day_of_year(4), 2, 1, 50.0, 3)] * 2,
        (4, 1, date_from_day_of_year(40), 4, 1, 60.0, 36),
        (5, 1, None, None, None, None, None),
        (6, None, date_from_day_of_year(2), None, None, None, None),
    ]
    assert_same_rows(report(changes.customer_history_features, orders), expected)


def test_trailing_window_spans_seven_days_not_seven_rows(report):
    orders = [
        make_order(1, 1.0, date_from_day_of_year(1)),
        make_order(2, 2.0, date_from_day_of_year(7)),
        make_order(1, 4.0, date_from_day_of_year(8), order_id=None),
    ]
    orders += [
        make_order(1, None, date_from_day_of_year(20)),
        make_order(9, 8.0, date_from_day_of_year(8)),
        make_order(1, 16.0, None),
    ]
    expected = [
        ("Tools", date_from_day_of_year(1), 1, 1.0, 1.0, 1.0),
        ("Tools", date_from_day_of_year(7), 1, 2.0, 3.0, 3.0),
        ("Tools", date_from_day_of_year(8), 0, 4.0, 6.0, 7.0),
        ("Tools", date_from_day_of_year(20), 1, None, None, 7.0),
        (None, date_from_day_of_year(8), 1, 8.0, 8.0, 8.0),
    ]
    assert_same_rows(report(revenue.daily_category_trend, orders), expected)


def test_monthly_growth_requires_revenue_in_previous_calendar_month(report):
    monthly_revenue = [
        (2023, 1, 10.0),
        (2023, 12, 20.0),
        (2024, 1, 30.0),
        (2024, 3, 0.004),
        (2024, 4, 5.0),
    ]
    orders = [
        make_order(None, price, date(year, month, 28))
        for year, month, price in monthly_revenue
    ] + [make_order(3, 7.0)]
    expected = [
        (None, 2023, 1, 1, 10.0, None, None),
        (None, 2023, 12, 1, 20.0, None, None),
        (None, 2024, 1, 1, 30.0, 1.5, 3.0),
        (None, 2024, 3, 1, 0.004, None, None),
        (None, 2024, 4, 1, 5.0, None, None),
        ("Toys", 2024, 1, 1, 7.0, None, None),
    ]
    assert_same_rows(report(revenue.category_monthly_growth, orders), expected)


def test_duplicate_customer_row_doubles_orders_but_counts_as_one_buyer(report):
    signups = [(1, 2020), (1, 2020), (2, 2020), (None, 2020), (3, None)]
    customer_rows = [
        (customer_id, None, None, None, year and date(year, 5, 5), None)
        for customer_id, year in signups
    ]
    orders = [
        make_order(1, 2.0, customer_id=customer_id) for customer_id in (1, 3, 9, None)
    ] + [make_order(1, 2.0, None, customer_id=2)]
    expected = [
        (2020, 2024, 1, 2, 4.0, 1, 2, 0.5),
        (None, 2024, 1, 3, 6.0, 2, None, None),
    ]
    assert_same_rows(
        report(customers.signup_cohort_totals, orders, shop_customers=customer_rows),
        expected,
    )


def test_revenue_ties_at_cent_precision_are_broken_by_lowest_product_id(report):
    unmatched_orders = [
        make_order(product_id, 5.0 + product_id / 10_000)
        for product_id in range(10, 22)
    ]
    orders = [
        *unmatched_orders,
        make_order(1, 1.0),
        make_order(2, 1.01),
        make_order(3, None),
        make_order(None, 99.0),
    ]
    expected = [
        (None, rank, 9 + rank, 1, 5.0 + (9 + rank) / 10_000) for rank in range(1, 11)
    ]
    expected += [("Tools", 1, 2, 1, 1.01), ("Tools", 2, 1, 1, 1.0)]
    assert_same_rows(report(products.top_products_per_category, orders), expected)


def test_premium_flag_uses_list_price_and_share_is_null_for_zero_net_revenue(report):
    orders = [
        make_order(1, 3.0),
        make_order(2, 9.0),
        make_order(3, 50.0),
        make_order(3, 50.0, quantity=-1),
        make_order(9, 20.0),
    ]
    expected = [("Tools", True, 1, 3.0, 0.25), ("Tools", False, 1, 9.0, 0.75)]
    expected += [("Toys", False, 2, 0.0, None), (None, False, 1, 20.0, 1.0)]
    assert_same_rows(report(products.premium_revenue_share, orders), expected)
