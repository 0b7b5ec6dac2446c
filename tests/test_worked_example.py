"""End-to-end tests of five orders, from raw files to hand-calculated metrics. The customer data is synthetic."""

import json
from datetime import date

import pytest

from orderlake.model.examples import label, build_weighted_examples
from orderlake.model.features import fit_preprocessor
from orderlake.model.spec import DEFAULT_SPEC
from orderlake.plans import loads
from orderlake.queries import customers, revenue
from orderlake.settings import Settings
from orderlake.sources.tables import Lake
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_parsers import ORDER_FIELDS
from tests.support.shops import write_raw_files

# Ages by customer id, categories and prices by product id, and each order's customer, product and quantity.
CUSTOMER_AGES = {101: 35, 102: 28, 103: 42, 104: 31, 105: 29}
PRODUCTS = {
    1001: ("Tools", 19.99),
    1002: ("Gadgets", 5.49),
    1003: ("Accessories", 9.99),
}
ORDERS = [
    (101, 1001, 2),
    (102, 1002, 1),
    (103, 1003, 4),
    (104, 1001, 3),
    (101, 1002, 5),
]
ORDER_DATES = [date(2023, 11, day) for day in range(15, 20)]
AMOUNTS = [39.98, 5.49, 39.96, 59.97, 27.45]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    settings = Settings.under(str(tmp_path_factory.mktemp("example")))
    order_records = [
        json.dumps(
            dict(
                zip(
                    ORDER_FIELDS,
                    (order_id, *order, PRODUCTS[order[1]][1], str(order_date)),
                )
            )
        )
        for order_id, (order, order_date) in enumerate(zip(ORDERS, ORDER_DATES), 1)
    ]
    customer_records = [
        f"{customer_id},2023-06-01,{age}" for customer_id, age in CUSTOMER_AGES.items()
    ]
    product_records = [
        f"<product><product_id>{product_id}</product_id><category>{category}</category><price>{price}</price></product>"
        for product_id, (category, price) in PRODUCTS.items()
    ]
    write_raw_files(
        settings.raw_json_path, {"a.json": "[\n" + ",\n".join(order_records) + "\n]"}
    )
    write_raw_files(
        settings.raw_csv_path,
        {"a.csv": "\n".join(["customer_id,signup_date,age", *customer_records])},
    )
    write_raw_files(
        settings.raw_xml_path,
        {"unclosed.xml": "\n".join(["<products>", *product_records])},
    )
    for load in (loads.load_orders, loads.load_customers, loads.load_products):
        load(spark, settings)
    return Lake(spark, settings)


def test_derived_columns(spark, lake):
    orders_df = spark.read.parquet(lake.settings.processing_orders_path)
    assert_same_rows(
        orders_df.select("order_id", "total_amount", label()),
        zip(range(1, 6), AMOUNTS, [0, 0, 0, 1, 0]),
    )
    customers_df = spark.read.parquet(lake.settings.processing_customers_path)
    assert (
        collect_rows(customers_df.select("signup_year", "is_adult"))
        == [(2023, True)] * 5
    )
    products_df = spark.read.parquet(lake.settings.processing_products_path)
    assert collect_rows(products_df.filter("is_premium").select("product_id")) == [
        (1001,)
    ]


def test_dashboard(spark, lake):
    category_totals = [
        ("Accessories", 1, 39.96),
        ("Gadgets", 2, 32.94),
        ("Tools", 2, 99.95),
    ]
    expected = [
        *[
            ("daily", n, day, None, 1, amount, None)
            for n, (day, amount) in enumerate(zip(ORDER_DATES, AMOUNTS), 1)
        ],
        *[
            ("category", n, None, *metrics, None)
            for n, metrics in enumerate(category_totals, 1)
        ],
        ("age", 1, None, None, None, None, 34.2),
    ]
    assert_same_rows(revenue.job_metrics(spark, lake.settings.lake_root), expected)
    sorted_rows = revenue.sort_report_rows(spark, lake.settings.lake_root).collect()
    assert [row.category for row in sorted_rows] == [
        name for name, *_ in category_totals
    ]


def test_average_customer_age_includes_customers_without_orders(spark, lake):
    assert collect_rows(
        customers.average_customer_age(spark, lake.settings.lake_root)
    ) == [(5, 5, 33.0)]


def test_category_index_breaks_frequency_ties_alphabetically(lake):
    examples_df = build_weighted_examples(*lake.tables(), DEFAULT_SPEC.input_columns)
    indexed_df = (
        fit_preprocessor(examples_df)
        .transform(examples_df)
        .select("category", "category_index")
        .distinct()
    )
    assert_same_rows(
        indexed_df, [("Gadgets", 0.0), ("Tools", 1.0), ("Accessories", 2.0)]
    )
