"""Check that joins on orders shuffle as few columns as possible."""

import re

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.joins import join_dimensions
from orderlake.operators.skew import SALT
from orderlake.queries.classifier import join_training_set
from tests.support.compare import assert_same_rows


def get_order_shuffle_columns(df, capsys):
    """Return the input columns of each shuffle that includes orders, excluding salt columns."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    shuffles = [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]
    return [
        {name for name in names if not name.startswith(SALT)}
        for names in shuffles
        if "order_id" in names
    ]


def test_order_shuffles_exclude_customer_text_and_derived_columns(
    spark, awkward_shop, large_data_plans, capsys
):
    order_columns = set(schemas.ORDERS.fieldNames())
    shuffles = get_order_shuffle_columns(join_training_set(spark, awkward_shop), capsys)
    assert shuffles == [
        order_columns,
        order_columns | {"product_name", "category", "list_price"},
    ]


def test_broadcast_dimension_is_joined_after_shuffle(spark, configured, capsys):
    row_id = F.col("id")
    orders = (
        spark.range(3000)
        .select(row_id, row_id % 7, row_id % 1100)
        .toDF(*schemas.KEY_COLUMNS)
    )
    customers = spark.range(6).select(row_id % 5, row_id).toDF("customer_id", "age")
    products = (
        spark.range(1200).select(row_id % 1000, row_id).toDF("product_id", "list_price")
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        joined = join_dimensions(orders, customers=customers, products=products)
        assert get_order_shuffle_columns(joined, capsys) == [set(orders.columns)]
        assert joined.columns == [*orders.columns, "age", "list_price"]
        expected = orders.join(customers, "customer_id", "left").join(
            products, "product_id", "left"
        )
        assert_same_rows(joined, expected.select(*joined.columns))
