"""Check that task size stays bounded when writing and comparing versions of a growing orders table."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.queries.changes import ORDERS_TIME_TRAVEL_SQL, orders_time_travel
from orderlake.reports import history
from orderlake.reports.history import daily_changes
from orderlake.storage.tables import rebalance_if_needed
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_sql,
)
from tests.support.shops import make_df, write_rows, write_dataset

DAY = date(2024, 1, 5)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the rows-per-task target so small inputs use the query plan for large data."""
    monkeypatch.setattr(history, "_ROWS_PER_TASK", 50)


@pytest.mark.parametrize("millions", [20, 40])
def test_distinct_orders_are_repartitioned_before_aggregation(spark, millions):
    row_id = F.col("id")
    orders = spark.range(millions * 10**6).select(
        row_id, row_id % 7, row_id % 9, F.lit(1), row_id / 2, F.lit(DAY)
    )
    plan = get_executed_plan(daily_changes([orders.toDF(*schemas.ORDERS.fieldNames())]))
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(order_id.*, (\d+)\),", plan
    )
    assert int(num_partitions) >= millions / 2
    assert "Aggregate" not in plan.partition("Exchange hashpartitioning(order_id")[2]


def test_repartitioned_version_diff_matches_sql(spark, awkward_shop, small_tasks):
    changes_df = orders_time_travel(spark, awkward_shop)
    assert "REPARTITION_BY_NUM" in get_executed_plan(changes_df)
    assert_same_rows(changes_df, run_sql(awkward_shop, ORDERS_TIME_TRAVEL_SQL))


def test_version_diff_handles_heavily_duplicated_order(spark, small_tasks):
    hot_row = (1, 1, 1, 1, 2.0, DAY)
    null_row = (None,) * 6
    others = [(order_id, None, 1, 1, 1.0, DAY) for order_id in range(2, 202)]
    before = [hot_row] * 300 + others + [null_row]
    after = [hot_row] * 280 + others[1:] + [(2, None, 1, 3, 1.0, DAY)]
    assert_same_rows(
        daily_changes(
            [make_df(spark, rows, schemas.ORDERS) for rows in (before, after)]
        ),
        [
            (0, DAY, 500, 500, 800.0, 500, 0),
            (0, None, 1, 0, None, 1, 0),
            (1, DAY, 480, 480, 762.0, 1, 21),
            (1, None, 0, 0, None, 0, 1),
        ],
    )


def write_dataset_with_feed(data_dir, *corrections):
    """Write orders with duplicates, null keys and null dates, plus a feed of corrections spanning the cutoff."""
    march_orders = [(7, 1, 1, 2, 3.0, date(2024, 3, 5))] * 2 + [
        (None, None, 1, None, 1.0, date(2024, 3, 6))
    ]
    existing = [(1, 1, 1, 1, 1.0, DAY)] * 2 + [
        (2, 1, 1, 1, 2.0, DAY),
        (None,) * 6,
        *march_orders,
    ]
    feed = [
        (i, datetime(2025, 1, 2 + 20 * i), *row) for i, row in enumerate(corrections)
    ]
    return write_dataset(data_dir, {"shop_orders": existing, "order_feed": feed})


def test_version_diff_skips_unchanged_partitions(
    spark, tmp_path, large_data_plans, monkeypatch
):
    compared, original = [], history._per_distinct_row
    monkeypatch.setattr(
        history,
        "_per_distinct_row",
        lambda df, *args: compared.append(df) or original(df, *args),
    )
    shop = write_dataset_with_feed(
        tmp_path, (1, 1, 1, 1, 5.0, DAY), (2, 1, 1, 1, 2.0, date(2024, 2, 5))
    )
    assert_same_rows(
        orders_time_travel(spark, shop), run_sql(shop, ORDERS_TIME_TRAVEL_SQL)
    )
    assert_same_rows(compared[0].select("order_id").distinct(), [(1,), (2,)])


@pytest.mark.parametrize(
    "corrections", [[], [(7, 1, 1, 2, None, None), (None, 1, 1, 1, 1.0, DAY)]]
)
def test_unchanged_versions_and_emptied_partitions_match_sql(
    spark, tmp_path, large_data_plans, corrections
):
    shop = write_dataset_with_feed(tmp_path, *corrections)
    assert_same_rows(
        orders_time_travel(spark, shop), run_sql(shop, ORDERS_TIME_TRAVEL_SQL)
    )


def test_write_tasks_sort_at_most_one_full_input_split(spark, configured, tmp_path):
    num_files = 5
    for i in range(num_files):
        write_rows(
            tmp_path / f"{i}.parquet",
            [(n, 1, 1, 1, 1.0, DAY) for n in range(100)],
            schemas.ORDERS,
        )
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": str(
                (tmp_path / "0.parquet").stat().st_size + 1
            )
        }
    ):
        partition_sizes = (
            rebalance_if_needed(spark.read.parquet(str(tmp_path)), ["order_date"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert collect_rows(partition_sizes.select("count")) == [(100,)] * num_files
