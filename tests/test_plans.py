"""Test the physical plan properties that keep jobs fast on large data."""

import os
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlake.operators import skew
from orderlake.operators.joins import join_dimensions
from orderlake.operators.sizes import is_auto_broadcastable, ensure_min_parallelism
from orderlake.operators.skew import SALT
from orderlake.plans import loads
from orderlake.plans.merges import orders_table
from orderlake.queries import (
    changes,
    classifier,
    customers,
    estimates,
    products,
    quality,
    revenue,
)
from orderlake.queries import loads as load_queries
from orderlake.queries.folder import open_folder
from orderlake.sources.landing import read_landed_lines
from orderlake.sources.order_json import parse_orders
from orderlake.sources.records import keep_rejected_text, get_rejected_rows
from orderlake.storage.partitions import build_partition_filter
from orderlake.storage.scratch import materialize, scratch_table
from orderlake.storage.tables import MONTH_COLUMNS, rebalance_if_needed
from tests.support.compare import get_executed_plan

REPORTS = [
    revenue.category_totals,
    revenue.daily_category_trend,
    revenue.category_monthly_growth,
    revenue.daily_revenue_anomalies,
    products.top_products_per_category,
    products.premium_revenue_share,
    products.list_price_gaps,
    products.large_order_rates,
    customers.customer_order_summary,
    customers.customer_demographics,
    customers.age_band_category_totals,
    customers.signup_cohort_totals,
    estimates.approx_amount_quantiles,
    quality.order_field_audit,
    quality.order_schema_drift,
    quality.customer_header_drift,
    quality.dimension_key_check,
    quality.orphan_order_keys,
    quality.repeated_order_ids,
    quality.category_spelling_variants,
    quality.orders_before_signup,
    changes.orders_as_of_catalogue,
    changes.customer_history_features,
    classifier.join_training_set,
    classifier.evaluate_auc,
]


@pytest.fixture
def heavy_key_scans(monkeypatch):
    """Return a list that records the arguments of each skewed-key detection scan."""
    calls, original_scan = [], skew._crowded_buckets
    monkeypatch.setattr(
        skew,
        "_crowded_buckets",
        lambda *args: calls.append(args) or original_scan(*args),
    )
    return calls


@pytest.mark.parametrize("query", REPORTS)
def test_large_data_avoids_broadcast_cartesian_single_partition_and_udfs(
    spark, tiny_shop, large_data_plans, query
):
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python",
        get_executed_plan(query(spark, tiny_shop)),
    )


def test_small_dimensions_are_broadcast_and_columns_are_pruned(spark, tiny_shop):
    plan = get_executed_plan(revenue.category_totals(spark, tiny_shop))
    assert "BroadcastHashJoin" in plan
    assert sorted(re.findall(r"ReadSchema: (\S+)", plan)) == [
        "struct<order_id:bigint,product_id:bigint,quantity:int,price:double>",
        "struct<product_id:bigint,category:string>",
    ]


@pytest.mark.parametrize(
    "query",
    [
        revenue.category_totals,
        products.large_order_rates,
        customers.signup_cohort_totals,
    ],
)
def test_orders_are_preaggregated_before_large_dimension_join(
    spark, tiny_shop, large_data_plans, query
):
    plan = get_executed_plan(query(spark, tiny_shop))
    assert SALT not in plan
    assert re.search(
        r"HashAggregate\(keys=\[(product|customer)_id[^\n]*partial_sum", plan
    )


def test_salting_preserves_column_pruning(spark, tiny_shop, large_data_plans):
    plan = re.sub(
        r",_tmp_metadata_row_index:bigint",
        "",
        get_executed_plan(revenue.average_age(spark, tiny_shop)),
    )
    assert "struct<customer_id:bigint,product_id:bigint>" in plan


def test_filters_are_pushed_down_through_salted_joins(
    spark, tiny_shop, large_data_plans
):
    plan = get_executed_plan(
        classifier.join_training_set(spark, tiny_shop).filter(
            "order_date >= DATE '2024-06-01'"
        )
    )
    assert SALT in plan
    assert "GreaterThanOrEqual(order_date,2024-06-01)" in plan


def test_dimension_with_underestimated_size_is_not_broadcast(spark, tiny_shop):
    orders_df = open_folder(spark, tiny_shop).orders()
    names_df = spark.range(2000).select(
        F.col("id").alias("product_id"), F.repeat(F.lit("ab"), 30_000).alias("name")
    )
    catalogue_df = materialize(names_df)
    assert is_auto_broadcastable(catalogue_df)
    assert "Broadcast" not in get_executed_plan(
        join_dimensions(orders_df, products=catalogue_df)
    )


def test_single_scan_finds_skewed_keys_for_both_dimensions(
    spark, tiny_shop, large_data_plans, heavy_key_scans
):
    classifier.join_training_set(spark, tiny_shop)
    assert len(heavy_key_scans) == 1


def test_training_scans_orders_for_skewed_keys_once(
    spark, tiny_shop, large_data_plans, heavy_key_scans
):
    classifier.job_training(spark, tiny_shop)
    [order_columns, category_columns] = [
        scanned_df.columns for scanned_df, *_ in heavy_key_scans
    ]
    assert "order_id" in order_columns and "category_index" in category_columns


@pytest.mark.parametrize(
    "query", [load_queries.job_orders_lines, quality.order_quality_gate]
)
def test_orders_are_split_in_one_pass_without_caching(
    spark, tiny_shop, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    query(spark, tiny_shop)
    assert not any("InMemoryRelation" in plan for plan in plans)
    full_scan_pattern = (
        rf"{os.path.basename(tiny_shop)}/.*ReadSchema: \S*(line_text|quantity)"
    )
    assert len(re.findall(full_scan_pattern, "\n".join(plans))) == 1


def test_filters_are_pushed_down_to_scan(spark, tiny_shop):
    assert "PushedFilters: [IsNotNull(order_date)]" in get_executed_plan(
        revenue.daily_category_trend(spark, tiny_shop)
    )


def test_top_products_applies_partial_group_limit_before_shuffle(spark, tiny_shop):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(products.top_products_per_category(spark, tiny_shop)),
    )


@pytest.mark.parametrize(
    "query",
    [load_queries.scan_json, quality.order_field_audit, quality.order_schema_drift],
)
def test_json_is_parsed_once(spark, tiny_shop, query):
    assert get_executed_plan(query(spark, tiny_shop)).count("from_json(") == 1


def test_selecting_rejected_rows_parses_json_once(spark, tiny_shop):
    lines_df = read_landed_lines(
        spark, open_folder(spark, tiny_shop).settings.raw_json_lines_path
    )
    assert (
        get_executed_plan(
            get_rejected_rows(keep_rejected_text(parse_orders(lines_df)))
        ).count("from_json(")
        == 1
    )


def test_xml_is_parsed_once(spark, tiny_shop):
    assert (
        get_executed_plan(changes.catalogue_reload_diff(spark, tiny_shop)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_repartitions_only_inputs_with_too_few_splits(spark, sample_shop):
    orders_df = open_folder(spark, sample_shop).orders()
    is_repartitioned = "Exchange" in get_executed_plan(
        ensure_min_parallelism(orders_df, "order_id")
    )
    assert is_repartitioned == (spark.sparkContext.defaultParallelism > 1)
    assert "Exchange" not in get_executed_plan(
        ensure_min_parallelism(materialize(orders_df.repartition(16)), "order_id")
    )


def test_large_load_does_not_shuffle(spark, tiny_shop, configured):
    settings = open_folder(spark, tiny_shop).settings
    with configured({"spark.sql.files.maxPartitionBytes": "1024"}):
        plan = get_executed_plan(
            loads.decode_orders(
                read_landed_lines(spark, settings.raw_json_lines_path), settings
            )
        )
    assert "Exchange" not in plan
    assert plan.count("from_json(") == 1


def test_rebalances_by_partition_column_only_for_writes_with_many_tasks(
    spark, sample_shop, configured
):
    orders_df = open_folder(spark, sample_shop).orders()
    assert "Exchange" not in get_executed_plan(
        rebalance_if_needed(orders_df, ["order_date"])
    )
    with configured({"spark.sql.files.maxPartitionBytes": "1024"}):
        assert "REBALANCE_PARTITIONS_BY_COL" in get_executed_plan(
            rebalance_if_needed(orders_df, ["order_date"])
        )


def test_partition_filter_prunes_partitions(spark, tiny_shop, settings):
    table = orders_table(settings)
    table.replace(open_folder(spark, tiny_shop).orders())
    month_df = table.read(spark).filter(
        build_partition_filter(MONTH_COLUMNS, ["order_year=2024/order_month=3"])
    )
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[[^\]]", get_executed_plan(month_df)
    )
    assert month_df.select(
        F.date_format("order_date", "yyyy-MM")
    ).distinct().collect() == [("2024-03",)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_table_is_deleted_on_context_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    with scratch_table(spark.range(5)) as df:
        assert df.count() == 5
    assert set(os.listdir(checkpoint_dir)) == entries_before
