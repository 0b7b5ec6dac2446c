"""Test that operators optimized for large data match their naive equivalents."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators import membership
from orderlake.operators.components import connected_components
from orderlake.operators.joins import join_dimensions, join_dimensions_weighted
from orderlake.operators.key_ranges import within_key_ranges
from orderlake.operators.ordered import max_abs_cumulative_sum, roc_auc
from orderlake.operators.ranking import with_exclusive_prefix_sum
from orderlake.operators.skew import (
    SALT,
    find_skewed_keys,
    skew_aware_join,
    salt_skewed_keys,
)
from orderlake.operators.temporal import as_of_join
from orderlake.storage.scratch import materialize
from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows


def _make_skewed_facts(spark, num_rows=60_000):
    """Build a fact table where a third of the rows are duplicates with key 1 and a fifth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 1).when(row_id % 10 < 7, row_id % 5000)
    return spark.range(num_rows, numPartitions=24).select(
        key.alias("key"), (row_id % 3).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large_data_plans, how):
    facts_df = _make_skewed_facts(spark, 6000)
    dim_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (2, None), (-9, "d")], "key int, name string"
    )
    joined_df = skew_aware_join(facts_df, dim_df, ["key"], how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, facts_df.join(dim_df, "key", how))


def test_salting_splits_hot_keys_and_replicates_only_matching_dimension_rows(
    spark, sized
):
    facts_df, dim_df = salt_skewed_keys(
        sized(_make_skewed_facts(spark)), spark.range(5000).toDF("key"), ["key"]
    )
    [(max_group_size,)] = collect_rows(
        facts_df.groupBy("key", SALT).count().agg(F.max("count"))
    )
    assert max_group_size <= 60_000 / 8
    assert collect_rows(
        dim_df.groupBy("key").count().filter("count > 1").select("key")
    ) == [(1,)]


def test_salt_count_scales_with_shuffle_partitions(spark, configured):
    with configured({"spark.sql.shuffle.partitions": "6000"}):
        _, dim_df = salt_skewed_keys(
            _make_skewed_facts(spark), spark.range(1, 2).toDF("key"), ["key"]
        )
    assert dim_df.count() >= 4000


@pytest.mark.parametrize("groups", [[], ["name"]])
def test_exclusive_prefix_sum_matches_window_sum(spark, configured, sized, groups):
    rng = random.Random(6)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.choice([0, 1, 7]))
        for n in rng.sample(range(900), 900)
    ]
    df = spark.createDataFrame(rows, "name string, place long, amount long")
    window = (
        Window.partitionBy(F.lit(0), *groups)
        .orderBy(F.desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn(
        "before", F.coalesce(F.sum("amount").over(window), F.lit(0))
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_exclusive_prefix_sum(
            sized(df), "before", [F.desc("place")], F.col("amount"), groups
        )
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_finds_skewed_keys_regardless_of_row_order(spark, order):
    row_id = F.col("id")
    key_expr = (
        F.when(row_id < 1000, -(row_id % 2) - 1)
        .when(row_id < 1499, -3)
        .otherwise(row_id)
    )
    df = spark.range(100_000).orderBy(F.expr(order)).select(key_expr.alias("key"))
    expected = [("key", key, 500, 100_000) for key in (-1, -2)]
    assert_same_rows(find_skewed_keys(df, ["key"], 0.005), expected)


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize(
    ("limit", "blocks"), [("10MB", 1), ("1", 10**6), ("1", 1), ("-1", 10**6)]
)
def test_membership_matches_plain_joins_across_size_thresholds(
    spark, configured, monkeypatch, key_type, limit, blocks
):
    monkeypatch.setattr(membership, "_MAX_BLOCKS", blocks)
    df = _make_skewed_facts(spark, 6000).withColumn("key", F.col("key").cast(key_type))
    keys_df = spark.createDataFrame(
        [(n,) for n in [None, 1, 1, -7, *range(2, 5000, 9)]], "key int"
    )
    members_df = materialize(
        keys_df.select(F.col("key").cast("int" if key_type == "bigint" else key_type))
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_same_rows(
            membership.anti_join(df, members_df, "key"),
            df.join(members_df, "key", "left_anti"),
        )
        candidates_df = membership.filter_possible_matches(df, members_df, "key")
        assert_same_rows(
            candidates_df.join(members_df, "key", "left_semi"),
            df.join(members_df, "key", "left_semi"),
        )


@pytest.mark.parametrize("step", [1 << 20, 1 << 50])
def test_key_ranges_cover_all_keys_and_exclude_wide_gaps(spark, step):
    keys_df = spark.range(-2500, 2500).select(
        F.nullif(F.col("id") * step, F.lit(0)).alias("key")
    )
    range_filter = within_key_ranges(keys_df, "key")
    assert keys_df.filter(range_filter).count() == 4999
    assert spark.range(-5, 5).toDF("key").filter(range_filter).isEmpty()


def test_bloom_filter_has_low_false_positive_rate(spark, configured):
    df = spark.range(1_000_000)
    members_df = spark.range(0, 1_000_000, 20)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert (
            50_000
            <= membership.filter_possible_matches(df, members_df, "id").count()
            < 50_000 + 0.01 * 950_000
        )


@pytest.mark.parametrize("limit", ["1", "10KB"])
def test_large_dimension_is_prefiltered_by_small_batch(spark, configured, limit):
    orders_df = spark.range(-10, 200).select(
        F.nullif(F.col("id") % 70, F.lit(0)).alias("customer_id")
    )
    customers_df = spark.range(100_000).select(
        (F.col("id") % 50_000).alias("customer_id"), F.col("id").alias("age")
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = join_dimensions(orders_df, customers=customers_df)
        assert get_executed_plan(joined_df).count("BroadcastHashJoin") == 1
        assert_same_rows(joined_df, orders_df.join(customers_df, "customer_id", "left"))


def test_weighted_join_collapses_duplicate_dimension_rows(spark):
    orders_df = spark.range(100_000).select(F.lit(1).alias("customer_id"))
    customers_df = spark.range(100_000).select(
        F.lit(1).alias("customer_id"), F.lit(30).alias("age")
    )
    joined_df = join_dimensions_weighted(orders_df, customers=customers_df)
    assert collect_rows(joined_df.agg(F.count("*"), F.sum("weight"))) == [
        (100_000, 10**10)
    ]


@pytest.fixture(params=["small", "large"])
def sized(request):
    """Materialize the input for the small case; a list-backed DataFrame has no size estimate and counts as large."""
    return materialize if request.param == "small" else lambda df: df


def _generate_extreme_values(rng):
    edge_cases = [
        0.0,
        5e-324,
        1e-300,
        1.0,
        1.0 + 2e-16,
        1.0 - 1e-16,
        2.0,
        1.7e308,
        float("inf"),
    ]
    near_one = [1 - rng.random() * 10 ** -rng.randint(1, 14) for _ in range(150)]
    return edge_cases + [-value for value in edge_cases] + near_one


def test_auc_matches_pairwise_calculation_for_extreme_scores(spark, sized):
    rng = random.Random(3)
    scores = _generate_extreme_values(rng)
    rows = [
        (
            rng.choice(["a", None]),
            rng.choice(scores),
            rng.randint(0, 1),
            rng.randint(1, 3),
        )
        for _ in range(700)
    ]

    def compute_pairwise_auc(group):
        positives, negatives = (
            [r for r in rows if (r[0], r[2]) == (group, label)] for label in (1, 0)
        )
        u_statistic = sum(
            p[3] * n[3] * ((p[1] > n[1]) + (p[1] >= n[1])) / 2
            for p in positives
            for n in negatives
        )
        return u_statistic / sum(p[3] for p in positives) / sum(n[3] for n in negatives)

    scored_df = spark.createDataFrame(
        rows, "name string, score double, label int, weight long"
    )
    actual = roc_auc(sized(scored_df), ["name"]).select("name", "auc")
    assert_same_rows(
        actual, [(name, compute_pairwise_auc(name)) for name in ("a", None)], 1e-12
    )


def test_max_abs_cumulative_sum_matches_brute_force(spark, sized):
    rng = random.Random(4)
    rows = [
        (group, value, rng.uniform(-1, 1))
        for group in range(5)
        for value in sorted(set(_generate_extreme_values(rng)))
    ]

    def compute_expected(group):
        steps = [step for name, _, step in rows if name == group]
        return max(abs(sum(steps[: end + 1])) for end in range(len(steps)))

    steps_df = spark.createDataFrame(rows, "name int, value double, step double")
    assert_same_rows(
        max_abs_cumulative_sum(sized(steps_df), ["name"]),
        [(n, compute_expected(n)) for n in range(5)],
    )


def test_connected_components_on_long_chains_and_large_star_graph(spark):
    shuffled = random.Random(5).sample(range(10_000, 10_500), 500)
    components = [
        list(range(1000)),
        shuffled,
        list(range(20_000, 23_000)),
        [-(2**63), 2**63 - 1],
    ]
    edges = [
        pair
        for vertices in components
        if len(vertices) != 3000
        for pair in zip(vertices, vertices[1:])
    ]
    edges += [(21_000, leaf) for leaf in components[2]] * 2
    labels_df = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    actual = (
        labels_df.groupBy("label")
        .agg(F.min("vertex"), F.max("vertex"), F.count("*"))
        .drop("label")
    )
    assert_same_rows(
        actual,
        [(min(vertices), max(vertices), len(vertices)) for vertices in components],
    )


def test_as_of_join_handles_many_events_with_same_timestamp(spark, large_data_plans):
    noon = datetime(2025, 1, 5, 12)
    update_times = [
        noon - timedelta(days=9),
        noon,
        noon,
        noon + timedelta(microseconds=1),
    ]
    feed_df = spark.createDataFrame(
        [
            (1, sent_at, version, f"v{version}")
            for version, sent_at in enumerate(update_times)
        ],
        "key int, sent_at timestamp_ntz, delivery_id long, name string",
    )
    event_times = [
        noon - timedelta(days=10),
        noon - timedelta(microseconds=1),
        noon + timedelta(days=400),
    ] + [noon] * 900
    events_df = spark.createDataFrame(
        [(1, t) for t in event_times] + [(None, noon)], "key int, sent_at timestamp_ntz"
    )
    actual = (
        as_of_join(events_df, feed_df, "key", ["name"]).groupBy("in_force.name").count()
    )
    assert_same_rows(actual, [(None, 2), ("v0", 1), ("v2", 900), ("v3", 1)])
