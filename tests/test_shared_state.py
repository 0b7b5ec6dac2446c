"""On a cluster, jobs may store state in the checkpoint directory, even if its path has no URI scheme."""

from dataclasses import replace

import pytest

from orderlake.queries import all_queries
from tests.support.compare import assert_same_rows, collect_rows

STATEFUL_QUERIES = [
    "job_apply_feeds",
    "job_refresh_lake",
    "orders_compaction",
    "orders_incremental_load",
    "stream_category_totals",
    "stream_customers_upsert",
    "stream_daily_totals",
    "stream_dedup_orders",
    "stream_feed_monitor",
    "stream_ingest_orders",
    "stream_large_orders",
    "stream_products_upsert",
    "stream_score_orders",
]


@pytest.fixture
def mount(spark):
    """Return the session's checkpoint directory, an absolute path with no URI scheme."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir.startswith("/")
    return checkpoint_dir


def test_only_paths_under_checkpoint_dir_are_treated_as_shared(
    spark, settings, mount, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    for shared_path in (mount, f"{mount}/state"):
        assert (
            replace(settings, state_dir=shared_path).state_path(spark, "a")
            == f"{shared_path}/a"
        )
    for local_path in (f"{mount}-not", f"{mount}/../state"):
        with pytest.raises(ValueError, match="own disk"):
            replace(settings, state_dir=local_path).state_path(spark, "a")


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_cluster_results_match_local_results(
    spark, awkward_shop, mount, monkeypatch, name
):
    query = all_queries()[name]
    with monkeypatch.context() as patch:
        patch.setattr(spark.sparkContext, "master", "yarn")
        cluster_rows = collect_rows(query(spark, awkward_shop))
    assert cluster_rows
    assert_same_rows(cluster_rows, query(spark, awkward_shop))
