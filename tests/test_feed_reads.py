"""Check that new feed deliveries are materialized once, regardless of how many times the merge scans them."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from orderlake import schemas
from orderlake.operators import membership
from orderlake.operators.sizes import measure_size
from orderlake.plans import merges, refresh
from orderlake.sources.tables import Lake
from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.support.shops import make_df, write_rows

DAY, BLANK = date(2024, 1, 5), (None,) * 6
EARLY = datetime(2025, 1, 2)
CUTOFF = "2025-01-10"
LATE = datetime(2025, 1, 20)


def order(order_id, price, order_date=DAY):
    return order_id, 1, 1, 1, price, order_date


@pytest.fixture
def runs(spark, settings):
    """Return settings for three incremental runs: deliveries before the cutoff, the remainder, and no new data."""
    existing = [order(1, 1.0), order(1, 1.0), order(2, 2.0), order(2, 2.0), BLANK]
    early = [order(1, 3.0), order(1, 4.0), order(3, 5.0), BLANK]
    late = [order(3, float("nan"), None), order(None, 6.0), order(None, 6.0)]
    feed = [(EARLY, *row) for row in early] + [(LATE, *row) for row in late]
    merges.orders_table(settings).replace(make_df(spark, existing, schemas.ORDERS))
    write_rows(
        f"{settings.order_feed_path}/a.parquet",
        [(n, *row) for n, row in enumerate(feed)],
        schemas.ORDER_FEED,
    )
    return [replace(settings, cutoff=CUTOFF), settings, settings]


def test_merge_reads_only_checkpointed_new_deliveries(spark, runs, monkeypatch):
    merged_ids = []

    def fake_merge(table, deliveries, quarantine_path):
        assert "Join" not in get_executed_plan(deliveries)
        assert all(
            spark.conf.get("spark.checkpoint.dir") in path
            for path in deliveries.inputFiles()
        )
        merged_ids.append(
            sorted(
                delivery_id
                for delivery_id, in collect_rows(deliveries.select("delivery_id"))
            )
        )

    monkeypatch.setattr(merges.ProcessedTable, "merge", fake_merge)
    for run_settings in runs:
        refresh.apply_order_feed(spark, run_settings)
    assert merged_ids == [[0, 1, 2, 3], [4, 5, 6], []]


def test_merge_handles_null_ids_duplicate_ids_and_empty_batch(spark, settings, runs):
    for run_settings in runs:
        refresh.apply_order_feed(spark, run_settings)
    expected = [
        order(1, 4.0),
        order(2, 2.0),
        order(2, 2.0),
        order(3, None, None),
        BLANK,
    ]
    assert_same_rows(Lake(spark, settings).orders(), expected)
    assert merges.orders_table(settings).version(spark) == 2
    quarantined_df = spark.read.parquet(settings.quarantine_path("order_deliveries"))
    assert_same_rows(
        quarantined_df.select("load_run", "delivery_id"), [(1, 3), (2, 5), (2, 6)]
    )


def test_first_run_reads_feed_once(spark, settings, runs, monkeypatch):
    feed_reads = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        feed_reads.extend(
            path for path in writer._df.inputFiles() if settings.order_feed_path in path
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    refresh.apply_order_feed(spark, runs[0])
    assert len(feed_reads) == 1


@pytest.mark.parametrize("text_keys", [False, True])
def test_merge_uses_precomputed_key_sizes(spark, settings, monkeypatch, text_keys):
    sizes = []
    original_count = membership._count_unless_few

    def spy_count(keys, *precomputed):
        sizes.append((precomputed, (measure_size(keys),)))
        return original_count(keys, *precomputed)

    monkeypatch.setattr(membership, "_count_unless_few", spy_count)
    settings = replace(settings, text_keys=text_keys)
    table = merges.orders_table(settings)
    existing = [order(10, 1.0), order(10, 1.0), BLANK]
    deliveries = [
        (n, EARLY, *row)
        for n, row in enumerate(
            [order(10, 3.0), order(10, 4.0), order(300, 5.0), BLANK]
        )
    ]
    table.replace(
        make_df(spark, existing, schemas.ORDERS).to(settings.declared(schemas.ORDERS))
    )
    for rows in (deliveries, []):
        feed = make_df(spark, rows, schemas.ORDER_FEED).to(
            settings.declared(schemas.ORDER_FEED)
        )
        table.merge(feed, settings.quarantine_dir)
    assert len(sizes) == 4 and all(
        precomputed == scanned for precomputed, scanned in sizes
    )
    assert_same_rows(table.read(spark).select("price"), [(4.0,), (5.0,), (None,)])
