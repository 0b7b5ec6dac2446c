"""Recovery tests for merges, incremental loads and streams: interruptions, retries and out-of-order input.

The malformed lines and files in these tests are synthetic.
"""

import gzip
import json
import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.plans import incremental, loads, merges, refresh, repairs
from orderlake.queries import changes, streams
from orderlake.queries.classifier import settings_with_saved_model
from orderlake.queries.folder import (
    TABLES_SQL,
    loading_settings,
    open_folder,
    reporting_settings,
)
from orderlake.reports.dashboard import daily_totals
from orderlake.sources.tables import Lake
from orderlake.storage import files, partitions
from orderlake.storage.tables import write_table
from orderlake.streaming import runner, tables, totals
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.shops import make_df, write_raw_files, write_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 5) for month in (1, 2, 3))
STORED_ORDERS = [
    (1, 1, 1, 1, 1.0, JANUARY),
    (2, 1, 1, 1, 2.0, FEBRUARY),
    (3, 1, 1, 1, 3.0, MARCH),
    (4, 1, 1, 1, 4.0, None),
]


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def snapshot_parquet_files(directory):
    return {
        (path, path.stat().st_mtime_ns) for path in Path(directory).rglob("*.parquet")
    }


def corrupt_data_pages(part_file):
    """Corrupt a Parquet file's data pages, leaving its footer statistics readable."""
    content = bytearray(part_file.read_bytes())
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    content[4:footer_offset] = b"\xff" * (footer_offset - 4)
    part_file.write_bytes(content)
    part_file.with_name(f".{part_file.name}.crc").write_bytes(b"")


def corrections(spark, *date_updates, sent_at=datetime(2025, 1, 2)):
    rows = [
        (n, sent_at, order_id, 1, 1, 1, 9.0, order_date)
        for n, (order_id, order_date) in enumerate(date_updates)
    ]
    return make_df(spark, rows, schemas.ORDER_FEED)


@pytest.fixture
def table(spark, settings):
    orders_table = merges.orders_table(settings)
    orders_table.replace(make_df(spark, STORED_ORDERS, schemas.ORDERS))
    return orders_table


def read_order_dates(spark, table):
    return sorted(
        collect_rows(spark.read.parquet(table.path).select("order_id", "order_date"))
    )


def test_date_correction_empties_old_partition_and_skips_unaffected_partitions(
    spark, settings, table
):
    march_files = snapshot_parquet_files(f"{table.path}/order_year=2024/order_month=3")
    table.merge(
        corrections(spark, (1, FEBRUARY), (4, FEBRUARY), (None, MARCH)),
        settings.quarantine_dir,
    )
    assert read_order_dates(spark, table) == [
        (1, FEBRUARY),
        (2, FEBRUARY),
        (3, MARCH),
        (4, FEBRUARY),
    ]
    assert (
        snapshot_parquet_files(f"{table.path}/order_year=2024/order_month=3")
        == march_files
    )
    assert collect_rows(
        spark.read.parquet(settings.quarantine_dir).select("delivery_id")
    ) == [(2,)]


def test_duplicate_stale_and_empty_feeds_rewrite_no_files(spark, settings, table):
    table.merge(corrections(spark, (1, FEBRUARY)), settings.quarantine_dir)
    files_before = snapshot_parquet_files(table.path)
    stale_feed = corrections(spark, (1, MARCH), sent_at=datetime(2025, 1, 1))
    for feed in (
        corrections(spark, (1, FEBRUARY)),
        stale_feed,
        corrections(spark, (None, MARCH)),
    ):
        table.merge(feed, settings.quarantine_dir)
    assert snapshot_parquet_files(table.path) == files_before


def test_merge_interrupted_before_publish_leaves_table_unchanged(
    spark, settings, table, monkeypatch
):
    rows_before = read_order_dates(spark, table)
    monkeypatch.setattr(partitions.files, "mark", stop)
    with pytest.raises(Stopped):
        table.merge(corrections(spark, (1, FEBRUARY)), settings.quarantine_dir)
    partitions.recover_pending_change(spark, table.path)
    assert read_order_dates(spark, table) == rows_before


def test_merge_interrupted_during_publish_loses_no_rows(
    spark, settings, table, monkeypatch
):
    def truncate_february_and_fail(*_):
        write_table(
            spark.range(0).toDF("order_id"),
            f"{table.path}/order_year=2024/order_month=2",
        )
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(partitions, "_publish", truncate_february_and_fail)
        table.merge(corrections(spark, (1, FEBRUARY)), settings.quarantine_dir)
    for order_id in (5, 6):
        table.merge(corrections(spark, (order_id, FEBRUARY)), settings.quarantine_dir)
    assert read_order_dates(spark, table) == [
        (1, FEBRUARY),
        (2, FEBRUARY),
        (3, MARCH),
        (4, None),
        (5, FEBRUARY),
        (6, FEBRUARY),
    ]


@pytest.mark.parametrize("moves_made", [0, 1, 2, 3, 4])
def test_readers_see_previous_version_until_merge_completes(
    spark, settings, table, monkeypatch, moves_made
):
    def fail_during_moves(spark, moves, move_each=files.move_each):
        move_each(spark, moves[:moves_made])
        raise Stopped

    feed = corrections(spark, (1, FEBRUARY), (5, date(2025, 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "move_each", fail_during_moves)
        table.merge(feed, settings.quarantine_dir)
    written_files = {
        (path.name, mtime) for path, mtime in snapshot_parquet_files(table.path)
    }
    assert_same_rows(Lake(spark, settings).orders(), STORED_ORDERS)

    partitions.recover_pending_change(spark, table.path)
    assert read_order_dates(spark, table) == [
        (1, FEBRUARY),
        (2, FEBRUARY),
        (3, MARCH),
        (4, None),
        (5, date(2025, 1, 1)),
    ]
    assert {
        (path.name, mtime) for path, mtime in snapshot_parquet_files(table.path)
    } == written_files


def test_merge_can_be_rolled_back_reapplied_and_read_by_version(spark, settings, table):
    def read_dates_at_version(version):
        return sorted(
            collect_rows(table.read(spark, version).select("order_id", "order_date"))
        )

    initial_rows = read_order_dates(spark, table)
    feed = corrections(spark, (1, MARCH), (5, date(2025, 1, 1)))
    table.merge(feed, settings.quarantine_dir)
    merged_rows = read_order_dates(spark, table)
    merges.restore_orders(spark, replace(settings, version=0))
    table.merge(feed, settings.quarantine_dir)
    assert [read_dates_at_version(version) for version in range(4)] == [
        initial_rows,
        merged_rows,
        initial_rows,
        merged_rows,
    ]
    with pytest.raises(ValueError, match="no version 4"):
        table.read(spark, 4)


@pytest.mark.parametrize("text_keys", [False, True])
def test_single_product_update_reads_only_its_partition(spark, settings, text_keys):
    def make_product_feed(start, end, price):
        id_col = (
            F.col("id").cast("string" if text_keys else "bigint").alias("product_id")
        )
        exprs = (
            "id delivery_id",
            "localtimestamp() sent_at",
            "md5(string(id)) product_name",
            "'Tools' category",
        )
        return spark.range(start, end).select(
            id_col, *map(F.expr, exprs), F.lit(price).alias("price")
        )

    def list_partitions():
        return sorted(Path(table.path).glob("first_id=*"))

    table = merges.products_table(
        replace(settings, folder_bytes=20_000, text_keys=text_keys)
    )
    table.replace(make_product_feed(0, 3000, 1.0).drop("delivery_id", "sent_at"))
    [(target_partition,)] = collect_rows(
        table.read(spark).filter("product_id = '1500'").select("first_id")
    )
    other_files = {
        path: path.read_bytes()
        for path, _ in snapshot_parquet_files(table.path)
        if path.parent.name != f"first_id={target_partition}"
    }
    for path in other_files:
        path.write_bytes(b"opening this would fail the merge")
    table.merge(make_product_feed(1500, 1501, 2.0), settings.quarantine_dir)
    for path, content in other_files.items():
        path.write_bytes(content)

    partitions_before = list_partitions()
    table.merge(make_product_feed(2999, 12_000, 3.0), settings.quarantine_dir)
    assert 3 < len(partitions_before) < len(list_partitions()) / 2
    table.merge(make_product_feed(11_999, 12_000, 2.0), settings.quarantine_dir)
    assert_same_rows(
        table.read(spark).groupBy("price").count(), [(1.0, 2998), (2.0, 2), (3.0, 9000)]
    )


def test_merge_rejects_table_with_different_partitioning(spark, settings):
    write_table(
        make_df(spark, STORED_ORDERS, schemas.ORDERS), settings.processing_orders_path
    )
    files_before = snapshot_parquet_files(settings.processing_orders_path)
    with pytest.raises(ValueError, match="not in folders by order_year"):
        merges.orders_table(settings).merge(
            corrections(spark, (1, FEBRUARY)), settings.quarantine_dir
        )
    assert snapshot_parquet_files(settings.processing_orders_path) == files_before


def test_repeated_merges_do_not_accumulate_small_files(spark, settings, table):
    for order_id in range(10, 15):
        table.merge(corrections(spark, (order_id, MARCH)), settings.quarantine_dir)
    assert (
        len(snapshot_parquet_files(f"{table.path}/order_year=2024/order_month=3")) <= 2
    )


def test_compaction_leaves_one_file_per_month(spark, settings):
    for order_id in range(3):
        orders = [
            {"order_id": order_id, "order_date": str(order_date), "gift": True}
            for order_date in (JANUARY, MARCH)
        ]
        write_raw_files(
            settings.raw_json_path, {f"{order_id}.json": json.dumps(orders)}
        )
        incremental.load_new_order_files(spark, settings)
    incremental.compact_orders(spark, settings)
    assert len(snapshot_parquet_files(settings.processing_orders_path)) == 2
    assert (
        spark.read.parquet(settings.processing_orders_path)
        .filter("extra_fields.gift = 'true'")
        .count()
        == 6
    )


def test_compaction_is_idempotent_and_preserves_existing_rows_and_corrections(
    spark, settings, table, monkeypatch
):
    def append_orders(*order_ids):
        orders = [
            {"order_id": order_id, "order_date": str(MARCH)} for order_id in order_ids
        ]
        write_raw_files(
            settings.raw_json_path, {f"{order_ids[0]}.json": json.dumps(orders)}
        )
        incremental.load_new_order_files(spark, settings)

    table.merge(
        corrections(spark, (1, FEBRUARY), (6, JANUARY)),
        settings.quarantine_path("feed"),
    )
    append_orders(5, 6)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(partitions, "_publish", stop)
        incremental.compact_orders(spark, settings)
    append_orders(7)
    incremental.compact_orders(spark, settings)
    compacted_files = snapshot_parquet_files(table.path)
    incremental.compact_orders(spark, settings)
    assert snapshot_parquet_files(table.path) == compacted_files
    assert read_order_dates(spark, table) == list(
        enumerate([FEBRUARY, FEBRUARY, MARCH, None, MARCH, JANUARY, MARCH], 1)
    )


@pytest.mark.parametrize("stopped_at", ["prepared", "ready", "published", "finished"])
def test_interrupted_replay_resumes_without_data_loss_or_duplicates(
    spark, settings, monkeypatch, stopped_at
):
    def mark_or_fail(spark, path, mark=files.mark):
        (stop if f"/{stopped_at}" in path else mark)(spark, path)

    write_raw_files(
        settings.raw_json_path,
        {"good.json": '{"order_id":1}', "cut.json": "[", "worse.json": "[["},
    )
    loads.load_orders(spark, settings)
    truncated_file_id = (
        spark.read.parquet(settings.quarantine_path("orders"))
        .filter("raw_text = '['")
        .first()
        .origin_id
    )
    repair_rows = [
        (n, truncated_file_id, datetime(2025, 4, n), f'{{"order_id":{n}}}')
        for n in (2, 3)
    ]
    write_rows(
        f"{settings.repaired_files_path}/a.parquet", repair_rows, schemas.REPAIRED_FILES
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "mark", mark_or_fail)
        repairs.replay_repairs(spark, settings)
    repairs.replay_repairs(spark, settings)
    assert_same_rows(Lake(spark, settings).orders().select("order_id"), [(1,), (2,)])
    assert collect_rows(
        spark.read.parquet(settings.quarantine_path("orders")).select("raw_text")
    ) == [("[[",)]


def test_dashboard_requires_all_feeds_and_deliveries_apply_exactly_once(
    spark, settings, table
):
    sent_at = datetime(2025, 1, 2)
    merges.customers_table(settings).replace(make_df(spark, [], schemas.CUSTOMERS))
    merges.products_table(settings).replace(
        make_df(spark, [(1, "Saw", "Tools", 1.0)], schemas.PRODUCTS)
    )
    write_table(corrections(spark, (5, MARCH), (None, MARCH)), settings.order_feed_path)
    write_rows(f"{settings.customer_feed_path}/a.parquet", [], schemas.CUSTOMER_FEED)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.apply_feeds(spark, settings)
    assert not os.path.exists(settings.dashboard_path)

    write_rows(
        f"{settings.product_feed_path}/a.parquet",
        [(1, sent_at, 1, "Saw", "Toys", 1.0)],
        schemas.PRODUCT_FEED,
    )
    for _ in range(2):
        refresh.apply_feeds(spark, settings)
    assert spark.read.json(settings.dashboard_path).first().category_totals == [
        ("Toys", 5, 19.0)
    ]
    assert (
        table.version(spark),
        spark.read.parquet(settings.quarantine_path("order_deliveries")).count(),
    ) == (1, 1)


def test_compaction_with_only_rejected_input_leaves_table_unchanged(
    spark, settings, table
):
    files_before = snapshot_parquet_files(table.path)
    write_raw_files(settings.raw_json_path, {"bad.json": "["})
    incremental.load_new_order_files(spark, settings)
    incremental.compact_orders(spark, settings)
    assert snapshot_parquet_files(table.path) == files_before


def test_merge_preserves_unknown_columns(spark, settings):
    table = merges.orders_table(settings)
    table.replace(
        make_df(spark, STORED_ORDERS, schemas.ORDERS).withColumn(
            "sales.channel", F.lit("app")
        )
    )
    table.merge(corrections(spark, (5, MARCH)), settings.quarantine_dir)
    march_df = (
        table.read(spark)
        .filter("order_month = 3")
        .select("order_id", "`sales.channel`")
    )
    assert_same_rows(march_df, [(3, "app"), (5, None)])


def test_merging_batches_out_of_order_gives_same_table_and_totals(
    spark, settings, awkward_shop
):
    dataset = open_folder(spark, awkward_shop)
    table = merges.orders_table(settings)
    table.replace(dataset.orders())
    incremental.rebuild_daily_totals(spark, settings)
    for batch_filter in ("delivery_id > 700", "delivery_id <= 700", "true"):
        write_table(dataset.order_feed().filter(batch_filter), settings.order_feed_path)
        incremental.merge_orders_and_totals(spark, settings)
    expected = run_sql(awkward_shop, changes.ORDERS_UPSERT_SQL)
    assert_same_rows(table.read(spark).select(*expected.column_names), expected)
    expected = run_sql(awkward_shop, changes.DAILY_TOTALS_INCREMENTAL_SQL).drop_columns(
        "is_restated"
    )
    totals_df = incremental.read_daily_totals(
        spark, settings.curated_path(incremental.DAILY_TOTALS)
    )
    assert_same_rows(totals_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (changes.orders_upsert, changes.ORDERS_UPSERT_SQL),
        (changes.daily_totals_incremental, changes.DAILY_TOTALS_INCREMENTAL_SQL),
        (streams.stream_category_totals, streams.STREAM_CATEGORY_TOTALS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_feed_above_broadcast_threshold_is_applied_correctly(
    spark, configured, sample_shop, query, sql
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert_same_rows(query(spark, sample_shop), run_sql(sample_shop, sql))


def test_restating_daily_totals_is_idempotent_and_drops_empty_days(spark, settings):
    orders = make_df(spark, STORED_ORDERS, schemas.ORDERS)
    feed = corrections(spark, (1, FEBRUARY), (4, FEBRUARY))
    incremental.write_daily_totals(orders, settings.curated_dir)
    for _ in range(2):
        incremental.restate_daily_totals(orders, feed, settings.curated_dir)
        totals_df = incremental.read_daily_totals(spark, settings.curated_dir).drop(
            "order_year"
        )
        assert_same_rows(totals_df, [(FEBRUARY, 3, 20.0, True), (MARCH, 1, 3.0, False)])


def test_overwrite_month_partition_replaces_only_target_month(spark, table):
    january_files = snapshot_parquet_files(
        f"{table.path}/order_year=2024/order_month=1"
    )
    orders = make_df(
        spark,
        [(7, 1, 1, 1, 1.0, date(2024, 2, 29)), (8, 1, 1, 1, 1.0, JANUARY)],
        schemas.ORDERS,
    )
    for month in (2, 2, 3):
        merges.overwrite_month_partition(orders, table.path, 2024, month)
    assert read_order_dates(spark, table) == [
        (1, JANUARY),
        (4, None),
        (7, date(2024, 2, 29)),
    ]
    assert (
        snapshot_parquet_files(f"{table.path}/order_year=2024/order_month=1")
        == january_files
    )


def test_incremental_load_resumes_without_data_loss_or_duplicates(
    spark, settings, monkeypatch
):
    write_raw_files(
        settings.raw_json_path, {"a.json": '[{"order_id":1}]', "bad.json": "["}
    )
    incremental.load_new_order_files(spark, settings)
    first_run_files = snapshot_parquet_files(settings.appended_orders_path)

    write_raw_files(
        settings.raw_json_path,
        {"same_text.json": '[{"order_id":1}]', "worse.json": "[["},
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(incremental.files, "mark", stop)
        incremental.load_new_order_files(spark, settings)
    write_raw_files(settings.raw_json_path, {"c.json": '{"order_id":3}'})
    for _ in range(2):
        incremental.load_new_order_files(spark, settings)

    appended_df = spark.read.parquet(settings.appended_orders_path)
    assert_same_rows(
        appended_df.select("order_id", "load_run"), [(1, 1), (1, 2), (3, 2)]
    )
    assert first_run_files <= snapshot_parquet_files(settings.appended_orders_path)
    quarantined_df = spark.read.parquet(settings.quarantine_path("appended_orders"))
    assert_same_rows(quarantined_df.select("raw_text"), [("[",), ("[[",)])


def test_incremental_load_skips_processed_files(spark, settings):
    def write_backdated_file(content):
        write_raw_files(settings.raw_json_path, {"old.json.gz": content})
        os.utime(
            f"{settings.raw_json_path}/old.json.gz", (1_700_000_000, 1_700_000_000)
        )

    write_backdated_file(gzip.compress(b'[{"order_id":1}]'))
    incremental.load_new_order_files(spark, settings)
    write_backdated_file(b"reading this as gzip would fail the job")
    write_raw_files(
        settings.raw_json_path,
        {f"{n}.json": f'[{{"order_id":{n}}}]' for n in range(2, 20)},
    )
    os.utime(f"{settings.raw_json_path}/2.json", (1_600_000_000, 1_600_000_000))
    incremental.load_new_order_files(spark, settings)
    assert_same_rows(
        spark.read.parquet(settings.appended_orders_path).select("order_id"),
        zip(range(1, 20)),
    )


def test_incremental_load_skips_processed_payloads_in_landing_table(
    spark, settings, tmp_path
):
    landing_path = tmp_path / "landed.parquet"
    settings = replace(settings, raw_json_path=str(landing_path))
    for file_id in (1, 2):
        part_file = landing_path / f"{file_id}.parquet"
        write_rows(
            part_file,
            [(file_id, "a.json", datetime(2025, 1, file_id), "{}")],
            schemas.LANDED_FILES,
        )
        incremental.load_new_order_files(spark, settings)
        # Corrupt the text column chunk so the next run fails if it rereads it.
        text_chunk = pq.read_metadata(part_file).row_group(0).column(3)
        with part_file.open("r+b") as handle:
            handle.seek(text_chunk.dictionary_page_offset)
            handle.write(b"\xff" * text_chunk.total_compressed_size)
    assert_same_rows(
        spark.read.parquet(settings.appended_orders_path).select("origin_id"),
        [(1,), (2,)],
    )


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Run a streaming job, fail it after its second micro-batch is written but not committed, then restart it."""

    def run(job, stream, settings):
        def start_failing_stream(stream_df, write_batch, *args):
            def write_batch_with_failure(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise Stopped

            return runner.start_stream(stream_df, write_batch_with_failure, *args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(f"{job.__module__}.start_stream", start_failing_stream)
            job(stream, settings).awaitTermination()
        job(stream, settings).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "output", "sql"),
    [
        (
            tables.deduplicate_orders,
            tables.DISTINCT_ORDERS,
            streams.STREAM_DEDUP_ORDERS_SQL,
        ),
        (
            tables.emit_large_orders,
            tables.LARGE_ORDERS,
            streams.STREAM_LARGE_ORDERS_SQL,
        ),
        (totals.monitor_feed, totals.FEED_MONITOR, streams.STREAM_FEED_MONITOR_SQL),
        (
            totals.track_category_totals,
            totals.LIVE_CATEGORY_TOTALS,
            streams.STREAM_CATEGORY_TOTALS_SQL,
        ),
        (
            totals.track_daily_totals,
            totals.LIVE_DAILY_TOTALS,
            streams.STREAM_DAILY_TOTALS_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_order_streams_resume_exactly_once(
    spark, awkward_shop, run_with_a_stop, job, output, sql
):
    lake = Lake(spark, reporting_settings(spark, awkward_shop))
    source_df = lake.orders() if job is totals.track_daily_totals else lake.order_feed()
    run_with_a_stop(job, runner.replay(source_df, batches=4), lake.settings)
    expected = run_sql(awkward_shop, sql)
    output_df = spark.read.parquet(lake.settings.curated_path(output))
    assert_same_rows(output_df.select(*expected.column_names), expected)


def test_multi_file_table_is_streamed_in_place(spark, settings, table, monkeypatch):
    monkeypatch.setattr(runner, "replay", stop)
    query = totals.track_daily_totals(
        runner.replay_table(spark, table.path, schemas.ORDERS, batches=4), settings
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1] * 4
    expected = [(order_date, 1, price) for *_, price, order_date in STORED_ORDERS]
    assert_same_rows(
        spark.read.parquet(settings.curated_path(totals.LIVE_DAILY_TOTALS)), expected
    )


def test_streaming_daily_totals_match_batch_totals_as_table_changes(
    spark, settings, table
):
    def verify_totals_and_count_input_rows():
        query = totals.follow_orders_table(spark, settings)
        query.awaitTermination()
        live_totals_df = spark.read.parquet(
            settings.curated_path(totals.LIVE_DAILY_TOTALS)
        )
        assert_same_rows(live_totals_df, daily_totals(Lake(spark, settings).orders()))
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert verify_totals_and_count_input_rows() == 4
    write_rows(
        f"{table.path}/order_year=2024/order_month=3/late.parquet",
        [STORED_ORDERS[2]],
        schemas.ORDERS,
    )
    assert verify_totals_and_count_input_rows() == 1
    table.merge(corrections(spark, (1, MARCH), (1, MARCH)), settings.quarantine_dir)
    assert verify_totals_and_count_input_rows() == 5


def test_micro_batch_skips_superseded_and_unrelated_ledger_files(spark, settings):
    def write_feed_batch(batch_id, *order_ids):
        rows = [
            (
                batch_id * 10 + n,
                datetime(2025, 1, 1 + batch_id),
                n,
                1,
                1,
                1,
                float(batch_id),
                None,
            )
            for n in order_ids
        ]
        write_rows(
            f"{settings.order_feed_path}/{batch_id}.parquet", rows, schemas.ORDER_FEED
        )

    def run_stream():
        feed = runner.read_feed_stream(
            spark, settings.order_feed_path, schemas.ORDER_FEED, 1
        )
        totals.track_category_totals(feed, settings).awaitTermination()

    write_rows(f"{settings.processing_products_path}/a.parquet", [], schemas.PRODUCTS)
    for batch_id in range(4):
        write_feed_batch(batch_id, 1, 2 + batch_id)
    run_stream()
    write_feed_batch(4, 900_000)
    run_stream()
    # The first four batches are now compacted, and the fifth shares no order IDs with the next batch.
    for batch_id in range(5):
        for part_file in Path(
            settings.state_dir, f"category_ledger/batches_{batch_id}_to_{batch_id}"
        ).glob("*.parquet"):
            corrupt_data_pages(part_file)
    write_feed_batch(5, 1, 2)
    run_stream()
    assert collect_rows(
        spark.read.parquet(settings.curated_path(totals.LIVE_CATEGORY_TOTALS))
    ) == [(None, 6, 20.0)]


def test_product_stream_resumes_exactly_once(spark, awkward_shop, run_with_a_stop):
    dataset = open_folder(spark, awkward_shop)
    settings = loading_settings(spark, awkward_shop)
    merges.products_table(settings).replace(dataset.products())
    run_with_a_stop(
        tables.merge_products,
        runner.replay(dataset.product_feed(), batches=4),
        settings,
    )
    expected = run_sql(awkward_shop, streams.STREAM_PRODUCTS_UPSERT_SQL)
    assert_same_rows(
        spark.read.parquet(settings.processing_products_path).select(
            *expected.column_names
        ),
        expected,
    )
    quarantined_df = spark.read.parquet(
        settings.quarantine_path("product_changes")
    ).drop("batch_id")
    assert_same_rows(
        quarantined_df, dataset.product_feed().filter("product_id IS NULL")
    )


def test_scoring_stream_resumes_exactly_once(spark, tiny_shop, run_with_a_stop):
    settings = settings_with_saved_model(spark, tiny_shop)
    run_with_a_stop(
        tables.score_orders, runner.replay(Lake(spark, settings).order_feed()), settings
    )
    sql = f"{TABLES_SQL} SELECT delivery_id FROM joined_deliveries WHERE total_amount IS NOT NULL"
    scored_df = spark.read.parquet(settings.curated_path(tables.SCORED_ORDERS))
    assert_same_rows(scored_df.select("delivery_id"), run_sql(tiny_shop, sql))


def test_line_stream_resumes_exactly_once(spark, settings, run_with_a_stop):
    raw_files = {
        f"{n}.jsonl": f"{json.dumps({'order_id': n})}\n\nbroken {n}\n" for n in range(3)
    }
    write_raw_files(settings.raw_json_lines_path, raw_files)
    line_stream = runner.read_line_stream(
        spark, settings.raw_json_lines_path, files_per_batch=1
    )
    run_with_a_stop(tables.ingest_order_lines, line_stream, settings)
    assert_same_rows(
        spark.read.parquet(settings.streamed_orders_path).select("order_id"),
        [(0,), (1,), (2,)],
    )
    assert spark.read.parquet(settings.quarantine_path("order_lines")).count() == 3


def test_correction_exactly_retracts_previous_contribution(spark, settings):
    def process_batch(batch_number, category, *orders):
        write_table(
            make_df(spark, [(1, "Saw", category, 1.0)], schemas.PRODUCTS),
            settings.processing_products_path,
        )
        rows = [
            (
                batch_number * 10 + n,
                datetime(2025, 1, batch_number),
                n,
                1,
                1,
                1,
                price,
                None,
            )
            for n, price in orders
        ]
        make_df(spark, rows, schemas.ORDER_FEED).write.parquet(
            settings.order_feed_path, mode="append"
        )
        feed = runner.read_feed_stream(
            spark, settings.order_feed_path, schemas.ORDER_FEED, 100
        )
        totals.track_category_totals(feed, settings).awaitTermination()
        return sorted(
            collect_rows(
                spark.read.parquet(settings.curated_path(totals.LIVE_CATEGORY_TOTALS))
            )
        )

    assert process_batch(1, "Tools", (1, 0.07), (2, 1e17), (3, 1e200)) == [
        ("Tools", 3, 1e200)
    ]
    assert process_batch(2, "Toys", (2, None), (3, None)) == [
        ("Tools", 1, 0.07),
        ("Toys", 2, None),
    ]
    assert process_batch(3, "Toys", (1, 0.5)) == [("Toys", 3, 0.5)]
