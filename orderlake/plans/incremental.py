"""Incremental jobs that process only the data that is new since their last run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from orderlake import schemas
from orderlake.operators.key_ranges import within_key_ranges
from orderlake.operators.membership import anti_join
from orderlake.operators.versions import (
    get_unchanged_rows,
    get_upsert_rows,
    get_pending_changes,
    get_affected_partitions,
)
from orderlake.plans.loads import write_landed_orders
from orderlake.plans.merges import append_orders, merge_order_feed, orders_table
from orderlake.reports.dashboard import daily_totals
from orderlake.settings import Settings
from orderlake.sources.landing import (
    is_landing_table,
    list_landed_files,
    read_listed_files,
    read_landed_files,
)
from orderlake.sources.tables import Lake, read_version
from orderlake.storage import files, partitions
from orderlake.storage.ledger import LOAD_RUN, LoadLedger
from orderlake.storage.scratch import scratch_table
from orderlake.storage.tables import BATCH_ID, rebalance, write_table

DAILY_TOTALS = "daily_totals"
FINISHED_LOADS = "finished_loads"
FINISHED_BATCHES = "finished_batches"

_FILE_KEY = ["origin_id", "file_name"]
_TOTALS_PARTITION_COLUMNS = ["order_year"]
_STORED_TOTALS_SCHEMA = schemas.columns(
    schemas.DAILY_TOTALS, is_restated=BooleanType(), order_year=IntegerType()
)


def append_new_files(listing: DataFrame, settings: Settings) -> int | None:
    """Append orders from the unprocessed files in `listing`; return the run number, or None if there are none.

    Only unprocessed files are read, regardless of name or timestamp. An interrupted run neither loses nor
    duplicates rows.
    """
    spark = listing.sparkSession
    path = settings.raw_json_path
    ledger = LoadLedger(
        spark,
        *[
            settings.state_path(spark, name)
            for name in ("handled_files", FINISHED_LOADS)
        ],
        _FILE_KEY,
    )
    pending = ledger.claim(listing)
    if pending.isEmpty():
        return None
    if is_landing_table(path):
        landed = ledger.claimed_rows(read_landed_files(spark, path), pending)
    else:
        landed = read_listed_files(path, pending)
    write_landed_orders(
        landed,
        settings,
        f"{settings.appended_orders_path}/{ledger.run_folder}",
        f"{settings.quarantine_path('appended_orders')}/{ledger.run_folder}",
    )
    ledger.finish()
    return ledger.run


def load_new_order_files(spark: SparkSession, settings: Settings) -> None:
    """Append orders from newly landed JSON files to the table at `appended_orders_path`."""
    listing = list_landed_files(spark, settings.raw_json_path)
    append_new_files(Lake(spark, settings).until_cutoff(listing, "landed_at"), settings)


def compact_orders(spark: SparkSession, settings: Settings) -> None:
    """Compact orders appended or streamed since the last compaction into the orders table.

    Each run or micro-batch adds a partition of small files to the source tables. Their rows are
    compacted into full-size files in the monthly partitions without being reparsed. Existing rows
    are preserved, and orders already corrected by a merge keep their corrections.
    """
    table = orders_table(settings)
    source_paths = []
    markers = []
    partitions.recover_pending_change(spark, table.path)
    for state_name, prefix in (
        (FINISHED_LOADS, f"{settings.appended_orders_path}/{LOAD_RUN}="),
        (FINISHED_BATCHES, f"{settings.streamed_orders_path}/{BATCH_ID}="),
    ):
        marker_dir = settings.state_path(spark, f"compacted/{state_name}")
        high_watermark = max(map(int, files.list_names(spark, marker_dir)), default=-1)
        if new_ids := [
            n
            for n in map(
                int, files.list_names(spark, settings.state_path(spark, state_name))
            )
            if n > high_watermark
        ]:
            source_paths += [f"{prefix}{batch_id}" for batch_id in new_ids]
            markers.append(f"{marker_dir}/{max(new_ids)}")
    if not source_paths:
        return
    orders = spark.read.parquet(*source_paths)
    if files.exists(spark, table.path):
        candidates = table.read_declared(spark).filter(
            within_key_ranges(orders, table.key)
        )
        orders = anti_join(orders, candidates.dropna(subset="delivery_id"), table.key)
    append_orders(orders, settings, markers)


def _with_storage_columns(totals: DataFrame, is_restated: bool) -> DataFrame:
    return totals.withColumns(
        {"is_restated": F.lit(is_restated), "order_year": F.year("order_date")}
    )


def write_daily_totals(orders: DataFrame, path: str) -> None:
    totals = _with_storage_columns(daily_totals(orders), is_restated=False)
    write_table(
        rebalance(totals, _TOTALS_PARTITION_COLUMNS), path, _TOTALS_PARTITION_COLUMNS
    )


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_version(spark, path, _STORED_TOTALS_SCHEMA)


def restate_daily_totals(orders: DataFrame, feed: DataFrame, path: str) -> None:
    """Update the stored daily totals to reflect `orders` as it will be after `feed` is merged.

    Only dates that gain or lose a row are restated. Their totals are recomputed rather than adjusted,
    so reapplying the same feed is idempotent.
    """
    spark = orders.sparkSession
    order_date = F.col("order_date")
    partitions.recover_pending_change(spark, path)
    with scratch_table(
        get_pending_changes(orders, feed, "order_id", order_date)
    ) as changes:
        affected_dates, key_stats = get_affected_partitions(changes, "order_id")
        is_affected = F.coalesce(
            order_date.isin([d for d in affected_dates if d]), F.lit(False)
        )
        if None in affected_dates:
            is_affected |= order_date.isNull()
        unchanged_orders = get_unchanged_rows(
            orders.filter(is_affected), changes, "order_id", key_stats
        )
        restated = daily_totals(
            unchanged_orders.unionByName(
                get_upsert_rows(changes), allowMissingColumns=True
            )
        )

        partition_paths = {
            partitions.format_partition_path(order_year=d and d.year)
            for d in affected_dates
        }
        unchanged_totals = read_daily_totals(spark, path).filter(
            partitions.build_partition_filter(
                _TOTALS_PARTITION_COLUMNS, partition_paths
            )
            & ~is_affected
        )
        totals = unchanged_totals.unionByName(
            _with_storage_columns(restated, is_restated=True)
        )
        partitions.overwrite_partitions(
            rebalance(totals, _TOTALS_PARTITION_COLUMNS),
            path,
            _TOTALS_PARTITION_COLUMNS,
            partition_paths,
        )


def rebuild_daily_totals(spark: SparkSession, settings: Settings) -> None:
    """Recompute all daily totals from the orders table and overwrite the stored totals."""
    write_daily_totals(
        Lake(spark, settings).orders(), settings.curated_path(DAILY_TOTALS)
    )


def merge_orders_and_totals(spark: SparkSession, settings: Settings) -> None:
    """Restate the daily totals affected by the order feed, then merge the feed into the orders table."""
    table = orders_table(settings)
    partitions.recover_pending_change(spark, table.path)
    feed = Lake(spark, settings).order_feed()
    restate_daily_totals(
        table.read_declared(spark), feed, settings.curated_path(DAILY_TOTALS)
    )
    merge_order_feed(spark, settings)
