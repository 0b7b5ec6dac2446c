"""Streaming queries that maintain small aggregate tables. None uses a watermark, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.functions.fields import any_null, hour_start, order_amount
from orderlake.functions.measures import WEIGHT
from orderlake.operators.key_ranges import within_key_ranges
from orderlake.operators.membership import filter_possible_matches
from orderlake.operators.versions import VERSION_COLUMNS, get_latest_versions
from orderlake.reports.dashboard import daily_totals, with_category
from orderlake.settings import Settings
from orderlake.sources.tables import Lake, read_table
from orderlake.storage import partitions
from orderlake.storage.tables import write_table
from orderlake.streaming.runner import get_batch_path, read_feed_stream, start_stream

LIVE_DAILY_TOTALS = "live_daily_totals"
LIVE_CATEGORY_TOTALS = "live_category_totals"
FEED_MONITOR = "feed_monitor"

# State is one row per day or hour, and rows are pre-aggregated map-side, so a few shuffle partitions suffice.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}

# Amounts are summed as decimals so that retractions cancel exactly. Amounts that overflow this
# type are summed separately so they do not cause precision loss in the rest.
_MONEY_TYPE = "decimal(28,10)"

# Fan-in of the ledger's tiered compaction: batches per part, parts per next-level part, and so on.
_COMPACTION_FACTOR = 4


def _start_totals_stream(
    totals: DataFrame, name: str, settings: Settings
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_table(batch_df, settings.curated_path(name))

    return start_stream(
        totals, write_batch, name, settings, "complete", _SMALL_STATE_CONF
    )


def track_daily_totals(orders: DataFrame, settings: Settings) -> StreamingQuery:
    """Maintain order counts and revenue per order date, without deduplicating incoming rows."""
    return _start_totals_stream(daily_totals(orders), LIVE_DAILY_TOTALS, settings)


def follow_orders_table(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Keep the daily totals in sync with the orders table as files are appended to it.

    A load or merge rewrites files that were already counted. The stream fails when it detects a
    rewrite, and recomputes the totals from scratch on restart.
    """
    path = settings.processing_orders_path
    orders = read_feed_stream(
        spark, path, settings.declared(schemas.ORDERS), settings.files_per_batch
    )
    generation_id = partitions.get_generation_id(spark, path)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        if partitions.get_generation_id(spark, path) != generation_id:
            raise RuntimeError(
                f"{path} was rewritten; start the stream again to count it afresh"
            )
        write_table(batch_df, settings.curated_path(LIVE_DAILY_TOTALS))

    query_name = f"{LIVE_DAILY_TOTALS}-{generation_id}"
    return start_stream(
        daily_totals(orders),
        write_batch,
        query_name,
        settings,
        "complete",
        _SMALL_STATE_CONF,
    )


def monitor_feed(feed: DataFrame, settings: Settings) -> StreamingQuery:
    """Maintain the feed's volume, lateness, completeness and revenue metrics per `sent_at` hour."""
    hourly_metrics = feed.groupBy(hour_start(F.col("sent_at")).alias("hour_start")).agg(
        F.count("*").alias("delivery_count"),
        F.count_if(F.col("order_date") < F.col("sent_at").cast("date")).alias(
            "late_count"
        ),
        F.count_if(any_null(*schemas.ORDERS.fieldNames())).alias("incomplete_count"),
        F.sum(order_amount()).alias("total_revenue"),
    )
    return _start_totals_stream(hourly_metrics, FEED_MONITOR, settings)


def _compute_net_entries(entries: DataFrame) -> DataFrame:
    """Sum the weights of identical entries and drop those that net to zero."""
    group_columns = [name for name in entries.columns if name != WEIGHT]
    return (
        entries.groupBy(*group_columns)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
        .filter(F.col(WEIGHT) != 0)
    )


def _count_batches_in_part(end: int) -> int:
    """Return the number of batches in the ledger part that ends at batch `end` (exclusive)."""
    return (
        1
        if end % _COMPACTION_FACTOR
        else _COMPACTION_FACTOR * _count_batches_in_part(end // _COMPACTION_FACTOR)
    )


def _get_part_path(ledger_path: str, start: int, end: int) -> str:
    return f"{ledger_path}/batches_{start}_to_{end - 1}"


def _get_ledger_part_paths(ledger_path: str, start: int, end: int) -> list[str]:
    """Return the paths of the O(log n) parts that cover the batch range [start, end)."""
    if end <= start:
        return []
    part_start = end - _count_batches_in_part(end)
    return [
        *_get_ledger_part_paths(ledger_path, start, part_start),
        _get_part_path(ledger_path, part_start, end),
    ]


def _write_ledger_entries(
    entries: DataFrame, ledger_path: str, batch_id: int
) -> DataFrame:
    """Write a batch's entries and read them back. If the batch completes a part, compact it sorted by order ID."""
    spark, end = entries.sparkSession, batch_id + 1
    start = end - _count_batches_in_part(end)
    batch_path = _get_part_path(ledger_path, batch_id, end)
    write_table(entries, batch_path)
    if start < batch_id:
        net_entries = _compute_net_entries(
            spark.read.schema(entries.schema).parquet(
                *_get_ledger_part_paths(ledger_path, start, batch_id), batch_path
            )
        )
        write_table(
            net_entries.orderBy("order_id"), _get_part_path(ledger_path, start, end)
        )
    return read_table(spark, batch_path, entries.schema)


def _build_ledger_entries(
    candidates: DataFrame, previous_entries: DataFrame
) -> DataFrame:
    """Return the signed entries needed for the ledger to count only the latest version of each order.

    A newer candidate is added with its weight, and the order's existing entry is retracted with the
    opposite weight. A retraction uses the category of the original entry, even if the product
    catalogue has changed since.
    """
    retractions = _compute_net_entries(previous_entries).withColumn(
        WEIGHT, -F.col(WEIGHT)
    )
    # Each order has at most two versions here. Ties go to the existing entry.
    sort_key = F.struct(*VERSION_COLUMNS, (F.col(WEIGHT) < 0).alias("is_standing"))
    return (
        candidates.unionByName(retractions)
        .withColumn("newest", F.max(sort_key).over(Window.partitionBy("order_id")))
        .filter(~F.col("newest.is_standing"))
        .drop("newest")
    )


def _to_balances(entries: DataFrame) -> DataFrame:
    revenue = F.col("amount") * F.col(WEIGHT)
    return entries.select(
        "category",
        F.col(WEIGHT).alias("order_count"),
        F.when(revenue.isNotNull(), F.col(WEIGHT)).alias("priced_count"),
        F.coalesce(revenue.try_cast(_MONEY_TYPE), F.lit(0))
        .cast("decimal(38,10)")
        .alias("revenue"),
        F.when(revenue.try_cast(_MONEY_TYPE).isNull(), revenue)
        .otherwise(0.0)
        .alias("outsized_revenue"),
    )


def track_category_totals(feed: DataFrame, settings: Settings) -> StreamingQuery:
    """Maintain totals per category, counting only the latest version of each order.

    Each batch appends signed entries to a ledger and adds them to the previous batch's balances.
    The ledger is compacted as it grows and sorted by order ID, so a batch scans only a few parts
    and skips row groups that cannot contain its orders. Parts are immutable once written.
    """
    ledger_path = settings.state_path(feed.sparkSession, "category_ledger")
    balances_path = settings.state_path(feed.sparkSession, "category_balances")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        latest_orders = get_latest_versions(
            batch_df.select(
                "order_id",
                *VERSION_COLUMNS,
                "product_id",
                order_amount().alias("amount"),
            ),
            ["order_id"],
        )
        entries = with_category(latest_orders, Lake(spark, settings).products()).drop(
            "product_id"
        )
        if batch_id:
            previous_entries = spark.read.schema(entries.schema).parquet(
                *_get_ledger_part_paths(ledger_path, 0, batch_id)
            )
            entries_in_range = previous_entries.filter(
                within_key_ranges(batch_df, "order_id")
            )
            entries = _build_ledger_entries(
                entries, filter_possible_matches(entries_in_range, batch_df, "order_id")
            )

        balance_rows = _to_balances(
            _write_ledger_entries(entries, ledger_path, batch_id)
        )
        if batch_id:
            balance_rows = balance_rows.union(
                read_table(
                    spark,
                    get_batch_path(balances_path, batch_id - 1),
                    balance_rows.schema,
                )
            )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in balance_rows.columns
            if name != "category"
        ]
        write_table(
            balance_rows.groupBy("category").agg(*sum_exprs),
            get_batch_path(balances_path, batch_id),
        )

        revenue = F.col("revenue").cast("double") + F.col("outsized_revenue")
        totals = (
            read_table(
                spark, get_batch_path(balances_path, batch_id), balance_rows.schema
            )
            .filter(F.col("order_count") > 0)
            .withColumn("total_revenue", F.when(F.col("priced_count") > 0, revenue))
            .select(*schemas.CATEGORY_TOTALS.fieldNames())
        )
        write_table(totals, settings.curated_path(LIVE_CATEGORY_TOTALS))

    return start_stream(feed, write_batch, LIVE_CATEGORY_TOTALS, settings)
