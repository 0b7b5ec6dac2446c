"""Upsert feeds into the processed tables, rewriting only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from orderlake import schemas
from orderlake.operators.cleanse import (
    cleanse_customers,
    cleanse_orders,
    cleanse_products,
)
from orderlake.operators.sizes import (
    input_bytes,
    is_auto_broadcastable,
    coalesce_small_input,
    ensure_min_parallelism,
)
from orderlake.operators.versions import (
    get_unchanged_rows,
    get_upsert_rows,
    get_pending_changes,
    get_affected_partitions,
    with_merge_columns,
)
from orderlake.plans.loads import decode_orders, read_landed_orders
from orderlake.session import run_concurrently
from orderlake.settings import Settings
from orderlake.sources.inference import apply_schema, read_inferred_schema
from orderlake.sources.order_json import parse_orders
from orderlake.sources.records import get_accepted_rows, explode_records
from orderlake.sources.tables import Lake, read_all_columns, read_version
from orderlake.storage import partitions, ranges
from orderlake.storage.ranges import FIRST_ID
from orderlake.storage.scratch import scratch_table
from orderlake.storage.tables import (
    MONTH_COLUMNS,
    rebalance_if_needed,
    rebalance,
    write_quarantine,
    write_table,
)


@dataclass(frozen=True)
class ProcessedTable:
    """A processed table in the layout written by the load jobs: plain Parquet, partitioned by month."""

    path: str
    key: str
    declared: StructType
    cleanse: Callable[[DataFrame], DataFrame]

    folder_columns = MONTH_COLUMNS

    @property
    def _schema(self) -> StructType:
        return schemas.columns(self.declared, schemas.DELIVERY, origin=StringType())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, including its history, with `df` and its derived columns."""
        columns = self.folder_columns
        write_table(
            rebalance_if_needed(
                ensure_min_parallelism(self.cleanse(df), *columns), columns
            ),
            self.path,
            columns,
        )

    def version(self, spark: SparkSession) -> int:
        return partitions.get_current_version(spark, self.path)

    def read_declared(
        self,
        spark: SparkSession,
        version: int | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the declared columns plus the merge metadata (delivery columns and `origin`)."""
        return with_merge_columns(
            read_version(spark, self.path, self._schema, version, folders)
        )

    def read(
        self,
        spark: SparkSession,
        version: int | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the same columns as `read_declared`, plus any others found in the data files."""
        return with_merge_columns(
            read_all_columns(spark, self.path, self._schema, version, folders)
        )

    def read_versions(
        self, spark: SparkSession, versions: Sequence[int]
    ) -> tuple[list[DataFrame], DataFrame | None]:
        """Return each version's rows in partitions changed since the earliest version, and the remaining shared rows.

        Small tables are not split: each version is read in full and the shared DataFrame is None.
        """
        if is_auto_broadcastable(self.read_declared(spark)):
            return [self.read_declared(spark, version) for version in versions], None
        changed_partitions = partitions.get_partitions_changed_since(
            spark, self.path, min(versions)
        )
        shared_partitions = partitions.list_other_partitions(
            spark, self.path, self.folder_columns, changed_partitions
        )
        version_dfs = [
            self.read_declared(spark, version, changed_partitions)
            for version in versions
        ]
        return version_dfs, self.read_declared(spark, folders=shared_partitions)

    def merge(self, feed: DataFrame, quarantine_path: str) -> None:
        """Upsert the latest version of each feed record, unless the table already has a newer one.

        The quarantine is overwritten with the feed rows that have a null key. The merge is idempotent,
        and an interrupted merge is completed by the next one.
        """
        null_key_rows = feed.filter(F.col(self.key).isNull())
        run_concurrently(
            feed.sparkSession,
            [
                lambda: self._merge(feed),
                lambda: write_quarantine(null_key_rows, quarantine_path),
            ],
        )

    def restore(self, spark: SparkSession, version: int) -> None:
        """Restore an earlier version by committing it as a new one; rolled-back versions remain readable."""
        partitions.recover_pending_change(spark, self.path)
        folders = partitions.get_partitions_changed_since(spark, self.path, version)
        partitions.overwrite_partitions(
            self.read(spark, version, folders), self.path, self.folder_columns, folders
        )

    def _merge(self, feed: DataFrame) -> None:
        spark = feed.sparkSession
        columns = self.folder_columns
        partitions.recover_pending_change(spark, self.path)
        source, candidate_partitions = self._place(
            self.cleanse(feed).dropna(subset=self.key)
        )
        target = self.read_declared(spark, folders=candidate_partitions)
        with scratch_table(
            get_pending_changes(
                target, source, self.key, partitions.partition_path_column(columns)
            )
        ) as changes:
            folders, key_stats = get_affected_partitions(changes, self.key)
            affected = coalesce_small_input(self.read(spark, folders=folders))
            # Unchanged rows are read partition by partition, so only the upserts need rebalancing.
            unchanged = get_unchanged_rows(affected, changes, self.key, key_stats)
            upserts = rebalance(get_upsert_rows(changes), columns)
            merged = unchanged.unionByName(upserts, allowMissingColumns=True)
            merged = self._relaid(
                merged, input_bytes(affected) + input_bytes(changes), len(folders)
            )
            partitions.overwrite_partitions(merged, self.path, columns, folders)

    def _place(self, source: DataFrame) -> tuple[DataFrame, list[str] | None]:
        """Return `source` with its partition columns, and the partitions that can hold its keys (None if unknown)."""
        return source, None

    def _relaid(
        self, merged: DataFrame, size_bytes: int, partition_count: int
    ) -> DataFrame:
        """Return the merged rows as is; subclasses can override this to split oversized partitions."""
        return merged


@dataclass(frozen=True)
class RangePartitionedTable(ProcessedTable):
    """A processed table partitioned by ID range, so a merge reads only the partitions covering its IDs."""

    folder_bytes: int

    folder_columns = (FIRST_ID,)

    @property
    def _schema(self) -> StructType:
        return schemas.columns(super()._schema, **{FIRST_ID: LongType()})

    def replace(self, df: DataFrame) -> None:
        ranges.write_by_id_range(
            self.cleanse(df), self.path, self.key, self.folder_bytes
        )

    def _place(self, source: DataFrame) -> tuple[DataFrame, list[str] | None]:
        range_starts = ranges.read_range_starts(source.sparkSession, self.path)
        partitioned = ranges.with_range_partition(source, self.key, range_starts)
        return partitioned, (
            partitions.collect_partition_paths(partitioned, self.folder_columns)
            if len(range_starts) > 1
            else None
        )

    def _relaid(
        self, merged: DataFrame, size_bytes: int, partition_count: int
    ) -> DataFrame:
        if not partition_count or size_bytes <= 2 * partition_count * self.folder_bytes:
            return merged
        split_points = ranges.compute_range_starts(
            merged, self.key, size_bytes // self.folder_bytes
        )
        range_starts = sorted(
            {*ranges.read_range_starts(merged.sparkSession, self.path), *split_points}
        )
        return rebalance(
            ranges.with_range_partition(merged, self.key, range_starts),
            self.folder_columns,
        )


def orders_table(settings: Settings) -> ProcessedTable:
    return ProcessedTable(
        path=settings.processing_orders_path,
        key="order_id",
        declared=settings.declared(schemas.PROCESSED_ORDERS),
        cleanse=cleanse_orders,
    )


def customers_table(settings: Settings) -> ProcessedTable:
    return RangePartitionedTable(
        path=settings.processing_customers_path,
        key="customer_id",
        declared=settings.declared(schemas.PROCESSED_CUSTOMERS),
        cleanse=lambda df: cleanse_customers(
            df, settings.adult_age, settings.trim_text
        ),
        folder_bytes=settings.folder_bytes,
    )


def products_table(settings: Settings) -> ProcessedTable:
    return RangePartitionedTable(
        path=settings.processing_products_path,
        key="product_id",
        declared=settings.declared(schemas.PROCESSED_PRODUCTS),
        cleanse=lambda df: cleanse_products(df, settings.premium_price),
        folder_bytes=settings.folder_bytes,
    )


def merge_order_feed(spark: SparkSession, settings: Settings) -> None:
    """Merge new and corrected orders into the orders table."""
    feed = Lake(spark, settings).order_feed()
    orders_table(settings).merge(feed, settings.quarantine_path("order_feed"))


def merge_customer_feed(spark: SparkSession, settings: Settings) -> None:
    """Merge new and changed customers into the customers table."""
    feed = Lake(spark, settings).customer_feed()
    customers_table(settings).merge(feed, settings.quarantine_path("customer_feed"))


def merge_product_feed(spark: SparkSession, settings: Settings) -> None:
    """Merge new and changed products into the products table."""
    feed = Lake(spark, settings).product_feed()
    products_table(settings).merge(feed, settings.quarantine_path("product_feed"))


def restore_orders(spark: SparkSession, settings: Settings) -> None:
    """Roll back the orders table to `settings.version`; version 0 is the table as originally loaded."""
    if settings.version < 0:
        raise ValueError(
            f"say which --version to restore; the current one is {orders_table(settings).version(spark)}"
        )
    orders_table(settings).restore(spark, settings.version)


def append_orders(
    orders: DataFrame, settings: Settings, markers: Sequence[str]
) -> None:
    """Append processed orders to the table, compacting the affected monthly partitions. See `overwrite_partitions`."""
    table = orders_table(settings)
    folders = partitions.collect_partition_paths(orders, MONTH_COLUMNS)
    combined = table.read(orders.sparkSession, folders=folders).unionByName(
        orders, allowMissingColumns=True
    )
    partitions.overwrite_partitions(
        rebalance(combined, MONTH_COLUMNS), table.path, MONTH_COLUMNS, folders, markers
    )


def overwrite_month_partition(
    orders: DataFrame, path: str, year: int, month: int
) -> None:
    """Overwrite one monthly partition of the orders table at `path` from `orders`, leaving the others unchanged."""
    first_day = F.lit(date(year, month, 1))
    month_orders = cleanse_orders(
        orders.filter(F.col("order_date").between(first_day, F.last_day(first_day)))
    )
    partitions.recover_pending_change(orders.sparkSession, path)
    partition_path = partitions.format_partition_path(
        order_year=year, order_month=month
    )
    partitions.overwrite_partitions(
        rebalance_if_needed(month_orders, MONTH_COLUMNS),
        path,
        MONTH_COLUMNS,
        [partition_path],
    )


def reload_month(spark: SparkSession, settings: Settings) -> None:
    """Reload the orders partition for `settings.month` (yyyy-MM) from the landed orders, using the table's schema."""
    if not settings.month:
        raise ValueError("say which month to reload, for example with --month 2024-03")
    month = datetime.strptime(settings.month, "%Y-%m")
    landed = read_landed_orders(spark, settings)
    if inferred_schema := read_inferred_schema(spark, settings.processing_orders_path):
        orders = apply_schema(explode_records(parse_orders(landed)), inferred_schema)
    else:
        orders = get_accepted_rows(decode_orders(landed, settings))
    overwrite_month_partition(
        orders, settings.processing_orders_path, month.year, month.month
    )
