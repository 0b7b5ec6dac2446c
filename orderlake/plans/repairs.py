"""Replay repaired versions of quarantined order files and lines exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.text import is_blank
from orderlake.operators.cleanse import cleanse_orders
from orderlake.operators.skew import skew_aware_join
from orderlake.plans.merges import append_orders
from orderlake.settings import Settings
from orderlake.sources.landing import FILE, LINE
from orderlake.sources.order_json import parse_orders
from orderlake.sources.records import typed_fields, deduplicate_extra_fields
from orderlake.sources.tables import Lake, read_table_or_empty
from orderlake.storage import files, partitions
from orderlake.storage.tables import write_table

LOADED, EMPTY = "loaded", "empty"

_REJECT_KEY = ["origin", "origin_id"]


def _read_landed_repairs(spark: SparkSession, settings: Settings) -> DataFrame:
    file_repairs, line_repairs = (
        read_table_or_empty(spark, path, schema)
        .toDF("repair_id", "origin_id", "landed_at", "text")
        .withColumn("origin", F.lit(origin))
        for origin, path, schema in (
            (FILE, settings.repaired_files_path, schemas.REPAIRED_FILES),
            (LINE, settings.repaired_lines_path, schemas.REPAIRED_LINES),
        )
    )
    return Lake(spark, settings).until_cutoff(
        file_repairs.union(line_repairs), "landed_at"
    )


def get_repaired_orders(
    rejects: DataFrame, repairs: DataFrame, settings: Settings
) -> DataFrame:
    """Return the orders from the earliest valid repair of each rejected file or line.

    A repair that contains no orders yields a single row with `status` "empty".
    """
    unique_rejects = rejects.groupBy(*_REJECT_KEY).agg(
        F.min("file_name").alias("file_name")
    )
    matched_repairs = skew_aware_join(repairs, unique_rejects, _REJECT_KEY, "inner")
    is_valid = F.col("records").isNotNull() & ~is_blank(F.col("text"))
    earliest_repair = F.min_by(
        F.struct("repair_id", "records"),
        F.when(is_valid, F.struct("landed_at", "repair_id")),
    )
    record = F.col("record")
    return deduplicate_extra_fields(
        parse_orders(matched_repairs)
        .groupBy(*_REJECT_KEY, "file_name")
        .agg(earliest_repair.alias("first"))
        .dropna(subset="first")
        .withColumn("record", F.explode_outer("first.records"))
        .select(
            *_REJECT_KEY,
            "file_name",
            F.when(record.isNull(), EMPTY).otherwise(LOADED).alias("status"),
            "first.repair_id",
            *typed_fields(record, settings.declared(schemas.ORDERS)),
        )
    )


def _get_replay_paths(spark: SparkSession, settings: Settings) -> tuple[list[str], str]:
    """Return the paths of the completed replays and the path for the next one.

    Replays are stored under the orders table so that a reload, which quarantines malformed input again, clears them.
    """
    root = f"{settings.processing_orders_path}/_replays"
    finished_count = len(files.list_names(spark, f"{root}/finished"))
    return [
        f"{root}/{replay_id}" for replay_id in range(finished_count)
    ], f"{root}/{finished_count}"


def read_replayed_orders(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the `get_repaired_orders` output of all completed replays."""
    schema, (finished_paths, _) = settings.declared(
        schemas.REPLAYED_ORDERS
    ), _get_replay_paths(spark, settings)
    return spark.read.schema(schema).parquet(
        *[f"{replay_path}/orders" for replay_path in finished_paths]
    )


def _prepare_replay(spark: SparkSession, settings: Settings, replay_path: str) -> None:
    quarantined = read_table_or_empty(
        spark, settings.quarantine_path("orders"), schemas.REJECTS
    )
    replayed_keys = (
        read_replayed_orders(spark, settings).select(*_REJECT_KEY).distinct()
    )
    rejects = skew_aware_join(quarantined, replayed_keys, _REJECT_KEY, "left_anti")
    write_table(
        get_repaired_orders(rejects, _read_landed_repairs(spark, settings), settings),
        f"{replay_path}/orders",
    )
    repaired_keys = (
        spark.read.parquet(f"{replay_path}/orders").select(*_REJECT_KEY).distinct()
    )
    write_table(
        skew_aware_join(rejects, repaired_keys, _REJECT_KEY, "left_anti"),
        f"{replay_path}/rejects",
    )
    files.mark(spark, f"{replay_path}/prepared")


def _apply_replay(spark: SparkSession, settings: Settings, replay_path: str) -> None:
    partitions.recover_pending_change(spark, settings.processing_orders_path)
    if not files.exists(spark, f"{replay_path}/added"):
        orders = (
            spark.read.parquet(f"{replay_path}/orders")
            .filter(F.col("status") == LOADED)
            .drop("origin", "status")
        )
        append_orders(cleanse_orders(orders), settings, [f"{replay_path}/added"])
    write_table(
        spark.read.parquet(f"{replay_path}/rejects"), settings.quarantine_path("orders")
    )
    root, _, replay_id = replay_path.rpartition("/")
    files.mark(spark, f"{root}/finished/{replay_id}")


def replay_repairs(spark: SparkSession, settings: Settings) -> None:
    """Append orders from repaired files and lines to the orders table, and remove those inputs from quarantine.

    For each input, the earliest landed repair that is neither blank nor malformed is used. A replay stages
    all its changes before applying any, so the next run can complete an interrupted replay.
    """
    _, replay_path = _get_replay_paths(spark, settings)
    if files.exists(spark, f"{replay_path}/prepared"):
        _apply_replay(spark, settings, replay_path)
        _, replay_path = _get_replay_paths(spark, settings)
    _prepare_replay(spark, settings, replay_path)
    _apply_replay(spark, settings, replay_path)
